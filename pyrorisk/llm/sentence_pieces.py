"""SentencePiece BPE: encoding by vectorised merge rounds, and decoding.

The symbols of many words lie in one flat array. In each round every word merges the
adjacent pair of lowest rank, at all its places at once, and the array closes up; words
without a pair that forms a piece are done. Words repeat, so each worker remembers
their ids and merges only those that it has not met.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pyrorisk.llm.arrow_text import row_slices
from pyrorisk.llm.encoding import SLICE_BYTES

SPACE = "▁"
#: Rank of a pair that forms no piece.
NO_RANK = np.iinfo(np.int32).max
#: Words that a worker remembers; they are the first it meets, so the common ones are among them.
MEMORY_WORDS = 400_000
MERGED_WORDS = 8192

_word_start = re.compile(f"(?<!{SPACE}){SPACE}")
codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


class PieceModel:
    """Pieces, ranks and mergeable pairs of a BPE model file without user-defined symbols."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        if any(map(self.library.is_unused, range(size))):
            raise ValueError(f"{path} has pieces marked as unused, which this encoder does not split again")
        scores = np.array([self.library.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        self.byte_ids = np.array([self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
        self.unknown_id, self.size = self.library.unk_id(), size
        self.of_character = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        pairs = sorted((ids[piece[:cut]] * size + ids[piece[cut:]], i) for piece, i in ids.items()
                       for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids)
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.ranks = ranks[self.merged]
        # Pieces that may go on to merge before the next equal pair of the word does.
        self.hasty = np.zeros(size, bool)
        for part in np.divmod(self.pairs, size):
            self.hasty[part[self.ranks <= ranks[part]]] = True
        self.puts_space = self.library.normalize("x").startswith(SPACE)
        self.decoded = [self._bytes(i, piece) for i, piece in enumerate(pieces)]

    def _bytes(self, i: int, piece: str) -> bytes:
        if self.library.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self.library.is_unknown(i):
            return self.library.decode([i]).encode()
        return b"" if self.library.is_control(i) else piece.replace(SPACE, " ").encode()

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of neighbours."""
        if not len(self.pairs):
            return np.full(len(left), NO_RANK, np.int32), left
        wanted = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_RANK), self.merged[at]


def merge_words(words: list[str], model: PieceModel) -> list[bytes]:
    """Ids of each word as little-endian 32-bit integers; a character outside the vocabulary becomes its bytes, or the unknown id."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int32)
    word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
    known = model.of_character[points]
    symbol = np.where(known >= 0, known, -1 - points)
    rank = np.full(len(symbol), NO_RANK, np.int32)
    if len(symbol) > 1:
        rank[:-1] = np.where(word[1:] == word[:-1], model.find(symbol[:-1], symbol[1:])[0], NO_RANK)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbol):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
        ended = lowest == NO_RANK
        if ended.any():
            done.append((word[ended], symbol[ended]))
            word, symbol, rank, lowest = word[~ended], symbol[~ended], rank[~ended], lowest[~ended]
            if not len(symbol):
                break
        at = np.flatnonzero(rank == lowest)
        # Of pairs that overlap in a run, the leftmost merges, then every other one.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        merged = model.find(symbol[at], symbol[at + 1])[1]
        first = np.diff(word[at], prepend=-1) != 0
        now = first | ~model.hasty[merged]
        if not now.all():
            # After a hasty piece only the leftmost place of its word merges in this round.
            hasty = np.isin(word[at], word[at][model.hasty[merged]])
            now = first | ~hasty
        at, merged = at[now], merged[now]
        symbol[at] = merged
        rank[at] = rank[at + 1]
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        at = at - np.arange(len(at))
        word, symbol, rank = word[stays], symbol[stays], rank[stays]
        for left in (at, at[at > 0] - 1):
            left = left[left + 1 < len(word)]
            left = left[word[left] == word[left + 1]]
            rank[left] = model.find(symbol[left], symbol[left + 1])[0]
    if not done:
        return [b""] * len(words)
    word, symbol = map(np.concatenate, zip(*done))
    order = np.argsort(word, kind="stable")
    word, symbol = _with_bytes(word[order], symbol[order], model)
    ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
    data = symbol.astype("<i4").tobytes()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def _with_bytes(word: np.ndarray, symbol: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Characters outside the vocabulary replaced by the ids of their UTF-8 bytes."""
    outside = np.flatnonzero(symbol < 0)
    if not len(outside):
        return word, symbol
    if model.byte_ids[0] == model.unknown_id:
        symbol[outside] = model.unknown_id
        return word, symbol
    codes = [model.byte_ids[list(chr(-1 - point).encode())] for point in symbol[outside].tolist()]
    sizes = np.ones(len(symbol), np.int64)
    sizes[outside] = [len(c) for c in codes]
    symbol, word, filled = np.repeat(symbol, sizes), np.repeat(word, sizes), np.repeat(symbol < 0, sizes)
    symbol[filled] = np.concatenate(codes)
    return word, symbol


class RememberedWords(dict[str, bytes]):
    """Ids of words. A new word gets an empty place at once, which ``merge_new`` fills."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self._model, self._new = model, []

    def __missing__(self, word: str) -> bytearray:
        self._new.append(word)
        return self.setdefault(word, bytearray())

    def merge_new(self) -> None:
        for start in range(0, len(self._new), MERGED_WORDS):
            words = self._new[start:start + MERGED_WORDS]
            for word, ids in zip(words, merge_words([SPACE + w for w in words], self._model)):
                self[word] += ids

    def settle(self) -> None:
        """Keep the new words as far as there is room."""
        room = max(0, MEMORY_WORDS - len(self) + len(self._new))
        for word in self._new[:room]:
            self[word] = bytes(self[word])
        for word in self._new[room:]:
            del self[word]
        self._new = []


class PieceEncoder:
    """Ids of whole texts. No piece holds a space after another character, so texts are cut before runs of spaces."""

    def __init__(self, path: str):
        self.model = PieceModel(path)
        self._known = RememberedWords(self.model)

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [_word_start.split(t) if SPACE * 2 in t else t.split(SPACE) for t in self.model.library.normalize(texts)]
        firsts = merge_words([first for first, *_ in parts], self.model)
        words = [list(map(self._known.__getitem__, rest)) for _, *rest in parts]
        self._known.merge_new()
        ids = [first + b"".join(rest) for first, rest in zip(firsts, words)]
        self._known.settle()
        return ids


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process, so that later tasks find its remembered words."""
    return PieceEncoder(path)


def decode_ids(ids: np.ndarray, model: PieceModel) -> str:
    """The text that the ids stand for, without the space put before it; bytes that are no UTF-8 become U+FFFD."""
    found = list(map(model.decoded.__getitem__, ids.tolist()))
    first = next((i for i, piece in enumerate(found) if piece), None)
    if first is not None and model.puts_space and found[first][:1] == b" " and not model.library.is_unknown(int(ids[first])):
        found[first] = found[first][1:]
    return b"".join(found).decode("utf-8", "replace_each_byte")


def _lists(values: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(v) // 4 for v in values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(values), "<i4"), pa.int32()))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ``ids``, the piece ids of ``text`` without begin or end.

    One row per input row, repeated ones too; null and empty texts have no ids. No rows are shuffled.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for start, end in row_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(start, end - start)
                ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(ids)], ["doc_id", "ids"])

    picked = docs.select("doc_id", "text")
    return picked.mapInArrow(encode, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text of the ids; null ids decode to an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_encoder(model_path).model
        for batch in batches:
            texts = [decode_ids(np.array(ids.values) if ids.is_valid else np.zeros(0, np.int32), model) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    picked = encoded.select("doc_id", "ids")
    return picked.mapInArrow(decode, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
