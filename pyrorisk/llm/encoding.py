"""Token ids of whole texts, remembering the ids of the chunks between spaces.

A byte-level or word BPE never merges across a space that is followed by another
character, so a text's ids are the ids of its chunks, each cut before such a space.
Most chunks of a corpus are common words, whose ids are looked up instead of merged again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pyrorisk.llm.arrow_text import row_slices

#: Chunks that a worker remembers. They are the first it meets, so the common ones are among them.
MEMORY_CHUNKS = 400_000
SLICE_BYTES = 2 << 20

_SPACE_RUN = re.compile(r" (?:\s|$)")
_CUT = re.compile(r"(?= \S)")


def token_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_chunks(text: str) -> tuple[str, list[str]]:
    """The text up to its first cut, and the later chunks without the space that each starts with."""
    if _SPACE_RUN.search(text) is None:
        first, *rest = text.split(" ")
        return first, rest
    first, *rest = _CUT.split(text)
    return first, [chunk[1:] for chunk in rest]


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class ColumnEncoder:
    """Encodes text columns, given the method ``encode`` from texts to their ids."""

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, bytes]]:
        """Row number and ids of every text, in order; null counts as empty."""
        for start, end in row_slices(column, SLICE_BYTES):
            texts = [text or "" for text in column.slice(start, end - start).to_pylist()]
            yield from zip(range(start, end), self.encode(texts))


class ChunkEncoder(ColumnEncoder):
    """Encodes texts as little-endian unsigned 32-bit ids, given a function from chunks to their ids."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], memory_chunks: int = MEMORY_CHUNKS):
        self._ids, self._memory_chunks = encode_chunks, memory_chunks
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [split_chunks(text) for text in texts]
        used = set().union(*(rest for _, rest in parts))
        missing = list(used.difference(self._known))
        self._known.update(zip(missing, self._ids([" " + chunk for chunk in missing])))
        known = self._known.__getitem__
        firsts = self._ids([first for first, _ in parts])
        ids = [first + b"".join(map(known, rest)) for first, (_, rest) in zip(firsts, parts)]
        for chunk in missing[max(0, self._memory_chunks - len(self._known) + len(missing)):]:
            del self._known[chunk]
        return ids


class PlainWords:
    """Ids of ASCII chunks for a ``tokenizers`` file that lower-cases, drops white space and marks word ends.

    Its merges are ranked by id, so the compiled ``tiktoken`` library finds the same ids
    for many chunks in one call, several times faster. A word end is the byte 0, and the
    byte 1 stands between chunks. Other chunks go to ``encode_chunks``.
    """

    WORD_END = "</w>"
    _is_plain = re.compile(r"[\t\n\r -~]*").fullmatch

    def __init__(self, settings: dict, encode_chunks: Callable[[list[str]], list[bytes]]):
        from tiktoken import Encoding

        vocabulary = settings["model"]["vocab"]
        ranks = {token.removesuffix(self.WORD_END).encode() + b"\0" * token.endswith(self.WORD_END): rank
                 for token, rank in vocabulary.items() if token.isascii()}
        self._between = ranks[b"\1\0"] = max(vocabulary.values()) + 1
        self._library = Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        words = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for of_any_script, of_ascii in ((r"\p{L}", "a-z"), (r"\p{N}", "0-9"), ("[^", r"[^\x01")):
            words = words.replace(of_any_script, of_ascii)
        self._words = re.compile(rf"\x01|{words}", re.ASCII).findall
        self._encode_chunks = encode_chunks

    @classmethod
    def fits(cls, settings: dict) -> bool:
        steps = [step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])]
        return settings["model"].get("end_of_word_suffix") == cls.WORD_END and steps == ["NFC", "Replace", "Lowercase"]

    def __call__(self, chunks: list[str]) -> list[bytes]:
        plain = [i for i, chunk in enumerate(chunks) if self._is_plain(chunk)]
        found = [b""] * len(chunks)
        if plain:
            words = self._words("\1".join(chunks[i] for i in plain).lower())
            ids = self._library.encode_to_numpy("\0".join([*words, ""]), disallowed_special=()).astype("<u4")
            ends = 4 * np.append(np.flatnonzero(ids == self._between), len(ids))
            data, start = ids.tobytes(), 0
            for i, end in zip(plain, ends.tolist(), strict=True):
                found[i], start = data[start:end], end + 4
        others = sorted(set(range(len(chunks))).difference(plain))
        for i, ids in zip(others, self._encode_chunks([chunks[i] for i in others])):
            found[i] = ids
        return found


@lru_cache(maxsize=1)
def library_encoder(path: str) -> ChunkEncoder:
    """Encoder for a ``tokenizers`` file; special tokens written in a text are ordinary text.

    One is kept per worker process, so that later tasks find its remembered chunks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        return [packed(e.ids) for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    return ChunkEncoder(PlainWords(settings, encode_chunks) if PlainWords.fits(settings) else encode_chunks)
