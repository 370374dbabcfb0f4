"""Byte-level BPE over a rank file: encoding with a hierarchical-bitmap rank queue, and decoding.

Candidate merges wait in one bucket per rank. Two levels of bits say which buckets
are filled, so the lowest rank is found by two find-first-set steps however long the
piece is; merged neighbours leave stale entries behind that are skipped when met.
A piece of n bytes costs O(n log n) at worst, where rescanning for the best pair costs O(n^2).
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pyrorisk.llm.encoding import ChunkEncoder, ColumnEncoder, library_encoder, packed

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ranks are grouped in words of 2**WORD_BITS bits; one more word marks those with any bit set.
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1
OUTPUT_BYTES = 8 << 20
#: Remembered chunks per worker. Merging costs more here than in a compiled library, so more are kept.
MEMORY_CHUNKS = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the adjacent pair of lowest rank merges first, the leftmost of equal ones."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    after = list(range(1, n + 1))
    before = list(range(-1, n))
    waiting = [-1] * n
    buckets: dict[int, list[int]] = {}
    filled: dict[int, int] = {}
    words = 0

    def wait(start: int, rank: int) -> None:
        nonlocal words
        waiting[start] = rank
        if rank in buckets:
            heappush(buckets[rank], start)
            return
        buckets[rank] = [start]
        word = rank >> WORD_BITS
        filled[word] = filled.get(word, 0) | 1 << (rank & WORD_MASK)
        words |= 1 << word

    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            wait(i, rank)
    while words:
        word = (words & -words).bit_length() - 1
        bits = filled[word]
        rank = (word << WORD_BITS) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            filled[word] = bits = bits & (bits - 1)
            if not bits:
                words &= words - 1
        if waiting[i] != rank:
            continue
        gone = after[i]
        end = after[i] = after[gone]
        waiting[gone] = waiting[i] = -1
        before[end] = i
        if end < n:
            rank = ranks.get(piece[i:after[end]])
            if rank is not None:
                wait(i, rank)
        if i:
            left = before[i]
            waiting[left] = -1
            rank = ranks.get(piece[left:end])
            if rank is not None:
                wait(left, rank)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


@lru_cache(maxsize=1)
def rank_encoder(path: str, pattern: str = PATTERN) -> ChunkEncoder:
    """Encoder for a rank file: ``pattern`` cuts a text into pieces that are merged separately.

    One is kept per worker process, so that later tasks find its remembered chunks.
    """
    ranks, pieces = read_ranks(path), regex.compile(pattern).findall

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        return [packed([i for piece in pieces(chunk) for i in merge_piece(piece.encode(), ranks)]) for chunk in chunks]

    return ChunkEncoder(encode_chunks, MEMORY_CHUNKS)


class CompiledRanks(ColumnEncoder):
    """The same ids from the compiled ``tiktoken`` library, for jobs in which encoding is only a step."""

    def __init__(self, path: str, pattern: str = PATTERN):
        from tiktoken import Encoding

        self._ranks, self._pieces = read_ranks(path), regex.compile(pattern).findall
        self._library = Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._ids(text).astype("<u4").tobytes() for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._library.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # The library's pattern search gives up on runs of a million spaces.
            return np.array([i for piece in self._pieces(text) for i in merge_piece(piece.encode(), self._ranks)], "<u4")


@lru_cache(maxsize=1)
def text_encoder(path: str) -> ColumnEncoder:
    """Encoder for a rank file (``.tiktoken``) or a ``tokenizers`` file, kept per worker process."""
    return CompiledRanks(path) if path.endswith(".tiktoken") else library_encoder(path)


def _with_binary(batch: pa.RecordBatch, keep: list[str], rows: Iterator[tuple[int, bytes]], name: str) -> Iterator[pa.RecordBatch]:
    """The ``keep`` columns with a binary column added, in batches of bounded size."""
    start, values, size = 0, [], 0
    for row, value in rows:
        values.append(value)
        size += len(value)
        if size >= OUTPUT_BYTES or row == batch.num_rows - 1:
            part = batch.select(keep).slice(start, row + 1 - start)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values, pa.binary())], [*keep, name])
            start, values, size = row + 1, [], 0


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id and ``ids``, the text's token ids as little-endian unsigned 32-bit integers.

    One row per input row, repeated ones too; null and empty texts have no ids. No rows are shuffled.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks_path, pattern)
        for batch in batches:
            yield from _with_binary(batch, ["doc_id"], encoder.encode_column(batch.column("text")), "ids")

    picked = docs.select("doc_id", "text")
    return picked.mapInArrow(encode, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for; null ids decode to nothing."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in read_ranks(ranks_path).items()}.__getitem__
        for batch in batches:
            ids = batch.column("ids")
            texts = ((i, b"".join(map(token, np.frombuffer(ids[i].as_py() or b"", "<u4").tolist()))) for i in range(len(ids)))
            yield from _with_binary(batch, ["doc_id", "ids"], texts, "decoded")

    picked = encoded.select("doc_id", "ids")
    return picked.mapInArrow(decode, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
