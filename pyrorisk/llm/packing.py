"""Packing of tokenised documents into training sequences of fixed length.

Documents are dealt at random into groups of bounded size, and each group is packed
on its own by first-fit decreasing. A tournament tree over the free space of the open
sequences finds the first one that a document fits in O(log n). What little space
stays free is filled by cutting documents of the emptiest sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrorisk.llm.byte_bpe import text_encoder

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 4_000_000
SEED = 11

#: document index, start in the document, length
Piece = tuple[int, int, int]


class FirstFitTree:
    """Free space of up to ``n`` bins; the root of the tournament holds the largest."""

    def __init__(self, n: int, capacity: int):
        self.leaves = 1 << max(0, (n - 1).bit_length())
        self.free = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """The first bin with ``size`` free, which is then taken from it."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        found = node - self.leaves
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found


def _fill_gaps(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Full bins made by cutting the pieces of the emptiest ones; the rest in bins whose sizes are powers of two."""
    sized = sorted(((capacity - sum(p[2] for p in pieces), pieces) for pieces in bins), key=lambda b: b[0])
    full = [pieces for free, pieces in sized if free == 0]
    part = deque([free, pieces] for free, pieces in sized if free)
    while len(part) > 1:
        target, donor = part[0], part[-1]
        doc, start, length = donor[1].pop()
        moved = min(length, target[0])
        target[1].append((doc, start, moved))
        target[0] -= moved
        donor[0] += moved
        if moved < length:
            donor[1].append((doc, start + moved, length - moved))
        if not target[0]:
            full.append(part.popleft()[1])
        if not donor[1]:
            part.pop()
    if part:
        rest, left = deque(part[0][1]), capacity - part[0][0]
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            full.append([])
            while room:
                doc, start, length = rest.popleft()
                cut = min(length, room)
                full[-1].append((doc, start, cut))
                room -= cut
                if cut < length:
                    rest.appendleft((doc, start + cut, length - cut))
    return full


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of the documents exactly once.

    Each sequence holds ``capacity`` tokens, but for a few whose sizes are smaller
    powers of two. Documents longer than a sequence fill whole ones first.
    """
    whole = [[(i, start, capacity)] for i, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    rests = sorted(((n % capacity, i) for i, n in enumerate(lengths) if n % capacity), key=lambda r: (-r[0], r[1]))
    tree = FirstFitTree(len(rests), capacity)
    bins: list[list[Piece]] = []
    for size, i in rests:
        at = tree.take(size)
        if at == len(bins):
            bins.append([])
        bins[at].append((i, lengths[i] - size, size))
    return whole + _fill_gaps(bins, capacity)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: doc_id, start (tokens of the document before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens (with the end id), sequence_id and
    offset (place in the sequence). A null or empty text is its end id alone; repeated
    rows are packed as often as they occur; other columns of ``docs`` are left out.
    """
    dealt = docs.select("doc_id", "text", F.rand(SEED).alias("_draw")).repartition("_draw").sortWithinPartitions("_draw")
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start bigint, length bigint, ids binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 32
        group, total = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            rows = []
            for pieces in pack_lengths([len(ids) // 4 for _, ids in group], capacity):
                offset = 0
                for i, start, length in pieces:
                    doc_id, ids = group[i]
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, next_sequence, offset))
                    offset += length
                next_sequence += 1
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            id_type = batch.column("doc_id").type
            doc_ids = batch.column("doc_id")
            for i, ids in encoder.encode_column(batch.column("text")):
                group.append((doc_ids[i].as_py(), ids + end))
                total += len(ids) // 4 + 1
                if total >= GROUP_TOKENS:
                    yield packed()
                    group, total = [], 0
        if group:
            yield packed()

    return dealt.select("doc_id", "text").mapInArrow(pack, schema)
