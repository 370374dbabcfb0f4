"""Removal of text that also stands elsewhere, by a suffix sort that compares hashes.

Every WIDTH bytes of text hold an anchor: the place whose next bytes have the least
hash. Equal strings have it at the same place, so only the surroundings of anchors are
compared. Surroundings that occur twice as a whole are repeats at once. The others meet
those that share half of WIDTH on either side of the anchor, are sorted as suffixes, and
the longest common extensions are found next to each other. Prefix hashes give the
common extension of two suffixes in a logarithmic number of steps, and the bytes of
every match are compared in the end.

Where passages are measured in words, each word is replaced by a code of CODE_BYTES
bytes first, so that a number of words is a number of bytes too.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pyrorisk.llm.arrow_text import BASE, BYTE_VALUES, mix, row_slices, text_bytes, word_places
from pyrorisk.operators.components import staged

WIDTH = 400
CODE_BYTES = 8
ANCHOR_BYTES = 24
SLICE_BYTES = 1 << 20
#: Surroundings sorted at once.
SORT_ROWS = 8192
#: Larger groups are resolved by counting the hashes of all their strings of WIDTH bytes.
MAX_GROUP = 8192
SPAN = 32

_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class PrefixHashes:
    """Hashes of any part of ``data``; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE, np.uint64)
        inverse = np.full(len(data) + 1, _INVERSE, np.uint64)
        powers[0] = inverse[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * np.cumprod(powers, dtype=np.uint64)[:-1], dtype=np.uint64, out=self.sums[1:])
        self.inverse = np.cumprod(inverse, dtype=np.uint64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(to_right[:n], from_left[width - 1:width - 1 + n])


def find_anchors(texts: pa.Array, width: int = WIDTH) -> dict[str, np.ndarray]:
    """Anchors of all texts: row, place in the text, hash of the surroundings, and of half of ``width`` to either side.

    ``right`` and ``left`` are 0 where the text ends sooner.
    """
    data, offsets = text_bytes(texts)
    if len(data) < width:
        none = np.zeros(0, np.int64)
        return {"row": none, "at": none, "around": none, "right": none, "left": none}
    hashes = PrefixHashes(data)
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    grams = mix(hashes.of(places, places + ANCHOR_BYTES)) >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    least = (_least_in_window(grams, width - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(least)), "right") - 1
    anchors = np.unique(least[offsets[row + 1] - np.arange(len(least)) >= width])
    row = np.searchsorted(offsets, anchors, "right") - 1
    start, end = np.maximum(offsets[row], anchors - width), np.minimum(offsets[row + 1], anchors + width)
    around = mix(hashes.of(start, end) + mix(((anchors - start) * width * 2 + end - anchors).astype(np.uint64)))
    half = width // 2
    right = np.where(end - anchors >= half, mix(hashes.of(anchors, np.minimum(anchors + half, end))), 0)
    left = np.where(anchors - start >= half, mix(~hashes.of(np.maximum(anchors - half, start), anchors)), 0)
    return {"row": row, "at": anchors - offsets[row], "around": around.view(np.int64),
            "right": right.view(np.int64), "left": left.view(np.int64)}


class Suffixes:
    """Strings that are compared by the hashes of their prefixes."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.size = np.array([len(s) for s in strings])
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(strings) + b"\0", np.uint8)
        self.hashes = PrefixHashes(self.data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the strings a and b, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.size[a], self.size[b])
        at_a, at_b = self.start[a], self.start[b]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes.of(at_a, at_a + middle) == self.hashes.of(at_b, at_b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether string a sorts before string b."""
        n = self.common(a, b)
        next_a = np.where(n < self.size[a], self.data[self.start[a] + n].astype(np.int16), -1)
        next_b = np.where(n < self.size[b], self.data[self.start[b] + n].astype(np.int16), -1)
        return next_a < next_b

    def order(self, group: np.ndarray) -> np.ndarray:
        """Indices sorted by group (given in order) and string: a mergesort that merges all runs of a turn together."""
        order, n = np.arange(len(group)), len(group)
        places = np.arange(n)
        run = 1
        while run < n:
            own = places // run * run
            other = np.where(own // run % 2 == 0, own + run, own - run)
            low, high = np.minimum(other, n), np.minimum(other + run, n)
            second = other < own
            for _ in range(run.bit_length()):
                open_ = np.flatnonzero(low < high)
                middle = (low[open_] + high[open_]) // 2
                mine, theirs = order[open_], order[middle]
                apart = group[theirs] != group[mine]
                smaller = np.where(apart, group[theirs] < group[mine], False)
                level = np.flatnonzero(~apart)
                # Of equal strings, those of the first run stay first.
                first, last = np.where(second[open_[level]], mine[level], theirs[level]), np.where(second[open_[level]], theirs[level], mine[level])
                smaller[level] = self.before(first, last) ^ second[open_[level]]
                low[open_], high[open_] = np.where(smaller, middle + 1, low[open_]), np.where(smaller, high[open_], middle)
            merged = np.empty(n, np.int64)
            merged[np.minimum(own, other) + places - own + low - np.minimum(other, n)] = order
            order = merged
            run *= 2
        return order


def _longest(near: Suffixes, far: Suffixes, order: np.ndarray, next_common: np.ndarray, most: np.ndarray,
             group: np.ndarray, asked: np.ndarray, width: int) -> np.ndarray:
    """For each string, the longest prefix in ``near`` that some other of its group shares while both sides share ``width`` in all."""
    best = np.zeros(len(order), np.int64)
    partner = np.full(len(order), -1)
    for step in (1, -1):
        here = np.flatnonzero(asked[order])
        there, common = here.copy(), np.full(len(here), width)
        while len(here):
            there = there + step
            inside = (there >= 0) & (there < len(order))
            here, there, common = here[inside], there[inside], common[inside]
            common = np.minimum(common, next_common[np.minimum(there, there - step)])
            me = order[here]
            open_ = (common > best[me]) & (common + most[me] >= width) & (group[me] == group[order[there]])
            here, there, common, me = here[open_], there[open_], common[open_], me[open_]
            found = common + far.common(me, order[there]) >= width
            best[me[found]], partner[me[found]] = common[found], order[there[found]]
            here, there, common = here[~found], there[~found], common[~found]
    for i in np.flatnonzero(best):
        a, b, n = i, partner[i], best[i]
        rest = width - n
        if near.strings[a][:n] != near.strings[b][:n] or far.strings[a][:rest] != far.strings[b][:rest]:
            best[i] = _longest_by_bytes(near, far, i, np.flatnonzero(group == group[i]), width)
    return best


def _longest_by_bytes(near: Suffixes, far: Suffixes, i: int, members: np.ndarray, width: int = WIDTH) -> int:
    """What _longest finds for string i, without hashes; for the rare case that two hashes collide."""
    shared = [[len(os.path.commonprefix([side.strings[i], side.strings[j]])) for side in (near, far)] for j in members if j != i]
    return max((a for a, b in shared if a + b >= width), default=0)


def match_surroundings(group: np.ndarray, left: list[bytes], right: list[bytes], asked: np.ndarray,
                      width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of ``width`` bytes reach to the left and right of each anchor; 0 and 0 without one.

    ``left`` holds the bytes before the anchors, the nearest first; ``group`` is sorted.
    """
    sides = [Suffixes(left), Suffixes(right)]
    orders = [side.order(group) for side in sides]
    commons, most = [], []
    for side, order in zip(sides, orders):
        common = np.where(group[order[:-1]] == group[order[1:]], side.common(order[:-1], order[1:]), 0)
        commons.append(common)
        near = np.zeros(len(order), np.int64)
        near[order] = np.maximum(np.append(common, 0), np.append(0, common))
        most.append(near)
    return (_longest(sides[0], sides[1], orders[0], commons[0], most[1], group, asked, width),
            _longest(sides[1], sides[0], orders[1], commons[1], most[0], group, asked, width))


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch.column("text"), SLICE_BYTES):
                found = find_anchors(batch.column("text").slice(start, end - start), width)
                ids = batch.column("text_id").slice(start, end - start).to_numpy()[found.pop("row")]
                yield pa.RecordBatch.from_pydict({"text_id": ids} | {k: v.astype(np.int64) for k, v in found.items()})

    return (docs.select(F.xxhash64("text").alias("text_id"), "text").filter(F.octet_length("text") >= width)
            .mapInArrow(anchors, "text_id bigint, at bigint, around bigint, right bigint, left bigint"))


def _surroundings(docs: DataFrame, asked: DataFrame, width: int) -> DataFrame:
    """``asked`` (text_id, at and others) with the bytes before ``at``, the nearest first, and from it on."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, text_id, places in zip(*(batch.column(c) for c in ("text", "text_id", "places"))):
                data, rows = text.as_py().encode(), places.as_py()
                for start in range(0, len(rows), SORT_ROWS):
                    part = pa.RecordBatch.from_pylist(rows[start:start + SORT_ROWS])
                    at = part.column("at").to_pylist()
                    yield pa.RecordBatch.from_pydict({
                        "text_id": [text_id.as_py()] * len(at), **{c: part.column(c) for c in ("at", "alone", "key", "n")},
                        "left": [data[max(0, i - width):i][::-1] for i in at], "right": [data[i:i + width] for i in at]})

    texts = docs.select(F.xxhash64("text").alias("text_id"), "text")
    by_text = asked.groupBy("text_id").agg(F.collect_list(F.struct("at", "alone", "key", "n")).alias("places"))
    texts = texts.join(by_text.select("text_id"), "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text"))
    return texts.join(by_text, "text_id").mapInArrow(
        cut, "text_id bigint, at bigint, alone boolean, key bigint, n bigint, left binary, right binary")


def _sorted_repeats(surroundings: DataFrame, width: int) -> DataFrame:
    """Spans (text_id, start, end) around anchors that share a key with others, by suffix sort."""
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(table: pa.Table) -> pa.RecordBatch:
            group = np.unique(table["key"].to_numpy(), return_inverse=True)[1]
            before, after = match_surroundings(group, table["left"].to_pylist(), table["right"].to_pylist(),
                                               table["alone"].to_numpy(zero_copy_only=False), width)
            at, found = table["at"].to_numpy(), before + after > 0
            return pa.RecordBatch.from_pydict({"text_id": table["text_id"].to_numpy()[found],
                                               "start": (at - before)[found], "end": (at + after)[found]})

        held: list[pa.RecordBatch] = []
        n = 0
        for batch in batches:
            while batch.num_rows:
                part, batch = batch.slice(0, SORT_ROWS), batch.slice(SORT_ROWS)
                held.append(part)
                n += part.num_rows
                if n < SORT_ROWS:
                    continue
                table = pa.Table.from_batches(held)
                keys = table["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield spans(table.slice(0, whole))
                held, n = table.slice(whole).to_batches(), n - whole
        if n:
            yield spans(pa.Table.from_batches(held))

    return (surroundings.repartition("key").sortWithinPartitions("key")
            .mapInArrow(matched, "text_id bigint, start bigint, end bigint"))


def _strings(surroundings: DataFrame, span: int, width: int) -> DataFrame:
    """Hashes of the strings that begin ``first`` bytes before an anchor, for each of ``firsts``.

    They are ``width`` bytes long for a ``span`` of 1. A longer one gives what the strings
    beginning at ``first`` and at the ``span`` - 1 bytes before it have in common.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                first, n_left = np.array(row["firsts"]), len(row["left"])
                if span == 1:
                    first = (first[:, None] + np.arange(SPAN)).ravel()
                first = first[(first <= n_left) & (width - first - span + 1 <= len(row["right"]))]
                hashes = PrefixHashes(np.frombuffer(row["left"][::-1] + row["right"], np.uint8))
                strings = mix(hashes.of(n_left - first, n_left - first + width - span + 1))
                n = len(first)
                yield pa.RecordBatch.from_pydict({"string": strings.view(np.int64), "text_id": np.full(n, row["text_id"]),
                                                  "at": np.full(n, row["at"]), "first": first.astype(np.int64)})

    return surroundings.mapInArrow(hashed, "string bigint, text_id bigint, at bigint, first bigint")


def _occurring_twice(strings: DataFrame) -> DataFrame:
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    return strings.join(twice, "string", "left_semi")


def _counted_repeats(surroundings: DataFrame, width: int) -> DataFrame:
    """The same for groups of any size: strings of ``width`` bytes over an anchor are hashed, and equal hashes are counted.

    First the common parts of SPAN neighbouring strings each are counted. Where that part
    occurs once, none of them is a repeat.
    """
    every = surroundings.select("text_id", "at", "left", "right").dropDuplicates(["text_id", "at"])
    firsts = F.sequence(F.lit(0), F.lit(width - ANCHOR_BYTES), F.lit(SPAN))
    shared = _occurring_twice(_strings(every.withColumn("firsts", firsts), SPAN, width))
    likely = every.join(shared.groupBy("text_id", "at").agg(F.collect_set("first").alias("firsts")), ["text_id", "at"])
    places = _strings(likely, 1, width).select("string", "text_id", (F.col("at") - F.col("first")).alias("start")).distinct()
    return _occurring_twice(places).select("text_id", "start", (F.col("start") + width).alias("end"))


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """text_id and spans, the repeated parts of the text as an array of (start, end) in bytes; they may overlap."""
    anchors = staged(_anchors(docs, width), "anchors")
    kinds = staged(anchors.groupBy("around").agg(F.count("*").alias("n"), F.min(F.struct("text_id", "at", "right", "left")).alias("_one"))
                   .select("around", "n", "_one.*"), "surroundings")
    whole = (anchors.join(kinds.filter("n > 1").select("around"), "around", "left_semi")
             .select("text_id", F.greatest(F.col("at") - width, F.lit(0)).alias("start"), (F.col("at") + width).alias("end")))
    keyed = (kinds.select("text_id", "at", (F.col("n") == 1).alias("alone"), F.explode(F.array("right", "left")).alias("key"))
             .filter("key <> 0"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.max("alone").alias("_any")).filter("n > 1 and _any").drop("_any")
    surroundings = staged(_surroundings(docs, keyed.join(shared, "key"), width), "compared")
    spans = (whole.union(_sorted_repeats(surroundings.filter(F.col("n") <= MAX_GROUP), width))
             .union(_counted_repeats(surroundings.filter(F.col("n") > MAX_GROUP), width)))
    return spans.groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _with_codes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_codes``: the words of ``text`` as CODE_BYTES ASCII characters each, equal for equal words."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(start, end - start)
                data, offsets = text_bytes(part.column("text"))
                starts, ends = word_places(data, offsets)
                codes = mix(PrefixHashes(data).of(starts, ends)) & np.uint64(0x7F7F7F7F7F7F7F7F)
                places = (np.searchsorted(starts, offsets) * CODE_BYTES).astype(np.int32)
                column = pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(places), pa.py_buffer(codes))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "_codes"])

    return docs.mapInArrow(coded, StructType([*docs.schema, *StructType.fromDDL("_codes string")]))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans of which those that touch are one."""
    parts: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if parts and first <= parts[-1][1]:
            first, last = parts[-1][0], max(parts.pop()[1], last)
        parts.append((first, last))
    return parts


def _spans_of_words(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of a text's codes as spans of its bytes, from the first whole word to the end of the last."""
    starts, ends = word_places(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    whole = _merged([(-(-first // CODE_BYTES), min(last // CODE_BYTES, len(starts))) for first, last in spans])
    return [(int(starts[first]), int(ends[last - 1])) for first, last in whole]


def remove_repeats(docs: DataFrame, n_words: int | None = None) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans, kept_bytes and kept_text in place of ``text``.

    A byte goes if a string of WIDTH bytes over it also starts at another place of the
    table, in the same text or another; all places go, also those of repeated rows.
    With ``n_words``, that many words in a row take the place of the WIDTH bytes, however
    short they are and whatever white space parts them.
    n_spans counts the separate parts removed. Null counts as empty. kept_text leaves out
    characters of which only some bytes stay. Input columns of the new names are replaced.
    """
    added = StructType.fromDDL("n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary, kept_text string")
    keep = [c for c in docs.columns if c not in ("text", *added.names)]

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch.column("_text"), SLICE_BYTES):
                part, rows = batch.slice(start, end - start), []
                for text, spans in zip(part.column("_text").to_pylist(), part.column("_spans").to_pylist()):
                    data = (text or "").encode()
                    spans = [(s["start"], s["end"]) for s in spans or []]
                    spans = _spans_of_words(data, spans) if n_words and spans else _merged(spans)
                    kept, done = [], 0
                    for first, last in spans:
                        kept.append(data[done:first])
                        done = last
                    left = b"".join(kept) + data[done:]
                    rows.append((len(data), len(data) - len(left), len(spans), left, left.decode(errors="ignore")))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([*part.select(keep).columns, *map(pa.array, zip(*rows), types)], [*keep, *added.names])

    if n_words:
        found = repeated_spans(_with_codes(docs.select("text")).select(F.col("_codes").alias("text")), n_words * CODE_BYTES)
        named = _with_codes(docs).withColumn("_id", F.xxhash64("_codes"))
    else:
        found, named = repeated_spans(docs), docs.withColumn("_id", F.xxhash64("text"))
    spans = staged(found, "spans").withColumnsRenamed({"text_id": "_text_id", "spans": "_spans"})
    joined = named.withColumnRenamed("text", "_text").join(spans, F.col("_id") == F.col("_text_id"), "left")
    return joined.select(*keep, "_text", "_spans").mapInArrow(removed, StructType([*docs.select(*keep).schema, *added]))
