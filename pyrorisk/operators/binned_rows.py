"""Training rows in bins, and the best splits of tree nodes from sums per bin.

Every slot has at most 256 bins, bounded by thresholds between its training values. A
value is held as its ``code``, the number of its bin counted from the bin of zero, so
slots that a row does not use need no entry, however many there are. The rows lie in
blocks over all tasks. A level of a tree takes one pass: each task adds up the rows,
weight and weighted target of each bin of each node, the sums of a slot meet in one
task, and only the best splits reach the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrorisk.operators.components import staged
from pyrorisk.operators.neighbors import used_slots
from pyrorisk.operators.tree_rows import ROUNDING, TreeRows, chunks

#: Slots whose sums meet in one task.
SLOT_GROUP = 4096
BLOCK_ROWS = 1 << 16
#: Bits of a key for the code and the slot; those above hold the node.
CODE_BITS, SLOT_BITS = 12, 28
ZERO = 1 << (CODE_BITS - 1)

Sums = tuple[np.ndarray, np.ndarray]


@dataclass
class Bins:
    """The thresholds of all slots one after another, where each slot's begin, and how many of them lie below zero."""

    thresholds: np.ndarray
    start: np.ndarray
    zero: np.ndarray

    @classmethod
    def of_lists(cls, lists: list[np.ndarray]) -> Bins:
        sizes = [len(v) for v in lists]
        return cls(np.concatenate([*lists, np.zeros(0)]), np.append(0, np.cumsum(sizes)).astype(np.int64),
                   np.array([np.searchsorted(v, 0.0) for v in lists], dtype=np.int64))

    def codes(self, rows: TreeRows) -> TreeRows:
        """``rows`` with codes instead of values."""
        columns = np.zeros(rows.columns.shape, dtype=np.int16)
        for i, slot in enumerate(rows.common):
            columns[i] = np.searchsorted(self.thresholds[self.start[slot]:self.start[slot + 1]], rows.columns[i]) - self.zero[slot]
        first, size = self.start[rows.slot], self.start[rows.slot + 1] - self.start[rows.slot]
        code = -self.zero[rows.slot]
        for i in range(size.max(initial=0)):
            at = np.flatnonzero(size > i)
            code[at] += self.thresholds[first[at] + i] < rows.value[at]
        used = code != 0
        return TreeRows(rows.common, columns, rows.row[used], rows.slot[used], code[used], rows.y, rows.w)

    def threshold(self, slot: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The greatest value that goes left when codes up to ``code`` do."""
        return self.thresholds[self.start[slot] + self.zero[slot] + code]


def fit_bins(rows: DataFrame, slots: int, bins: int) -> Bins:
    """Thresholds halfway between the values of each slot of ``rows`` (slots, values), or between quantiles if it has more than ``bins``."""
    n = rows.count()
    entries = rows.select(F.explode(F.arrays_zip("slots", "values")).alias("e")).select(F.col("e.slots").alias("slot"), F.col("e.values").alias("value"))
    ranges = entries.groupBy("slot").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).toPandas()
    values = {slot: [low] for slot, low in zip(ranges["slot"], ranges["low"])}
    varied = ranges.loc[ranges["low"] != ranges["high"], ["slot"]]
    if len(varied):
        varied = entries.join(F.broadcast(rows.sparkSession.createDataFrame(varied.astype("int32"), "slot int")), "slot")
        distinct = varied.distinct()
        few = distinct.groupBy("slot").count().where(F.col("count") <= bins).select("slot")
        quantiles = F.percentile_approx("value", [i / bins for i in range(bins + 1)], 10_000)
        found = (distinct.join(F.broadcast(few), "slot").groupBy("slot").agg(F.collect_list("value").alias("found"))
                 .union(varied.join(F.broadcast(few), "slot", "left_anti").groupBy("slot").agg(quantiles.alias("found"))))
        values |= {r["slot"]: r["found"] for r in found.collect()}
    lists = [np.zeros(0)] * slots
    for slot, used in zip(ranges["slot"], ranges["n"]):
        known = np.unique(np.append(values[slot], [0.0] * (used < n)))
        lists[slot] = (known[1:] + known[:-1]) / 2
    return Bins.of_lists(lists)


@dataclass
class Block:
    """Some training rows as codes, with the ids of the rows and what the learner keeps of each."""

    rows: TreeRows
    ids: np.ndarray
    state: np.ndarray


def slot_count(df: DataFrame) -> int:
    vector = F.unwrap_udt("features")
    return int(df.select(F.coalesce(vector["size"], F.size(vector["values"]))).first()[0])


def binned_blocks(train: DataFrame, bins: int) -> tuple[RDD, Bins, int]:
    """The blocks of ``train``, persisted, with the thresholds of its slots and their number."""
    slots = slot_count(train)
    rows = staged(used_slots(train).select(F.col("row_id").cast("long").alias("row_id"), "slots", "values",
                                           F.col("label").cast("double").alias("y"), F.col("weight").cast("double").alias("w")), "training-rows")
    found = fit_bins(rows, slots, bins)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, BLOCK_ROWS):
            held = Block(found.codes(TreeRows.of(table)), table["row_id"].to_numpy(), np.zeros(table.num_rows))
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(held)]})

    blocks = rows.mapInArrow(packed, "block binary").rdd.map(lambda r: pickle.loads(r["block"]))
    return blocks.persist(StorageLevel.MEMORY_AND_DISK), found, slots


def summed(keys: np.ndarray, sums: np.ndarray) -> Sums:
    """Keys in order, each once, with the totals of their columns of ``sums``."""
    if not len(keys):
        return keys, sums
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(sums[:, order], first, axis=1)


def sums_of_bins(rows: TreeRows, at: np.ndarray, stats: np.ndarray, nodes: int) -> Sums:
    """Sums of ``stats`` per node, slot and code; ``at`` is the node of each row. Slots not used by most rows lack code zero."""
    parts = []
    for slot, column in zip(rows.common, rows.columns):
        low = int(column.min(initial=0))
        width = int(column.max(initial=0)) - low + 1
        place = at * width + (column - low)
        if nodes * width <= 4 * len(at) + 4096:
            found = np.flatnonzero(np.bincount(place, minlength=nodes * width))
            sums = np.stack([np.bincount(place, v, nodes * width)[found] for v in stats])
        else:
            found, sums = summed(place, stats)
        node, code = np.divmod(found, width)
        parts.append(((node << (SLOT_BITS + CODE_BITS)) + (int(slot) << CODE_BITS) + code + (low + ZERO), sums))
    keys = (at[rows.row] << (SLOT_BITS + CODE_BITS)) + (rows.slot << CODE_BITS) + rows.value + ZERO
    parts.append(summed(keys, stats[:, rows.row]))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts], axis=1)


@dataclass
class Cuts:
    """Splits of nodes: codes of ``slot`` up to ``code`` go left; with their gain and the sums of the left side and the node."""

    node: np.ndarray
    slot: np.ndarray
    code: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    total: np.ndarray

    def take(self, at: np.ndarray) -> Cuts:
        return Cuts(*[v[..., at] for v in vars(self).values()])

    @classmethod
    def joined(cls, parts: list[Cuts]) -> Cuts:
        return cls(*[np.concatenate(v, axis=-1) for v in zip(*[vars(p).values() for p in parts])])

    def best(self, least: float = ROUNDING) -> Cuts:
        """The cut of greatest gain of each node, that of the first slot if equal up to rounding.

        Nodes without a cut that gains more than the share ``least`` of their weight have none.
        """
        found = self.take(np.flatnonzero(self.gain > least * (np.abs(self.total[2]) + self.total[1])))
        if not len(found.node):
            return found
        found = found.take(np.lexsort((found.slot, found.node)))
        first = np.flatnonzero(np.append(True, found.node[1:] != found.node[:-1]))
        most = np.repeat(np.maximum.reduceat(found.gain, first), np.diff(np.append(first, len(found.node))))
        good = np.flatnonzero(found.gain >= most - ROUNDING * (np.abs(found.total[2]) + found.total[1]))
        return found.take(good[np.unique(found.node[good], return_index=True)[1]])


def cuts_of_slots(sums: Sums, totals: np.ndarray, min_leaf: int) -> Cuts:
    """The best cut of each node and varying slot; its gain is -inf if none leaves ``min_leaf`` rows on both sides.

    The gain is the fall of the weighted squared error of the target, which for a target
    of 0 and 1 is half that of the weighted Gini impurity.
    """
    keys, stats = summed(*sums)
    pair = keys >> CODE_BITS
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    if len(keys):
        rest = totals[:, pair[first] >> SLOT_BITS] - np.add.reduceat(stats, first, axis=1)
        some = rest[0] > 0.5
        keys, stats = summed(np.append(keys, (pair[first][some] << CODE_BITS) + ZERO), np.append(stats, rest[:, some], axis=1))
        pair = keys >> CODE_BITS
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    sizes = np.diff(np.append(first, len(keys)))
    left = np.cumsum(stats, axis=1)
    left -= np.repeat(left[:, first] - stats[:, first], sizes, axis=1)
    total = totals[:, pair >> SLOT_BITS]
    right = total - left
    valid = (np.minimum(left[0], right[0]) > min_leaf - 0.5) & (np.minimum(left[1], right[1]) > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(valid, left[2] ** 2 / left[1] + right[2] ** 2 / right[1] - total[2] ** 2 / total[1], -np.inf)
    if len(keys):
        most = np.repeat(np.maximum.reduceat(gain, first), sizes)
        good = np.flatnonzero((gain >= most - ROUNDING * (np.abs(total[2]) + total[1])) & np.repeat(sizes > 1, sizes))
        at = good[np.unique(pair[good], return_index=True)[1]]
    else:
        at = first
    return Cuts(pair[at] >> SLOT_BITS, pair[at] & ((1 << SLOT_BITS) - 1), (keys[at] & (2 * ZERO - 1)) - ZERO, gain[at], left[:, at], total[:, at])


def cuts_over_tasks(blocks: RDD, slots: int, nodes: int, placed: Callable[[Block], Iterator[tuple[TreeRows, np.ndarray, np.ndarray]]],
                    min_leaf: int, choose: Callable[[Cuts], Cuts] = Cuts.best) -> Cuts:
    """What ``choose`` keeps of the cuts of all slots, over all blocks.

    ``placed`` gives rows of a block with the node of each and their three stats: rows,
    weight and weighted target.
    """
    groups = -(-slots // SLOT_GROUP)

    def added(a: tuple, b: tuple) -> tuple:
        return *summed(np.append(a[0], b[0]), np.append(a[1], b[1], axis=1)), a[2] + b[2]

    def of_task(held: Iterator[Block]) -> Iterator[tuple[int, tuple]]:
        sums = np.zeros(0, dtype=np.int64), np.zeros((3, 0)), np.zeros((3, nodes))
        for block in held:
            for rows, at, stats in placed(block):
                sums = added(sums, (*sums_of_bins(rows, at, stats, nodes), np.stack([np.bincount(at, v, nodes) for v in stats])))
        group = ((sums[0] >> CODE_BITS) & ((1 << SLOT_BITS) - 1)) // SLOT_GROUP
        for g in range(groups):
            own = group == g
            yield g, (sums[0][own], sums[1][:, own], sums[2])

    found = (blocks.mapPartitions(of_task).reduceByKey(added, min(groups, blocks.getNumPartitions()))
             .map(lambda kv: choose(cuts_of_slots(kv[1][:2], kv[1][2], min_leaf))).collect())
    return choose(Cuts.joined(found))
