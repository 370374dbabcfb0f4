"""Decision trees and bootstrapped forests on binned rows, with any number of slots.

Nodes with many rows are split over all tasks, a level of all trees at a time. The rows
of a node that is small enough then go to one task, which grows the whole subtree.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrorisk.operators.binned_rows import Bins, Block, Cuts, binned_blocks, cuts_of_slots, cuts_over_tasks, sums_of_bins
from pyrorisk.operators.components import staged
from pyrorisk.operators.tree_rows import TreeRows, children, hash_of, uniform
from pyrorisk.operators.trees import SUBTREE_ROWS, Crown, ExtraTreesModel

#: Levels after which the blocks keep how far their rows came.
KEPT_LEVELS = 5
SUBTREE = "part int, feature array<long>, threshold array<double>, left array<long>, share array<double>, gain array<double>"
#: Chances of being drawn at most 0, 1, 2, ... times, when as many rows are drawn as there are.
DRAWS = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])


@dataclass
class Growth:
    """How trees grow: ``candidates`` slots are tried per split (None for all), ``bootstrap`` draws rows anew for each tree."""

    trees_count: int
    max_depth: int
    min_leaf: int
    candidates: int | None
    bootstrap: bool
    seed: int

    def sample(self, block: Block, tree: int) -> np.ndarray:
        """Rows, weight and weight of class 1 that each row of the block brings to a tree."""
        times = np.ones(len(block.ids))
        if self.bootstrap:
            times = np.searchsorted(DRAWS, uniform(np.int32(self.seed), np.int32(tree), block.ids)).astype(float)
        return np.stack([times, times * block.rows.w, times * block.rows.w * block.rows.y])

    def drawn(self, cuts: Cuts, tree: np.ndarray, ids: np.ndarray) -> Cuts:
        """The cuts of the slots that each node tries: those of smallest hash among the slots that vary there."""
        if self.candidates is None:
            return cuts
        node = cuts.node
        order = np.lexsort((cuts.slot, hash_of(np.int32(self.seed), tree[node].astype(np.int32), ids[node], cuts.slot.astype(np.int32)), node))
        return cuts.take(order[np.arange(len(order)) - np.searchsorted(node[order], node[order]) < self.candidates])


@dataclass
class ForestModel(ExtraTreesModel):
    """Trees with the ``gain`` of each split; ``crown_gains`` are those of the upper nodes."""

    crown_gains: np.ndarray

    def importances(self, slots: int) -> np.ndarray:
        """Share of each slot in the fall of impurity, each tree counting the same."""
        spark, crown = self.subtrees.sparkSession, self.crown
        parts = spark.createDataFrame(list(zip(range(len(crown.tree)), crown.tree.tolist())), "part int, tree int")
        inner = np.flatnonzero(crown.left >= 0)
        upper = spark.createDataFrame(list(zip(crown.tree[inner].tolist(), crown.feature[inner].tolist(), self.crown_gains[inner].tolist())),
                                      "tree int, slot long, gain double")
        nodes = self.subtrees.select("part", F.explode(F.arrays_zip("feature", "left", "gain")).alias("n")).where("n.left >= 0")
        gains = (nodes.join(F.broadcast(parts), "part").select("tree", F.col("n.feature").alias("slot"), F.col("n.gain").alias("gain"))
                 .union(upper).groupBy("tree", "slot").agg(F.sum("gain").alias("gain")))
        shares = gains.withColumn("share", F.col("gain") / F.sum("gain").over(Window.partitionBy("tree")))
        found = shares.groupBy("slot").agg(F.sum("share").alias("share")).toPandas()
        values = np.zeros(slots)
        values[found["slot"]] = found["share"]
        return values / (values.sum() or 1.0)


def _reached(block: Block, crown: Crown, trees_count: int) -> Iterator[np.ndarray]:
    """Per tree, the node where each row leaves the crown; the block may know how far its rows came before."""
    for tree in range(trees_count):
        start = block.state[tree].astype(np.int64) if block.state.ndim == 2 else np.full(len(block.ids), tree)
        yield block.rows.walk(start, crown.feature, crown.threshold, crown.left)


def _of_slots(rows: TreeRows, at: np.ndarray, wanted: np.ndarray) -> TreeRows:
    """``rows`` with the entries of the slots that their node wants, ``wanted`` being a table of nodes and slots."""
    common = wanted[:, rows.common].any(axis=0)
    node = at[rows.row]
    kept = (node >= 0) & wanted[node, rows.slot]
    return TreeRows(rows.common[common], rows.columns[common], rows.row[kept], rows.slot[kept], rows.value[kept], rows.y, rows.w)


def _drawn_over_tasks(blocks: RDD, slots: int, growth: Growth, crown: Crown, nodes: np.ndarray, tried: int) -> Cuts:
    """The cuts that ``nodes`` draw from their ``tried`` slots of smallest hash."""

    def placed(block: Block) -> Iterator[tuple[TreeRows, np.ndarray, np.ndarray]]:
        for tree, reached in enumerate(_reached(block, crown, growth.trees_count)):
            own = np.flatnonzero(crown.tree[nodes] == tree)
            if not len(own):
                continue
            number = np.full(len(crown.tree), -1)
            number[nodes[own]] = np.arange(len(own))
            rows, at, stats = block.rows, number[reached], growth.sample(block, tree)
            if tried < slots:
                wanted = np.zeros((len(own), slots), dtype=bool)
                for i, node in enumerate(nodes[own]):
                    order = hash_of(np.int32(growth.seed), np.int32(tree), crown.ids[node], np.arange(slots, dtype=np.int32))
                    wanted[i, np.argpartition(order, tried)[:tried]] = True
                rows = _of_slots(rows, at, wanted)
            inside = np.flatnonzero((at >= 0) & (stats[0] > 0))
            if len(inside):
                yield rows.take(inside), own[at[inside]], stats[:, inside]

    tree, ids = crown.tree[nodes], crown.ids[nodes]
    return cuts_over_tasks(blocks, slots, len(nodes), placed, growth.min_leaf, lambda cuts: growth.drawn(cuts, tree, ids))


def _grow_crown(blocks: RDD, slots: int, growth: Growth, subtree_rows: int) -> tuple[RDD, Crown, np.ndarray, np.ndarray]:
    """The blocks, and the nodes split over all tasks with the depth and gain of each."""
    crown, before = Crown.roots(growth.trees_count), None
    depth, gains = np.zeros(growth.trees_count, dtype=np.int64), np.zeros(growth.trees_count)
    rows = blocks.map(lambda block: len(block.ids)).sum()
    large = np.arange(growth.trees_count) if rows > subtree_rows else np.zeros(0, dtype=np.int64)
    # Most slots vary in a large node, so a few more than it draws are enough; nodes where they are not try all.
    k = growth.candidates or slots
    tried = min(2 * k + 32, slots)
    for level in range(growth.max_depth):
        if not len(large):
            break
        cuts = _drawn_over_tasks(blocks, slots, growth, crown, large, tried)
        short = np.flatnonzero(np.bincount(cuts.node, minlength=len(large)) < k)
        if tried < slots and len(short):
            more = _drawn_over_tasks(blocks, slots, growth, crown, large[short], slots)
            more.node = short[more.node]
            cuts = Cuts.joined([cuts.take(np.flatnonzero(~np.isin(cuts.node, short))), more])
        cuts = cuts.best()
        nodes, n = large[cuts.node], len(crown.tree)
        crown = crown.split(nodes, cuts.slot, cuts.code)
        gains[nodes] = cuts.gain
        gains, depth = np.append(gains, np.zeros(2 * len(nodes))), np.append(depth, np.full(2 * len(nodes), level + 1))
        sizes = np.stack([cuts.left[0], cuts.total[0] - cuts.left[0]], axis=1).ravel()
        large = n + np.flatnonzero(sizes > subtree_rows)
        if before is not None:
            before.unpersist()
            before = None
        if level % KEPT_LEVELS == KEPT_LEVELS - 1:
            before, blocks = blocks, blocks.map(lambda block, crown=crown: replace(
                block, state=np.stack(list(_reached(block, crown, growth.trees_count))).astype(np.int32))).persist(StorageLevel.MEMORY_AND_DISK)
    return blocks, crown, depth, gains


def _joined(parts: list[tuple[TreeRows, np.ndarray]]) -> tuple[TreeRows, np.ndarray]:
    """The rows of several blocks as one; slots common in some blocks alone become single entries."""
    common = parts[0][0].common
    for rows, _ in parts[1:]:
        common = np.intersect1d(common, rows.common)
    first = np.cumsum([0] + [len(rows.y) for rows, _ in parts])
    entries, columns = [], []
    for start, (rows, _) in zip(first, parts):
        kept = np.isin(rows.common, common)
        columns.append(rows.columns[kept])
        slot, row = np.nonzero(rows.columns[~kept])
        entries += [(rows.row + start, rows.slot, rows.value), (row + start, rows.common[~kept][slot], rows.columns[~kept][slot, row].astype(np.int64))]
    row, slot, value = (np.concatenate(v) for v in zip(*entries))
    y, w = (np.concatenate([getattr(rows, c) for rows, _ in parts]) for c in ("y", "w"))
    return TreeRows(common, np.concatenate(columns, axis=1), row, slot, value, y, w), np.concatenate([stats for _, stats in parts], axis=1)


def grow_subtree(rows: TreeRows, stats: np.ndarray, tree: int, root: int, depth: int, growth: Growth) -> tuple[np.ndarray, ...]:
    """Feature, code, left child (the right one follows it; -1 in leaves), class-1 share and gain of every node below ``root``."""
    ids, at = np.array([root], dtype=np.int64), np.zeros(len(rows.y), dtype=np.int64)
    levels, count = [], 1
    while len(ids):
        n = len(ids)
        totals = np.stack([np.bincount(at, v, n) for v in stats])
        level = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.full(n, -1), totals[2] / totals[1], np.zeros(n)
        levels.append(level)
        mixed = np.minimum(totals[2], totals[1] - totals[2]) > 1e-12 * totals[1]
        if depth + len(levels) > growth.max_depth or not mixed.any():
            break
        inside = np.flatnonzero(mixed[at])
        rows, at, stats = rows.take(inside), at[inside], stats[:, inside]
        cuts = growth.drawn(cuts_of_slots(sums_of_bins(rows, at, stats, n), totals, growth.min_leaf), np.full(n, tree), ids).best()
        split = cuts.node
        level[0][split], level[1][split], level[2][split], level[4][split] = cuts.slot, cuts.code, count + 2 * np.arange(len(split)), cuts.gain
        moving = np.flatnonzero(level[2][at] >= 0)
        child = (level[2][at] - count + rows.above(level[0][at], level[1][at]))[moving]
        rows, at, stats, ids = rows.take(moving), child, stats[:, moving], children(ids[split]) if len(split) else ids[:0]
        count += 2 * len(split)
    return tuple(np.concatenate(part) for part in zip(*levels))


def _with_values(feature: np.ndarray, code: np.ndarray, left: np.ndarray, bins: Bins) -> np.ndarray:
    """The thresholds of inner nodes as values."""
    inner, threshold = left >= 0, np.zeros(len(left))
    threshold[inner] = bins.threshold(feature[inner], code[inner].astype(np.int64))
    return threshold


def fit_forest(train: DataFrame, trees_count: int, max_depth: int, min_leaf: int, bins: int, seed: int,
               subtree_rows: int = SUBTREE_ROWS) -> ForestModel:
    """``trees_count`` weighted Gini trees; more than one are bootstrapped and try the square root of the slots at each split."""
    blocks, found, slots = binned_blocks(train, bins)
    many = trees_count > 1
    growth = Growth(trees_count, max_depth, min_leaf, max(1, math.ceil(math.sqrt(slots))) if many else None, many, seed)
    blocks, crown, depth, gains = _grow_crown(blocks, slots, growth, subtree_rows)

    def dealt(block: Block) -> Iterator[tuple[int, tuple[TreeRows, np.ndarray]]]:
        for tree, reached in enumerate(_reached(block, crown, trees_count)):
            stats = growth.sample(block, tree)
            drawn = np.flatnonzero(stats[0] > 0)
            for part in np.unique(reached[drawn]):
                own = drawn[reached[drawn] == part]
                yield int(part), (block.rows.take(own), stats[:, own])

    def grown(held: Iterator[tuple[int, tuple[TreeRows, np.ndarray]]]) -> Iterator[tuple[bytes]]:
        parts: dict[int, list] = {}
        for part, rows in held:
            parts.setdefault(part, []).append(rows)
        for part, rows in parts.items():
            feature, code, left, share, gain = grow_subtree(*_joined(rows), int(crown.tree[part]), int(crown.ids[part]), int(depth[part]), growth)
            yield (pickle.dumps((part, feature, _with_values(feature, code, left, found), left, share, gain)),)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                part, *nodes = pickle.loads(value.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([v]) for v in nodes]],
                                                 ["part", "feature", "threshold", "left", "share", "gain"])

    dealt_rows = blocks.flatMap(dealt).partitionBy(len(crown.tree), lambda part: part)
    subtrees = staged(train.sparkSession.createDataFrame(dealt_rows.mapPartitions(grown), "subtree binary").mapInArrow(listed, SUBTREE), "subtrees")
    blocks.unpersist()
    upper = Crown(crown.tree, crown.ids, crown.feature, _with_values(crown.feature, crown.threshold, crown.left, found), crown.left)
    return ForestModel(upper, subtrees, trees_count, gains)
