"""Tree ensembles MLlib lacks: extremely randomised trees and discrete AdaBoost over stumps.

Both learn from grouped aggregates over the distributed training rows; nothing but
per-node or per-bin totals ever reaches the driver.

* Extra trees grow all trees together. While a node holds many rows, two passes over
  the training rows split it: one finds every feature's range, from which seeded hashes
  draw the candidate features and one uniform threshold each, the other scores all
  candidates. The rows of a node that is small enough then go to one task, which grows
  the whole subtree. Subtrees are kept as a DataFrame because they grow with the
  training set; scoring sends each row to its subtree in every tree.
* AdaBoost adds up the weights of each bin in one pass per round, from which the best
  Gini stump of all slots follows (:mod:`pyrorisk.operators.binned_rows`).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyrorisk.operators.binned_rows import Block, binned_blocks, cuts_over_tasks, slot_count
from pyrorisk.operators.boosting import Rounds, SmallTree, sum_of_trees
from pyrorisk.operators.neighbors import used_slots
from pyrorisk.operators.tree_rows import TreeRows, best_candidates, children, chunks, grow, uniform
from pyrorisk.session import checkpoint_dir

LOG = logging.getLogger(__name__)

ADABOOST_BINS = 255
#: Rows with which a node is small enough to grow its subtree in one task.
SUBTREE_ROWS = 1 << 17
NODE_COLUMNS = ["feature", "threshold", "left", "share"]


@dataclass
class Crown:
    """The upper nodes of all trees, the roots first; a subtree hangs at each node without a left child (-1)."""

    tree: np.ndarray
    ids: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def roots(cls, trees_count: int) -> Crown:
        zeros = np.zeros(trees_count, dtype=np.int64)
        return cls(np.arange(trees_count, dtype=np.int32), zeros, zeros, zeros.astype(float), zeros - 1)

    @classmethod
    def of_lists(cls, nodes: dict[str, list]) -> Crown:
        return cls(np.array(nodes["tree"], dtype=np.int32), *(np.array(nodes[c]) for c in ("ids", "feature", "threshold", "left")))

    def lists(self) -> dict[str, list]:
        return {name: column.tolist() for name, column in vars(self).items()}

    def split(self, nodes: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> Crown:
        """With two children below each of ``nodes``."""
        n = len(self.tree)
        values = [np.append(self.feature, np.zeros(2 * len(nodes), dtype=np.int64)), np.append(self.threshold, np.zeros(2 * len(nodes))),
                  np.append(self.left, np.full(2 * len(nodes), -1))]
        values[0][nodes], values[1][nodes], values[2][nodes] = feature, threshold, n + 2 * np.arange(len(nodes))
        return Crown(np.append(self.tree, np.repeat(self.tree[nodes], 2)), np.append(self.ids, children(self.ids[nodes])), *values)

    def reached(self, rows: TreeRows, trees_count: int) -> Iterator[np.ndarray]:
        """Per tree, the node where each row leaves the crown."""
        for tree in range(trees_count):
            yield rows.walk(np.full(len(rows.y), tree), self.feature, self.threshold, self.left)

    def with_parts(self, rows: DataFrame, trees_count: int) -> DataFrame:
        """Every row once per tree, with the ``part`` in which it goes on."""
        if len(self.tree) == trees_count:
            return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(trees_count - 1))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in chunks(batches):
                parts = np.stack(list(self.reached(TreeRows.of(table), trees_count)), axis=1).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, parts.size + 1, trees_count, dtype=np.int32), parts.ravel())
                yield from table.append_column("parts", lists).to_batches()

        found = rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("parts", T.ArrayType(T.IntegerType()))]))
        return found.withColumn("part", F.explode("parts")).drop("parts")


@dataclass
class ExtraTreesModel:
    """The upper nodes of all trees, and the table of subtrees below them, one row with all its nodes per part."""

    crown: Crown
    subtrees: DataFrame
    trees_count: int

    @property
    def leaves(self) -> DataFrame:
        """part and class-1 share of every leaf."""
        nodes = self.subtrees.select("part", F.explode(F.arrays_zip("left", "share")).alias("n"))
        return nodes.where("n.left < 0").select("part", F.col("n.share").alias("share"))

    def score(self, df: DataFrame) -> DataFrame:
        """Mean leaf class-1 share over the trees; prediction when it exceeds 0.5."""
        blocks = max(1, math.ceil(df.count() / SUBTREE_ROWS))
        rows = used_slots(df.select(F.col("row_id").cast("long").alias("row_id"), "features")).withColumn("block", F.pmod(F.xxhash64("row_id"), F.lit(blocks)).cast("int"))
        subtrees = self.subtrees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

        def run(rows: pa.Table, subtree: pa.Table) -> pa.Table:
            if not rows.num_rows:
                return pa.table({"row_id": pa.array([], pa.int64()), "share": pa.array([], pa.float64())})
            feature, threshold, left, share = (subtree[c].combine_chunks().flatten().to_numpy() for c in NODE_COLUMNS)
            leaf = TreeRows.of(rows).walk(np.zeros(rows.num_rows, dtype=np.int64), feature, threshold, left)
            return pa.table({"row_id": rows["row_id"], "share": share[leaf]})

        shares = (self.crown.with_parts(rows, self.trees_count).groupBy("part", "block").cogroup(subtrees.groupBy("part", "block"))
                  .applyInArrow(run, "row_id long, share double")
                  .groupBy("row_id").agg((F.sum("share") / F.lit(float(self.trees_count))).alias("score")))
        checkpoint_dir(df.sparkSession)
        scored = df.join(shares, "row_id").withColumn("prediction", (F.col("score") > 0.5).cast("int"))
        return scored.checkpoint(eager=True)


def _ranges_of_nodes(rows: DataFrame, crown: Crown, nodes: np.ndarray, trees_count: int) -> DataFrame:
    """Per node of ``nodes`` and slot used there: entries, least and greatest entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            held = TreeRows.of(table)
            for reached in crown.reached(held, trees_count):
                inside = np.flatnonzero(np.isin(reached, nodes))
                if len(inside):
                    order = inside[np.argsort(reached[inside], kind="stable")]
                    found = held.take(order).ranges(reached[order])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["node", "slot", "entries", "low", "high"])

    found = rows.mapInArrow(run, "node long, slot long, entries long, low double, high double")
    return found.groupBy("node", "slot").agg(F.sum("entries").alias("entries"), F.min("low").alias("low"), F.max("high").alias("high"))


def _draw(ranges: DataFrame, crown: Crown, nodes: np.ndarray, sizes: np.ndarray, k: int, seed: int) -> tuple[np.ndarray, ...]:
    """The candidates (node, slot, threshold) of large nodes, as :func:`drawn` gives them for nodes inside one task."""
    known = ranges.sparkSession.createDataFrame(
        list(zip(nodes.tolist(), crown.tree[nodes].tolist(), crown.ids[nodes].tolist(), sizes.tolist())), "node long, tree int, id long, size double")
    slot, some_zero = F.col("slot").cast("int"), F.col("entries") < F.col("size")
    order = Window.partitionBy("node").orderBy(F.xxhash64(F.lit(seed), "tree", "id", slot), "slot")
    found = (ranges.join(F.broadcast(known), "node")
             .withColumn("low", F.when(some_zero, F.least("low", F.lit(0.0))).otherwise(F.col("low")))
             .withColumn("high", F.when(some_zero, F.greatest("high", F.lit(0.0))).otherwise(F.col("high")))
             .where("high > low").withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= k)
             .select("node", "slot", "turn", "low", "high").toPandas().sort_values(["node", "turn"]))
    node, slot, low, high = (found[c].to_numpy() for c in ("node", "slot", "low", "high"))
    return node, slot, low + uniform(np.int32(seed + 1), crown.tree[node], crown.ids[node], slot.astype(np.int32)) * (high - low)


def _below(rows: DataFrame, crown: Crown, candidates: tuple[np.ndarray, ...], trees_count: int) -> np.ndarray:
    """Rows, weight and weight of class 1 at or below each candidate's threshold, over all rows."""
    node, slot, threshold = candidates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            held = TreeRows.of(table)
            for tree, reached in enumerate(crown.reached(held, trees_count)):
                own = np.flatnonzero(crown.tree[node] == tree)
                if len(own):
                    order = np.argsort(reached, kind="stable")
                    reached, sorted_rows = reached[order], held.take(order)
                    found = sorted_rows.below(reached, sorted_rows.totals(reached, len(crown.tree)), node[own], slot[own], threshold[own])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (own, *found)], ["candidate", "n", "w", "wy"])

    sums = (rows.mapInArrow(run, "candidate long, n double, w double, wy double")
            .groupBy("candidate").agg(F.sum("n"), F.sum("w"), F.sum("wy")).toPandas().sort_values("candidate"))
    return sums.to_numpy().T[1:]


def _grow_crown(rows: DataFrame, trees_count: int, k: int, seed: int, subtree_rows: int) -> Crown:
    """Split nodes over all tasks, a level at a time, until each holds at most ``subtree_rows`` rows or cannot be split."""
    crown = Crown.roots(trees_count)
    total = rows.agg(F.count(F.lit(1)), F.sum("w"), F.sum(F.col("w") * F.col("y"))).first()
    totals = np.repeat(np.array(total, dtype=float)[:, None], trees_count, axis=1)
    large = np.arange(trees_count)
    while len(large := large[totals[0][large] > subtree_rows]):
        candidates = _draw(_ranges_of_nodes(rows, crown, large, trees_count), crown, large, totals[0][large], k, seed)
        if not len(candidates[0]):
            break
        below = _below(rows, crown, candidates, trees_count)
        best = best_candidates(candidates[0], below, totals)
        nodes, slot, threshold = (c[best] for c in candidates)
        large = len(crown.tree) + np.arange(2 * len(nodes))
        crown = crown.split(nodes, slot, threshold)
        both = np.stack([below[:, best], totals[:, nodes] - below[:, best]], axis=2)
        totals = np.concatenate([totals, both.reshape(3, -1)], axis=1)
        LOG.debug("extra trees: %d nodes split over all tasks", len(nodes))
    return crown


def fit_extra_trees(train: DataFrame, trees_count: int = 100, seed: int = 42, subtree_rows: int = SUBTREE_ROWS) -> ExtraTreesModel:
    """Grow ``trees_count`` extremely randomised trees on all training rows (no bootstrap).

    At each node: the sqrt(d) candidate features are the non-constant features of
    smallest seeded hash (a constant feature does not count towards the draw, as in
    the original algorithm); each gets one threshold drawn uniformly between its node
    minimum and maximum; the candidate with the lowest weighted Gini of the children
    wins. Nodes grow until pure or unsplittable; every split leaves weight on both sides,
    so growth ends.
    """
    k = max(1, int(math.sqrt(slot_count(train))))
    rows = used_slots(train).select("slots", "values", F.col("label").cast("double").alias("y"), F.col("weight").cast("double").alias("w"))
    crown = _grow_crown(rows, trees_count, k, seed, subtree_rows)

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        nodes = grow(TreeRows.of(table), crown.tree[part], crown.ids[part], k, seed)
        return pa.table({"part": pa.array([part], pa.int32()), **{c: pa.array([v]) for c, v in zip(NODE_COLUMNS, nodes)}})

    subtrees = crown.with_parts(rows, trees_count).repartition(trees_count, "part").groupBy("part").applyInArrow(
        run, "part int, feature array<long>, threshold array<double>, left array<long>, share array<double>")
    checkpoint_dir(train.sparkSession)
    return ExtraTreesModel(crown, subtrees.checkpoint(eager=True), trees_count)


@dataclass
class AdaBoostModel:
    """Stumps (feature, threshold, left class, right class) with their vote weights alpha."""

    stumps: list[tuple[int, float, int, int, float]]

    def score(self, df: DataFrame) -> DataFrame:
        """Share of the alpha that votes class 1; prediction when it exceeds 0.5."""
        trees = [stump_tree(j, t, [left * alpha, right * alpha]) for j, t, left, right, alpha in self.stumps]
        total = sum(alpha for *_, alpha in self.stumps) or 1.0
        scored = sum_of_trees(df, trees, "score").withColumn("score", F.col("score") / F.lit(float(total)))
        return scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def stump_tree(slot: int, threshold: float, values: list[float]) -> SmallTree:
    return SmallTree(np.array([slot, 0, 0]), np.array([threshold, 0.0, 0.0]), np.array([1, -1, -1]), np.array([0.0, *values]))


def fit_adaboost(train: DataFrame, rounds: int = 50, bins: int = ADABOOST_BINS) -> AdaBoostModel:
    """Discrete AdaBoost (SAMME, two classes, rate 1) over weighted-Gini stumps on binned features."""
    blocks, found, slots = binned_blocks(train, bins)

    def missed(block: Block, tree: SmallTree) -> np.ndarray:
        """The alpha of the rows that a stump gets wrong; its leaves hold alpha for class 1 and -alpha for class 0."""
        votes = tree.value[tree.leaves(block.rows)]
        return np.where((votes > 0) != (block.rows.y > 0), np.abs(votes), 0.0)

    state = Rounds(blocks, missed)
    stumps: list[tuple[int, float, int, int, float]] = []
    for _ in range(rounds):
        current = state.current()

        def placed(block: Block) -> Iterator[tuple[TreeRows, np.ndarray, np.ndarray]]:
            weight = np.exp(current(block).state)
            yield block.rows, np.zeros(len(weight), dtype=np.int64), np.stack([np.ones(len(weight)), weight, weight * block.rows.y])

        best = cuts_over_tasks(state.blocks, slots, 1, placed, min_leaf=1, choose=lambda cuts: cuts.best(least=-1.0))
        if not len(best.node):
            break
        sides = [(side[1, 0] - side[2, 0], side[2, 0]) for side in (best.left, best.total - best.left)]
        left, right = (int(ones > zeros) for zeros, ones in sides)
        error = max(sum(min(side) for side in sides) / best.total[1, 0], 0.0)
        stump = int(best.slot[0]), float(found.threshold(best.slot, best.code)[0]), left, right
        if error < 1e-12 or error >= 0.5:
            if error < 0.5 or not stumps:
                stumps.append((*stump, 1.0))
            break
        alpha = math.log((1 - error) / error)
        stumps.append((*stump, alpha))
        state.add(stump_tree(stump[0], float(best.code[0]), [alpha * (2 * left - 1), alpha * (2 * right - 1)]))
    state.end()
    return AdaBoostModel(stumps)
