"""Log-loss boosting of shallow regression trees, and the small trees and rounds of any boosting.

Every round grows one small tree from sums per bin (:mod:`pyrorisk.operators.binned_rows`).
What a row has gathered from earlier rounds stays with its block and is brought up to
date every few rounds, so no step goes back to the first tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrorisk.operators.binned_rows import Bins, Block, Cuts, binned_blocks, cuts_over_tasks
from pyrorisk.operators.neighbors import used_slots
from pyrorisk.operators.tree_rows import TreeRows

#: Rounds after which the blocks are brought up to date.
KEPT_ROUNDS = 10


@dataclass
class SmallTree:
    """Nodes of one tree, the root first; the right child follows the left one, and leaves have none (-1)."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def root(cls) -> SmallTree:
        return cls(np.zeros(1, dtype=np.int64), np.zeros(1), np.full(1, -1), np.zeros(1))

    def split(self, cuts: Cuts, first: int) -> SmallTree:
        """With two children below the nodes of ``cuts``, which are counted from ``first``; a node's value is its mean target."""
        n, new = len(self.left), 2 * len(cuts.node)
        feature, threshold, left = (np.append(v, np.full(new, fill)) for v, fill in ((self.feature, 0), (self.threshold, 0.0), (self.left, -1)))
        at = first + cuts.node
        feature[at], threshold[at], left[at] = cuts.slot, cuts.code, n + 2 * np.arange(len(at))
        right = cuts.total - cuts.left
        return SmallTree(feature, threshold, left, np.append(self.value, np.stack([cuts.left[2] / cuts.left[1], right[2] / right[1]], axis=1).ravel()))

    def of_values(self, bins: Bins, rate: float) -> SmallTree:
        """With thresholds for values instead of codes, and its own values times ``rate``."""
        inner = self.left >= 0
        threshold = np.zeros(len(inner))
        threshold[inner] = bins.threshold(self.feature[inner], self.threshold[inner].astype(np.int64))
        return SmallTree(self.feature, threshold, self.left, self.value * rate)

    def leaves(self, rows: TreeRows) -> np.ndarray:
        return rows.walk(np.zeros(len(rows.y), dtype=np.int64), self.feature, self.threshold, self.left)


def sum_of_trees(df: DataFrame, trees: list[SmallTree], name: str) -> DataFrame:
    """``df`` with the column ``name``, the sum of the values of the leaves that each row reaches."""
    @F.arrow_udf("double")
    def total(slots: pa.Array, values: pa.Array) -> pa.Array:
        rows = TreeRows.of(pa.table({"slots": slots, "values": values}))
        return pa.array(sum((tree.value[tree.leaves(rows)] for tree in trees), np.zeros(len(slots))))

    rows = used_slots(df.withColumn("_features", F.col("features")))
    return rows.withColumn(name, total("slots", "values")).drop("slots", "values").withColumnRenamed("_features", "features")


@dataclass
class BoostedTreesModel:
    """Trees whose summed values are half the log odds of class 1."""

    trees: list[SmallTree]

    def score(self, df: DataFrame) -> DataFrame:
        scored = sum_of_trees(df, self.trees, "_margin").withColumn("score", 1 / (1 + F.exp(-2 * F.col("_margin")))).drop("_margin")
        return scored.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))

    def lists(self) -> list[dict[str, list]]:
        return [{name: column.tolist() for name, column in vars(tree).items()} for tree in self.trees]

    @classmethod
    def of_lists(cls, trees: list[dict[str, list]]) -> BoostedTreesModel:
        return cls([SmallTree(**{name: np.array(column) for name, column in tree.items()}) for tree in trees])


class Rounds:
    """The blocks during boosting; ``gathered`` adds what a tree means for the rows of a block to their state."""

    def __init__(self, blocks: RDD, gathered: Callable[[Block, SmallTree], np.ndarray]) -> None:
        self.blocks, self.gathered = blocks, gathered
        self.new: list[SmallTree] = []
        self.before: list[RDD] = []

    def add(self, tree: SmallTree) -> None:
        self.new.append(tree)
        if len(self.new) == KEPT_ROUNDS:
            self.before.append(self.blocks)
            self.blocks = self.blocks.map(self.current()).persist(StorageLevel.MEMORY_AND_DISK)
            self.new = []
        elif len(self.new) == 2 and self.before:
            self.before.pop().unpersist()

    def current(self) -> Callable[[Block], Block]:
        new, gathered = list(self.new), self.gathered
        return lambda block: replace(block, state=sum((gathered(block, tree) for tree in new), block.state))

    def end(self) -> None:
        for blocks in (*self.before, self.blocks):
            blocks.unpersist()


def _grow(rounds: Rounds, slots: int, target: Callable[[Block], np.ndarray], depth: int, min_leaf: int) -> SmallTree:
    """A regression tree for ``target``, level by level."""
    tree, first, current = SmallTree.root(), 0, rounds.current()
    for _ in range(depth):
        n_nodes = len(tree.left) - first

        def placed(block: Block, tree: SmallTree = tree, first: int = first) -> Iterator[tuple[TreeRows, np.ndarray, np.ndarray]]:
            at = tree.leaves(block.rows) - first
            values = target(current(block))
            rows, inside = block.rows, np.flatnonzero(at >= 0)
            if len(inside) < len(at):
                rows, at, values = rows.take(inside), at[inside], values[inside]
            yield rows, at, np.stack([np.ones(len(at)), np.ones(len(at)), values])

        cuts = cuts_over_tasks(rounds.blocks, slots, n_nodes, placed, min_leaf)
        if not len(cuts.node):
            break
        if first == 0:
            tree.value[0] = cuts.total[2, 0] / cuts.total[1, 0]
        tree, first = tree.split(cuts, first), len(tree.left)
    return tree


def fit_boosted_trees(train: DataFrame, rounds: int, depth: int, rate: float, bins: int, min_leaf: int = 1) -> BoostedTreesModel:
    """Gradient boosting with log loss: the first tree fits the classes -1 and 1, the others the gradient at what was found so far."""
    blocks, found, slots = binned_blocks(train, bins)
    state = Rounds(blocks, lambda block, tree: tree.value[tree.leaves(block.rows)])
    trees: list[SmallTree] = []

    def gradient(block: Block) -> np.ndarray:
        sign = 2 * block.rows.y - 1
        return 4 * sign / (1 + np.exp(np.minimum(2 * sign * block.state, 700)))

    for number in range(rounds):
        tree = _grow(state, slots, gradient if number else lambda block: 2 * block.rows.y - 1, depth, min_leaf)
        if len(tree.left) == 1:
            # No split improves the fit: one class alone, or rows that no input tells apart.
            tree.value[0] = _mean(state, gradient if number else lambda block: 2 * block.rows.y - 1)
        tree = replace(tree, value=tree.value * (rate if number else 1.0))
        trees.append(tree.of_values(found, 1.0))
        state.add(tree)
    state.end()
    return BoostedTreesModel(trees)


def _mean(rounds: Rounds, target: Callable[[Block], np.ndarray]) -> float:
    current = rounds.current()
    total, n = rounds.blocks.map(lambda block: np.array([target(current(block)).sum(), len(block.ids)])).sum()
    return float(total / n)
