"""Hard negatives: for an anchor and one of its positives, other-label vectors that score nearly as high.

Vectors lie in shards of bounded size, each packed into an R-tree by sort-tile-recursive
packing: rows are sorted and tiled by label, then by the widest coordinates. The box of
a node gives, coordinate by coordinate, the interval of inner products that its rows can
have with an anchor. A search takes nodes from a queue by falling upper bound, leaves
out boxes that lie outside the wanted scores or labels or strictly below the kth best,
and carries the kth best score from shard to shard of its task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrorisk.llm.vector_search import dealt, matrix, meetings
from pyrorisk.operators.components import staged

SHARD_ROWS = 8192
LEAF_ROWS = 128
FANOUT = 8
#: Coordinates that rows are tiled by after their label.
TILED_BY = 2
BLOCK_ANCHORS = 512
NO_LIMIT = 2**62

WANTED = "array<struct<key: bigint, low: bigint, high: bigint>>"


def tiled(columns: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """``rows`` in the order of sort-tile-recursive packing into leaves: tiled by the first column, each tile by the rest."""
    rows = rows[np.argsort(columns[0][rows], kind="stable")]
    leaves = -(-len(rows) // LEAF_ROWS)
    if len(columns) == 1 or leaves == 1:
        return rows
    per_tile = LEAF_ROWS * -(-leaves // int(np.ceil(leaves ** (1 / len(columns)))))
    return np.concatenate([tiled(columns[1:], rows[at:at + per_tile]) for at in range(0, len(rows), per_tile)])


class PackedBoxes:
    """R-tree over one shard. Nodes are numbered from the leaves up to the root; the label counts as coordinate 0 of a box."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        widest = np.argsort(-vectors.std(0), kind="stable")[:TILED_BY]
        order = tiled([labels, *vectors.T[widest]], np.arange(len(ids)))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        points = np.column_stack([self.labels, self.vectors])
        starts, total, first = np.arange(0, len(ids), LEAF_ROWS), len(ids), 0
        low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        self.inside = [(s, min(s + LEAF_ROWS, total)) for s in starts.tolist()]
        self.leaves = level = len(starts)
        lows, highs = [low], [high]
        while level > 1:
            starts = np.arange(0, level, FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.inside += [(first + s, first + min(s + FANOUT, level)) for s in starts.tolist()]
            first, level = first + level, len(starts)
            lows.append(low)
            highs.append(high)
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and node, the least and the greatest inner product that a vector in the node's box can have."""
        up, down, low, high = np.maximum(anchors, 0), np.minimum(anchors, 0), self.low[:, 1:].T, self.high[:, 1:].T
        return up @ low + down @ high, up @ high + down @ low

    def may_hold(self, label: int, same: bool) -> np.ndarray:
        """Nodes that can hold rows of this label, or of another one."""
        low, high = self.low[:, 0], self.high[:, 0]
        return (low <= label) & (label <= high) if same else (low != label) | (high != label)


@dataclass
class Best:
    """The k best rows so far that score from ``low`` to ``high``, ties to the smaller id."""

    k: int
    low: float
    high: float
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if not fits.any():
            return
        scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.k:
            self.low = max(self.low, self.scores[-1])


def search(tree: PackedBoxes, anchor_id: int, anchor: np.ndarray, label: int, same: bool, least: np.ndarray, greatest: np.ndarray,
           wanted: list[Best]) -> None:
    """Fill each of ``wanted`` from the tree, best boxes first."""
    allowed = tree.may_hold(label, same)

    def wants(node: int) -> bool:
        return bool(allowed[node]) and any(least[node] <= best.high and greatest[node] >= best.low for best in wanted)

    waiting = [(-greatest[-1], len(tree.inside) - 1)]
    while waiting:
        node = heapq.heappop(waiting)[1]
        if not wants(node):
            continue
        start, end = tree.inside[node]
        if node >= tree.leaves:
            for child in range(start, end):
                if wants(child):
                    heapq.heappush(waiting, (-greatest[child], child))
            continue
        fits = ((tree.labels[start:end] == label) == same) & (tree.ids[start:end] != anchor_id)
        scores, ids = (tree.vectors[start:end] @ anchor)[fits], tree.ids[start:end][fits]
        for best in wanted:
            best.add(scores, ids)


def _best_rows(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """anchor_id, key, rank, vec_id and score: the k best rows for each wanted range of scores of each anchor.

    ``anchors`` has vec_id, label, vector and ``wanted``, the ranges with their keys.
    Every anchor meets every row once.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for asked, shard in meetings(batches, SHARD_ROWS):
            if asked is not now:
                now, vectors, low = asked, matrix(asked), {}
                ids, labels, ranges = (asked.column(name).to_pylist() for name in ("vec_id", "label", "wanted"))
            tree = PackedBoxes(*(shard.column(name).to_numpy() for name in ("vec_id", "label")), matrix(shard))
            for start in range(0, len(ids), BLOCK_ANCHORS):
                found = []
                for i, (least, greatest) in enumerate(zip(*tree.intervals(vectors[start:start + BLOCK_ANCHORS])), start):
                    wanted = [Best(k, low.get((ids[i], w["key"]), w["low"]), w["high"]) for w in ranges[i]]
                    search(tree, ids[i], vectors[i], labels[i], same, least, greatest, wanted)
                    for w, best in zip(ranges[i], wanted):
                        low[ids[i], w["key"]] = best.low
                        found += [(ids[i], w["key"], vec_id, int(score)) for vec_id, score in zip(best.ids.tolist(), best.scores)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["anchor_id", "key", "vec_id", "score"])

    found = dealt(rows, anchors).mapInArrow(find, "anchor_id bigint, key bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, greatest_percent: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and ``vector``, an array of whole numbers whose products
    stay below 2**53; ``is_anchor`` is a condition on these columns. The positives of an
    anchor are the ``positives`` rows of its label that score highest. The negatives of a
    positive are the ``negatives`` best rows of other labels whose score lies between
    ``least_percent`` and ``greatest_percent`` of the positive's. Ties go to the smaller id.
    Rows with a null take no part, and vectors of unequal length are not compared. Of rows
    that repeat an id, the one with the smallest label and vector counts.
    """
    usable = vectors.filter("vec_id is not null and label is not null and size(vector) > 0")
    once = usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
    rows = staged(once.select("vec_id", "row.*"), "vectors")
    anchors = rows.filter(is_anchor)
    everything = F.array(F.struct(F.lit(0).alias("key"), F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high")))
    near = staged(_best_rows(rows, anchors.withColumn("wanted", everything.cast(WANTED)), True, positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Whole scores s with least * p <= 100 * s <= greatest * p.
    window = F.struct(F.col("positive_id").alias("key"), (-F.floor(-F.col("positive_score") * least_percent / 100)).alias("low"),
                      F.floor(F.col("positive_score") * greatest_percent / 100).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).cast(WANTED).alias("wanted"))
    far = _best_rows(rows, anchors.join(windows, "vec_id"), False, negatives).withColumnRenamed("key", "positive_id")
    return far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
