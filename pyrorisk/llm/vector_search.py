"""Exact search for the vectors of greatest inner product, with one KD-tree per shard.

A shard is a bounded run of rows that reach a task one by one. Its tree splits at medians, and each node keeps the
tight box around its vectors, which bounds the score of any of them for a query. A
search visits nodes by falling bound and stops once the bound is below the kth best
score so far; that score carries over from shard to shard within a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
LEAF_ROWS = 256
BLOCK_QUERIES = 1024
#: Vectors that a slot holds on average, at least.
SLOT_ROWS = SHARD_ROWS
#: Numbers in all queries that a task holds at once.
GROUP_VALUES = 1 << 23


def integer_vector(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component; null for a vector that is null, empty or holds a null or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) > 0) & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def dealt(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Every query in one partition with every vector of its length, row by row, for :func:`meetings`.

    Both tables have ``vec_id`` and ``vector``. Vectors are dealt over slots and queries over
    groups; a cell is one slot and one group, with the queries first. A group holds at most
    about GROUP_VALUES numbers, so a task's memory does not grow with the tables.
    """
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = max(1, min(partitions, -(-vectors.count() // SLOT_ROWS)))
    groups = F.greatest(F.lit(1), F.ceil(F.size("vector") * F.lit(queries.count()) / GROUP_VALUES)).cast("int")
    place = F.xxhash64("vec_id")
    asked = (queries.withColumns({"is_query": F.lit(True), "group": F.pmod(place, groups).cast("int")})
             .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))))
    shown = (vectors.withColumns({"is_query": F.lit(False), "slot": F.pmod(place, F.lit(slots)).cast("int")})
             .withColumn("group", F.explode(F.sequence(F.lit(0), groups - 1))))
    cell = ["slot", "group", "dim"]
    return (asked.unionByName(shown, allowMissingColumns=True).withColumn("dim", F.size("vector"))
            .repartition(*cell).sortWithinPartitions(*cell, F.desc("is_query")))


def meetings(batches: Iterator[pa.RecordBatch], shard_rows: int) -> Iterator[tuple[pa.Table, pa.Table]]:
    """The queries of each cell with up to ``shard_rows`` of its vectors at a time; the same table of queries for a whole cell."""
    cell, asked, queries, held = None, [], None, []

    def shards(least: int) -> Iterator[tuple[pa.Table, pa.Table]]:
        nonlocal queries, held
        while held and sum(part.num_rows for part in held) >= least:
            rows = pa.Table.from_batches(held)
            if asked:
                queries = queries or pa.Table.from_batches(asked)
                yield queries, rows.slice(0, shard_rows)
            held = rows.slice(shard_rows).to_batches()

    for batch in batches:
        keys = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("slot", "group", "dim", "is_query")])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            *now, is_query = keys[start].tolist()
            if now != cell:
                yield from shards(1)
                cell, asked, queries, held = now, [], None, []
            (asked if is_query else held).append(batch.slice(start, end - start))
            yield from shards(shard_rows)
    yield from shards(1)


def matrix(rows: pa.Table) -> np.ndarray:
    """The vectors of ``rows``, all of one length, as doubles."""
    return np.concatenate([part.flatten().to_numpy() for part in rows.column("vector").chunks]).reshape(rows.num_rows, -1).astype(np.float64)


class BoxTree:
    """Median-split KD-tree: node i has the children 2i+1 and 2i+2, a range of rows and a box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        depth = max(0, int(np.ceil(np.log2(max(1, len(ids) / LEAF_ROWS)))))
        self.n_inner = (1 << depth) - 1
        n_nodes = 2 * self.n_inner + 1
        order = np.arange(len(ids))
        self.ranges = [(0, len(ids))] + [(0, 0)] * (n_nodes - 1)
        self.low, self.high = np.empty((n_nodes, vectors.shape[1])), np.empty((n_nodes, vectors.shape[1]))
        for node in range(n_nodes):
            start, end = self.ranges[node]
            inside = vectors[order[start:end]]
            self.low[node], self.high[node] = inside.min(0), inside.max(0)
            if node < self.n_inner:
                middle = (end - start) // 2
                widest = int(np.argmax(self.high[node] - self.low[node]))
                order[start:end] = order[start:end][np.argpartition(inside[:, widest], middle)]
                self.ranges[2 * node + 1], self.ranges[2 * node + 2] = (start, start + middle), (start + middle, end)
        self.ids, self.vectors = ids[order], vectors[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a score that no vector in the node's box exceeds."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, least: float) -> list[tuple[float, int]]:
        """The best k (score, -id) of scores from ``least`` up, without the query's own id."""
        best: list[tuple[float, int]] = []
        nodes = [(-bounds[0], 0)]
        while nodes and -nodes[0][0] >= least:
            node = heapq.heappop(nodes)[1]
            if node < self.n_inner:
                for child in (2 * node + 1, 2 * node + 2):
                    if bounds[child] >= least:
                        heapq.heappush(nodes, (-bounds[child], child))
                continue
            start, end = self.ranges[node]
            scores = self.vectors[start:end] @ query
            for at in np.flatnonzero(scores >= least):
                found = (float(scores[at]), -int(self.ids[start + at]))
                if found[1] == -query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k greatest inner products of each query: query_id, rank (from 1), vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers whose products
    stay below 2**53. Ties go to the smaller vec_id. A query is compared with vectors of
    its own length, not with rows of its own id; rows without id or vector take no part.
    Of rows that repeat an id, the one with the greatest vector counts.
    """
    usable = [t.filter("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))
              for t in (vectors, queries)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for asked, shard in meetings(batches, SHARD_ROWS):
            if asked is not now:
                now, query_ids, wanted = asked, asked.column("vec_id").to_numpy(), matrix(asked)
                kth = np.full(len(query_ids), -np.inf)
            tree = BoxTree(shard.column("vec_id").to_numpy(), matrix(shard))
            for start in range(0, len(query_ids), BLOCK_QUERIES):
                out = []
                for i, bounds in enumerate(tree.bounds(wanted[start:start + BLOCK_QUERIES]), start):
                    best = tree.search(int(query_ids[i]), wanted[i], bounds, k, kth[i])
                    if len(best) == k:
                        kth[i] = max(kth[i], min(best)[0])
                    out += [(int(query_ids[i]), -vec_id, int(score)) for score, vec_id in best]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["query_id", "vec_id", "score"])

    found = dealt(*usable).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
