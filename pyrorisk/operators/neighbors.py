"""Nearest-neighbour voting: an exact blocked search and an approximate cluster-probing search.

Exact search compares every query row with every training row, but never as rows of
pairs. Training rows are cut into blocks of bounded size and query rows likewise;
each (query block, training block) group computes its distances in NumPy inside one
``cogroup.applyInPandas`` task and keeps only each query row's local top k. The
final top k per query row is a window over those candidates. The order is total:
distance, then the training row's (region, biome, obs_date), then its label, so
local top k lists always contain the global one.

The approximate search clusters the training rows with k-means and compares each
query row only with the rows of its few nearest clusters, using the same blocked
groups; a large cluster simply splits into more blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAIN_BLOCK = 32768
QUERY_BLOCK = 32768
#: Distances held at once inside a task.
CELLS = 1 << 22
#: Query rows whose centroid distances a task holds at once.
PROBE_ROWS = 256
#: A slot used by at least one training row in this many is a column of the distance product.
COMMON_SLOT = 64

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("n_region", T.StringType()),
    T.StructField("n_biome", T.StringType()),
    T.StructField("n_obs_date", T.DateType()),
    T.StructField("n_label", T.IntegerType()),
])


def used_slots(df: DataFrame) -> DataFrame:
    """``df`` with ``slots`` and ``values``, the entries of its ``features`` that are kept, instead of the vector.

    One-hot inputs give a vector as many slots as they have categories, but a row uses
    one of them. A row without entries keeps a zero in slot 0.
    """
    vector = F.unwrap_udt("features")
    slots = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    none = F.size(vector["values"]) == 0
    return (df.withColumn("slots", F.when(none, F.array(F.lit(0))).otherwise(slots))
            .withColumn("values", F.when(none, F.array(F.lit(0.0))).otherwise(vector["values"])).drop("features"))


def common_slots(rows: DataFrame, n: int) -> np.ndarray:
    """The slots that at least one of COMMON_SLOT of the ``n`` rows use, in order; few, however many slots there are."""
    counts = rows.select(F.explode("slots").alias("slot")).groupBy("slot").count()
    return np.array(sorted(r["slot"] for r in counts.where(F.col("count") * COMMON_SLOT >= n).collect()), dtype=np.int64)


def _split(rows: pd.DataFrame, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values in the common slots as a matrix, and all other entries as row numbers, slots and values."""
    at = np.repeat(np.arange(len(rows)), rows["slots"].map(len))
    slots, values = np.concatenate(rows["slots"].to_numpy()), np.concatenate(rows["values"].to_numpy()).astype(np.float64)
    dense = np.zeros((len(rows), len(common)))
    is_common = np.isin(slots, common)
    dense[at[is_common], np.searchsorted(common, slots[is_common])] = values[is_common]
    return dense, at[~is_common], slots[~is_common], values[~is_common]


def _shared(q: tuple[np.ndarray, ...], t: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, training row and product of every two entries in one slot; those of ``t`` are sorted by slot."""
    first, last = np.searchsorted(t[1], q[1], "left"), np.searchsorted(t[1], q[1], "right")
    n = last - first
    entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    return np.repeat(q[0], n), t[0][entry], np.repeat(q[2], n) * t[2][entry]


def local_top_k(k: int, common: np.ndarray):
    """The per-group function: each query row's k nearest training rows of this block pair.

    A matrix product gives all distances up to rounding. Only rows that may be among the
    nearest are then measured by differences, so equal distances stay equal.
    """

    def run(queries: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or train.empty:
            return pd.DataFrame({"row_id": pd.Series([], dtype="int64"), "dist": pd.Series([], dtype="float64"),
                                 "n_region": pd.Series([], dtype="object"), "n_biome": pd.Series([], dtype="object"),
                                 "n_obs_date": pd.Series([], dtype="object"), "n_label": pd.Series([], dtype="int32")})
        train = train.sort_values(["region", "biome", "obs_date", "label"], kind="mergesort").reset_index(drop=True)
        tx, *rare_t = _split(train, common)
        qx, *rare_q = _split(queries, common)
        by_slot = np.argsort(rare_t[1], kind="stable")
        rare_t = tuple(v[by_slot] for v in rare_t)
        own_t, own_q = (np.bincount(r[0], r[2] ** 2, minlength=len(x)) for r, x in ((rare_t, tx), (rare_q, qx)))
        norm_t, norm_q = (tx ** 2).sum(axis=1) + own_t, (qx ** 2).sum(axis=1) + own_q
        n, kk = len(train), min(k, len(train))
        # The kk-th least of the minima of at least kk groups bounds the kk-th least distance from above.
        starts = np.unique(np.linspace(0, n, max(kk, min(n, 256)), endpoint=False).astype(np.int64))
        size = max(1, CELLS // n)
        out_rows, out_idx, out_dist = [], [], []
        for start in range(0, len(qx), size):
            block = qx[start:start + size]
            low, high = np.searchsorted(rare_q[0], [start, start + size])
            row, col, product = _shared((rare_q[0][low:high] - start, *(v[low:high] for v in rare_q[1:])), rare_t)
            near = block @ (-2 * tx.T)
            near += norm_t
            np.add.at(near, (row, col), -2 * product)
            bound = np.partition(np.minimum.reduceat(near, starts, axis=1), kk - 1, axis=1)[:, kk - 1]
            slack = 1e-9 * (1 + norm_q[start:start + size] + norm_t.max())
            i, j = np.divmod(np.flatnonzero(near <= (bound + slack)[:, None]), n)
            both = np.zeros(len(i))
            if len(row):
                pair, at = np.unique(row * n + col, return_inverse=True)
                sums = np.bincount(at, product)
                found = np.minimum(np.searchsorted(pair, i * n + j), len(pair) - 1)
                both = np.where(pair[found] == i * n + j, sums[found], 0.0)
            dist = np.empty(len(i))
            for s in range(0, len(i), CELLS // 64):
                part = slice(s, s + CELLS // 64)
                dist[part] = ((block[i[part]] - tx[j[part]]) ** 2).sum(axis=1)
            dist = np.sqrt(np.maximum(dist + (own_q[start + i] + own_t[j] - 2 * both), 0.0))
            order = np.lexsort((j, dist, i))
            i, j, dist = i[order], j[order], dist[order]
            best = np.arange(len(i)) - np.searchsorted(i, i) < kk
            out_rows.append(start + i[best])
            out_idx.append(j[best])
            out_dist.append(dist[best])
        idx = np.concatenate(out_idx)
        return pd.DataFrame({
            "row_id": queries["row_id"].to_numpy()[np.concatenate(out_rows)].astype(np.int64),
            "dist": np.concatenate(out_dist),
            "n_region": train["region"].to_numpy()[idx],
            "n_biome": train["biome"].to_numpy()[idx],
            "n_obs_date": train["obs_date"].to_numpy()[idx],
            "n_label": train["label"].to_numpy()[idx].astype(np.int32),
        })

    return run


def _pairwise(k: int, common: np.ndarray, keys: list[str]):
    """The cogroup function for one (query block, training block) group keyed by ``keys``."""
    top = local_top_k(k, common)

    def run(queries: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        return top(queries.drop(columns=keys), train.drop(columns=keys))

    return run


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Global top k per query row from the local lists, then the vote share of class 1."""
    order = Window.partitionBy("row_id").orderBy("dist", "n_region", "n_biome", "n_obs_date", "n_label")
    top = candidates.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)
    return top.groupBy("row_id").agg(F.avg("n_label").alias("score"))


def _blocks(n: int, size: int) -> int:
    return max(1, math.ceil(n / size))


def _part(parts: Column, *cols: str) -> Column:
    """The part of a row, an int as on the other side: groups whose keys differ in type are dealt to different tasks."""
    return F.pmod(F.xxhash64(*cols), parts).cast("int")


class ExactKnn:
    """k-nearest-neighbour vote over all training rows (Euclidean, equal votes)."""

    def __init__(self, train: DataFrame, k: int = 7, train_block: int = TRAIN_BLOCK, query_block: int = QUERY_BLOCK):
        self._keep(used_slots(train).select("slots", "values", F.col("label").cast("int").alias("label"),
                                            "region", "biome", "obs_date"), k, train_block, query_block)

    def _keep(self, rows: DataFrame, k: int, train_block: int, query_block: int) -> None:
        self.train, self.k, self.train_block, self.query_block = rows, k, train_block, query_block
        self.n_train = rows.count()
        self.common = common_slots(rows, self.n_train)

    @classmethod
    def of_rows(cls, rows: DataFrame, **settings: int) -> ExactKnn:
        """The model over training rows as :attr:`train` holds them, for example when they were saved."""
        model = cls.__new__(cls)
        model._keep(rows, **settings)
        return model

    def candidates(self, queries: DataFrame) -> DataFrame:
        nq = queries.count()
        bq, bt = _blocks(nq, self.query_block), _blocks(self.n_train, self.train_block)
        q = (used_slots(queries.select("row_id", "features"))
             .withColumn("qb", _part(F.lit(bq), "row_id"))
             .withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(bt - 1)))))
        t = (self.train.withColumn("tb", _part(F.lit(bt), "region", "biome", "obs_date", "slots", "values"))
             .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))))
        return q.groupBy("qb", "tb").cogroup(t.groupBy("qb", "tb")).applyInPandas(
            _pairwise(self.k, self.common, ["qb", "tb"]), CANDIDATE_SCHEMA)

    def score(self, df: DataFrame) -> DataFrame:
        votes = merge_top_k(self.candidates(df), self.k)
        return df.join(votes, "row_id").withColumn("prediction", (F.col("score") > 0.5).cast("int"))


class ClusterProbeKnn:
    """Approximate k-NN: compare each query row with the training rows of its nearest clusters.

    Training rows are clustered by k-means (about sqrt(n) / 2 clusters); a query row
    probes its ``probes`` nearest centroids. Each probed cluster is cut into blocks of
    at most ``train_block`` rows, so a very large cluster costs more tasks, not a
    bigger one. Recall grows with ``probes``; with every cluster probed the search is exact.
    """

    def __init__(self, train: DataFrame, k: int = 7, clusters: int | None = None, probes: int = 3,
                 train_block: int = TRAIN_BLOCK, seed: int = 42):
        self.k = k
        n = train.count()
        self.clusters = clusters or max(1, int(round(math.sqrt(n) / 2)))
        self.probes = min(probes, self.clusters)
        self.kmeans = KMeans(featuresCol="features", k=self.clusters, seed=seed, maxIter=20).fit(train)
        self.centroids = np.vstack([np.asarray(c, dtype=np.float64) for c in self.kmeans.clusterCenters()])
        assigned = self.kmeans.transform(train).withColumnRenamed("prediction", "cluster")
        sizes = assigned.groupBy("cluster").count()
        self.subs = sizes.select("cluster", F.greatest(F.lit(1), F.ceil(F.col("count") / train_block)).cast("int").alias("nsub"))
        self.train = (used_slots(assigned).select("slots", "values", F.col("label").cast("int").alias("label"),
                                                  "region", "biome", "obs_date", "cluster")
                      .join(self.subs, "cluster")
                      .withColumn("sub", _part(F.col("nsub"), "region", "biome", "obs_date", "slots", "values"))
                      .drop("nsub"))
        self.common = common_slots(self.train, n)

    def _probe_udf(self):
        centroids, probes = self.centroids, self.probes

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def nearest(slots: pd.Series, values: pd.Series) -> pd.Series:
            by_slot, norms = np.ascontiguousarray(centroids.T), (centroids ** 2).sum(axis=1)
            found = []
            # A row has few entries, so its products with all centroids are sums of a few rows of by_slot.
            for start in range(0, len(slots), PROBE_ROWS):
                some, weights = slots.iloc[start:start + PROBE_ROWS], values.iloc[start:start + PROBE_ROWS]
                firsts = np.append(0, np.cumsum(some.map(len).to_numpy())[:-1])
                products = by_slot[np.concatenate(some.to_numpy())] * np.concatenate(weights.to_numpy())[:, None]
                # The squared distance without the row's own square, which is the same for all centroids.
                d = norms - 2 * np.add.reduceat(products, firsts, axis=0)
                found.extend(np.argsort(d, axis=1, kind="stable")[:, :probes].astype(np.int32))
            return pd.Series(found)

        return nearest

    def score(self, df: DataFrame) -> DataFrame:
        q = (used_slots(df.select("row_id", "features"))
             .withColumn("cluster", F.explode(self._probe_udf()("slots", "values")))
             .join(self.subs, "cluster")
             .withColumn("sub", F.explode(F.sequence(F.lit(0), F.col("nsub") - 1)))
             .drop("nsub"))
        cands = q.groupBy("cluster", "sub").cogroup(self.train.groupBy("cluster", "sub")).applyInPandas(
            _pairwise(self.k, self.common, ["cluster", "sub"]), CANDIDATE_SCHEMA)
        votes = merge_top_k(cands, self.k)
        return df.join(votes, "row_id").withColumn("prediction", (F.col("score") > 0.5).cast("int"))
