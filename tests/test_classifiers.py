"""Classifier operators checked against brute force or known optima on small built data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pyrorisk.operators import classifiers as clf
from pyrorisk.operators import neighbors, trees


def _frame(spark, x, y, w=None, keys=None):
    rows = []
    for i, (xi, yi) in enumerate(zip(x, y)):
        region, biome, day = keys[i] if keys else (f"R{i % 5}", "Cerrado", dt.date(2025, 1, 1) + dt.timedelta(days=i))
        rows.append((i, region, biome, day, [float(v) for v in xi], int(yi), float(w[i]) if w is not None else 1.0))
    df = spark.createDataFrame(rows, "row_id long, region string, biome string, obs_date date, f array<double>, "
                                     "label int, weight double")
    return df.withColumn("features", array_to_vector("f")).drop("f")


def test_exact_knn_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    tx = rng.integers(0, 3, size=(60, 2)).astype(float)   # a small grid: many distance ties
    ty = rng.integers(0, 2, size=60)
    qx = rng.integers(0, 3, size=(25, 2)).astype(float)
    keys = [(f"R{i % 7}", ["Pampa", "Cerrado"][i % 2], dt.date(2025, 2, 1) + dt.timedelta(days=i)) for i in range(60)]
    train = _frame(spark, tx, ty, keys=keys)
    test = _frame(spark, qx, np.zeros(25, dtype=int))
    model = neighbors.ExactKnn(train, k=7, train_block=16, query_block=8)
    got = {r["row_id"]: r["score"] for r in model.score(test).collect()}
    order_keys = sorted(range(60), key=lambda i: (keys[i], ty[i]))
    rank = {i: r for r, i in enumerate(order_keys)}
    for q in range(25):
        d = np.sqrt(((tx - qx[q]) ** 2).sum(axis=1))
        nearest = sorted(range(60), key=lambda i: (d[i], rank[i]))[:7]
        assert got[q] == pytest.approx(ty[nearest].mean())


def test_neighbours_of_rows_with_many_categories_match_brute_force(spark):
    rng = np.random.default_rng(8)
    n, slots = 900, 60_000
    category, x, y = rng.integers(0, 150, n) * 400, rng.integers(0, 4, (n, 2)) / 2, rng.integers(0, 2, n)
    rows = [(i, f"R{i}", "Pampa", dt.date(2025, 1, 1), Vectors.sparse(slots, [int(category[i]), slots - 2, slots - 1], [1.0, *x[i]]), int(y[i]))
            for i in range(n)]
    schema = StructType.fromDDL("row_id long, region string, biome string, obs_date date").add("features", VectorUDT()).add("label", "integer")
    frame = spark.createDataFrame(rows, schema)
    train, test = frame.where("row_id >= 100"), frame.where("row_id < 100")
    got = {r["row_id"]: r["score"] for r in neighbors.ExactKnn(train, k=7).score(test).collect()}
    names = np.array([f"R{i}" for i in range(100, n)])
    for q in range(100):
        d = ((x[100:] - x[q]) ** 2).sum(axis=1) + 2 * (category[100:] != category[q])
        assert got[q] == pytest.approx(y[100:][np.lexsort((names, d))[:7]].mean())


def test_neighbours_meet_in_every_task(spark):
    rng = np.random.default_rng(9)
    frame = _frame(spark, rng.normal(size=(300, 2)), rng.integers(0, 2, 300))
    train, test = frame.where("row_id >= 100"), frame.where("row_id < 100")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        exact = neighbors.ExactKnn(train, k=7, train_block=16, query_block=8).score(test)
        probed = neighbors.ClusterProbeKnn(train, k=7, clusters=2, probes=2, train_block=16).score(test)
        want = {r["row_id"]: r["score"] for r in neighbors.ExactKnn(train, k=7).score(test).collect()}
        for scored in (exact, probed):
            assert {r["row_id"]: r["score"] for r in scored.collect()} == pytest.approx(want)
        assert len(want) == 100
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_cluster_probe_knn_is_exact_when_every_cluster_is_probed(spark):
    rng = np.random.default_rng(5)
    tx, ty = rng.normal(size=(80, 3)), rng.integers(0, 2, size=80)
    qx = rng.normal(size=(20, 3))
    train, test = _frame(spark, tx, ty), _frame(spark, qx, np.zeros(20, dtype=int))
    exact = {r["row_id"]: r["score"] for r in neighbors.ExactKnn(train, k=7).score(test).collect()}
    approx = neighbors.ClusterProbeKnn(train, k=7, clusters=4, probes=4, train_block=16)
    got = {r["row_id"]: r["score"] for r in approx.score(test).collect()}
    assert got == pytest.approx(exact)


def _weighted_logistic(x, y, w, c=1.0, iters=60):
    """Newton's method on 0.5*||beta||^2 + C * sum(w * log loss), intercept unpenalised."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = pen @ beta + c * xa.T @ (w * (p - y))
        hess = pen + c * (xa.T * (w * p * (1 - p))) @ xa
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_regression_matches_newton_optimum(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(120, 3))
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.8, size=120) > 0.4).astype(int)
    n1 = y.sum()
    w = np.where(y == 1, 120 / (2 * n1), 120 / (2 * (120 - n1)))
    fitted = clf.fit_logistic_regression(_frame(spark, x, y, w))
    beta = _weighted_logistic(x, y, w)
    scored = {r["row_id"]: r["score"] for r in fitted.score(_frame(spark, x, y, w)).collect()}
    want = 1 / (1 + np.exp(-(x @ beta[:-1] + beta[-1])))
    assert [scored[i] for i in range(120)] == pytest.approx(list(want), abs=1e-4)


def test_adaboost_learns_an_interval_with_stumps(spark):
    x = np.linspace(0, 1, 200).reshape(-1, 1)
    y = ((x[:, 0] > 0.3) & (x[:, 0] < 0.7)).astype(int)
    model = trees.fit_adaboost(_frame(spark, x, y), rounds=30)
    assert 1 < len(model.stumps) <= 30
    pred = model.score(_frame(spark, x, y)).select("row_id", "prediction", "label").collect()
    assert sum(r["prediction"] == r["label"] for r in pred) / 200 > 0.95


def test_adaboost_stops_on_a_perfect_stump(spark):
    x = np.arange(20, dtype=float).reshape(-1, 1)
    y = (x[:, 0] >= 10).astype(int)
    model = trees.fit_adaboost(_frame(spark, x, y), rounds=50)
    assert len(model.stumps) == 1 and model.stumps[0][4] == 1.0


def test_extra_trees_fit_pure_leaves_on_training_rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(150, 4))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    frame = _frame(spark, x, y)
    model = trees.fit_extra_trees(frame, trees_count=5, seed=42)
    scored = model.score(frame).collect()
    # Grown to pure leaves without bootstrap, every tree reproduces its training labels.
    assert all(r["score"] == float(r["label"]) for r in scored)
    leaves = model.leaves.agg(F.min("share"), F.max("share")).first()
    assert 0.0 <= leaves[0] and leaves[1] <= 1.0


def _rows_with_regions(spark, n, regions):
    rng = np.random.default_rng(4)
    region, x = rng.integers(0, regions, n), rng.normal(size=(n, 2))
    y = (x[:, 0] + region % 3 > 1).astype(int)
    rows = [(i, f"R{region[i]}", "Pampa", dt.date(2025, 1, 1), Vectors.sparse(regions + 2, [int(region[i]), regions, regions + 1], [1.0, *x[i]]),
             int(y[i]), float(1 + y[i])) for i in range(n)]
    schema = StructType.fromDDL("row_id long, region string, biome string, obs_date date").add("features", VectorUDT())
    return spark.createDataFrame(rows, schema.add("label", "integer").add("weight", "double"))


def test_extra_trees_learn_from_rows_with_many_regions(spark):
    frame = _rows_with_regions(spark, 1500, 3000)
    scored = trees.fit_extra_trees(frame, trees_count=3).score(frame).collect()
    assert len(scored) == 1500 and all(r["score"] == float(r["label"]) for r in scored)


def test_extra_trees_are_the_same_when_large_nodes_are_split_over_all_tasks(spark):
    frame = _rows_with_regions(spark, 600, 40)
    train, test = frame.where("row_id >= 150"), frame.where("row_id < 150")
    inside, spread = (trees.fit_extra_trees(train, trees_count=2, subtree_rows=n) for n in (1000, 400))
    assert len(inside.crown.tree) == 2 < len(spread.crown.tree)
    want, got = ({r["row_id"]: r["score"] for r in m.score(test).collect()} for m in (inside, spread))
    assert len(got) == 150 and got == pytest.approx(want)
