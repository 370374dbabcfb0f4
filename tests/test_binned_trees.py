"""Learners on binned rows: splits against brute force, and rows with many categories."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import StructType

from pyrorisk.operators import binned_rows, boosting, forests, trees

SLOTS = 60_000


@pytest.fixture(scope="module")
def many_categories(spark):
    """Rows with one of 150 categories among 60,000 slots and two numbers; the class follows both."""
    rng = np.random.default_rng(8)
    n = 900
    category, x = rng.integers(0, 150, n), rng.integers(-3, 4, (n, 2)) / 2
    y = ((x[:, 0] > 0) | (category == 7)).astype(int)
    rows = [(i, Vectors.sparse(SLOTS, [int(category[i]) * 400, SLOTS - 2, SLOTS - 1], [1.0, *x[i]]), int(y[i]), 1.0) for i in range(n)]
    schema = StructType.fromDDL("row_id long").add("features", VectorUDT()).add("label", "integer").add("weight", "double")
    return spark.createDataFrame(rows, schema).repartition(3), category, x, y


def _right(model, frame) -> float:
    return np.mean([r.label == r.prediction for r in model.score(frame).select("label", "prediction").collect()])


def test_boosted_trees_learn_from_many_categories(many_categories):
    frame, *_ = many_categories
    model = boosting.fit_boosted_trees(frame, rounds=3, depth=2, rate=0.1, bins=256)
    assert len(model.trees) == 3 and _right(model, frame) == 1


def test_adaboost_learns_from_many_categories(many_categories):
    frame, *_ = many_categories
    model = trees.fit_adaboost(frame, rounds=3)
    assert model.stumps[0][:4] == (SLOTS - 2, 0.25, 0, 1) and model.stumps[1][0] == 7 * 400


def test_the_first_split_is_that_of_brute_force(many_categories):
    frame, category, x, y = many_categories
    target = 2 * y - 1.0
    values = {int(c) * 400: (category == c).astype(float) for c in np.unique(category)} | {SLOTS - 2: x[:, 0], SLOTS - 1: x[:, 1]}

    def gain(below):
        return sum(target[side].sum() ** 2 / side.sum() for side in (below, ~below)) - target.sum() ** 2 / len(y)

    want = {slot: max(gain(v <= t) for t in np.unique(v)[:-1]) for slot, v in values.items()}
    blocks, _, slots = binned_rows.binned_blocks(frame, 255)

    def placed(block):
        at = np.zeros(len(block.ids), dtype=np.int64)
        yield block.rows, at, np.stack([at + 1.0, at + 1.0, 2 * block.rows.y - 1])

    found = binned_rows.cuts_over_tasks(blocks, slots, 1, placed, 1, choose=lambda cuts: cuts)
    assert dict(zip(found.slot.tolist(), found.gain.tolist())) == pytest.approx(want)


def test_histogram_boosting_keeps_rows_in_every_leaf(many_categories):
    frame, *_ = many_categories
    model = boosting.fit_boosted_trees(frame, rounds=1, depth=5, rate=0.1, bins=255, min_leaf=20)
    tree = model.trees[0]
    leaves = np.concatenate(frame.select("features").rdd.map(lambda r: _leaf(tree, r.features)).glom().collect())
    assert np.unique(leaves, return_counts=True)[1].min() >= 20 and len(np.unique(leaves)) == (tree.left < 0).sum()


def _leaf(tree, features) -> int:
    at = 0
    while tree.left[at] >= 0:
        at = tree.left[at] + int(features[int(tree.feature[at])] > tree.threshold[at])
    return int(at)


def test_a_tree_is_the_same_grown_over_all_tasks_or_in_one(many_categories):
    frame, *_ = many_categories
    found = [forests.fit_forest(frame, 1, 30, 1, 256, 42, subtree_rows=size) for size in (60, 10_000)]
    assert len(found[0].crown.tree) > 1 == len(found[1].crown.tree)
    scores = [{r.row_id: r.score for r in model.score(frame).collect()} for model in found]
    assert scores[0] == scores[1] and _right(found[0], frame) == 1
    assert found[0].importances(SLOTS) == pytest.approx(found[1].importances(SLOTS))


def test_a_forest_is_the_same_grown_over_all_tasks_or_in_one(many_categories):
    frame, *_ = many_categories
    found = [forests.fit_forest(frame, 5, 30, 1, 256, 42, subtree_rows=size) for size in (200, 10_000)]
    assert len(found[0].crown.tree) > 5 == len(found[1].crown.tree)
    scores = [{r.row_id: r.score for r in model.score(frame).collect()} for model in found]
    assert scores[0] == pytest.approx(scores[1])


def test_importances_of_a_forest_with_many_categories(many_categories):
    frame, *_ = many_categories
    values = forests.fit_forest(frame, 10, 10, 4, 256, 42).importances(SLOTS)
    assert len(values) == SLOTS and values.min() >= 0 and values.sum() == pytest.approx(1) and values.argmax() == SLOTS - 2
