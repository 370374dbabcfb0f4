"""Profiles, reports and tree learners on small rows with written-out results."""

from __future__ import annotations

import os
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from pyrorisk.operators import classifiers as clf
from pyrorisk.operators import panel as pn
from pyrorisk.operators import profile
from pyrorisk.plans import models
from pyrorisk.sources.tables import MissingColumnsError, require_columns


def test_missing_columns_are_all_named(spark):
    with pytest.raises(MissingColumnsError, match="landed is missing required columns: b, c"):
        require_columns(spark.range(1), ["id", "b", "c"], "landed")


def test_null_profile_counts_each_column(spark):
    table = spark.createDataFrame([(1, None, datetime(2025, 1, 1)), (2, None, None)], "a int, `b c` string, t timestamp")
    assert [tuple(r) for r in profile.null_profile(table, "x").collect()] == [
        ("x", 1, "a", "int", 0, 2), ("x", 2, "b c", "string", 2, 0), ("x", 3, "t", "timestamp", 1, 1)]


def test_high_risk_rates_rank_biomes(spark):
    labels = spark.createDataFrame([("P", 1), ("P", 0), ("C", 1), ("A", 0), ("A", 1)], "biome string, high_risk int")
    found = pn.biome_high_risk_rate(labels).orderBy("rank").collect()
    assert [(r["rank"], r.biome, r.rows, r.high_risk_rate) for r in found] == [(1, "C", 1, 1.0), (2, "A", 2, 0.5), (3, "P", 2, 0.5)]


def test_preview_and_sample_of_a_panel(spark):
    rows = [(None if i % 9 == 0 else f"R{i % 3}", "P", date(2025, 1, 1 + i % 20), float(i), datetime(2025, 1, 1), i, i % 2) for i in range(60)]
    panel = spark.createDataFrame(rows, "region string, biome string, obs_date date, hotspots double, loaded_at timestamp, dry_streak int, high_risk int")
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2], r[3]))[:5]
    assert [tuple(r) for r in profile.panel_preview(panel).collect()] == [(*r[:4], *r[5:]) for r in expected]
    samples = [sorted(r.hotspots for r in profile.scatter_sample(t, n=20).collect()) for t in (panel, panel.repartition(7))]
    assert samples[0] == samples[1] and len(set(samples[0])) == 20
    assert profile.scatter_sample(panel, n=100).count() == 60


def test_quartiles_interpolate_and_ignore_nulls(spark):
    table = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None), (8.0, 3.0), (None, None)], "a double, b double")
    a, b = profile.describe_numeric(table, ["a", "b"]).collect()
    assert tuple(a) == ("a", 4, 3.75, pytest.approx(np.std([1, 2, 4, 8], ddof=1)), 1.0, 1.75, 3.0, 5.0, 8.0)
    assert tuple(b) == ("b", 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)


def test_winner_report_gives_the_published_metrics(spark):
    # Confusion counts of a published test run, and the averages reported with them.
    tn, fp, fn, tp = 244, 70, 27, 79
    board = spark.createDataFrame([("svm_rbf", 1, (tn + tp) / 420, tp / (tp + fp), tp / (tp + fn), 0.6196, 0.843, tn, fp, fn, tp), ("knn", 2, *[0.0] * 5, 1, 1, 1, 1)],
                                  "model string, rank int, accuracy double, precision double, recall double, f1 double, roc_auc double, "
                                  "tn bigint, fp bigint, fn bigint, tp bigint")
    report = models.winner_report_of(models.Comparison(None, {}, None, board)).collect()
    assert len(report) == 1 and report[0].model == "svm_rbf" and report[0].confusion == [[tn, fp], [fn, tp]]
    assert [report[0][c] for c in ("macro_precision", "macro_recall", "macro_f1", "weighted_precision", "weighted_recall", "weighted_f1")] == pytest.approx(
        [0.7152851729859581, 0.761176541281096, 0.7268979386626446, 0.8069457367632161, 0.7690476190476191, 0.7800320812085519])


def test_top_features_rank_by_importance_then_name(spark, monkeypatch):
    values = spark.createDataFrame([("b_x", 0.2), ("a", 0.2), ("c", 0.5), ("d", 0.1)], "feature string, importance double")
    monkeypatch.setattr(models, "feature_importance", lambda *_: values)
    assert [tuple(r) for r in models.top_features(spark, "", k=3).collect()] == [(1, "c", 0.5, "c"), (2, "a", 0.2, "a"), (3, "b_x", 0.2, "b x")]


def test_importance_goes_to_inputs_that_matter(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3))
    rows = [(i, v.tolist(), int(v[1] > 0), 1.0) for i, v in enumerate(x)]
    train = spark.createDataFrame(rows, "row_id int, f array<double>, label int, weight double").select("*", array_to_vector("f").alias("features"))
    prep = type("Prep", (), {"slots": [(c, "numeric") for c in "abc"]})
    monkeypatch.setattr(models, "prepared", lambda *_, **__: type("Prepared", (), {"train": train, "prep": prep}))
    found = {r.feature: r.importance for r in models.feature_importance(spark, "").collect()}
    assert found["b"] > 0.6 and sum(found.values()) == pytest.approx(1)


@pytest.mark.parametrize("name, settings", [("decision_tree", {}), ("random_forest", {"trees_count": 20}),
                                            ("gradient_boosting", {"rounds": 20}), ("hist_gradient_boosting", {"rounds": 20})])
def test_tree_learners_find_an_interaction(spark, name, settings):
    x = np.random.default_rng(2).uniform(-1, 1, size=(500, 2))
    rows = [(i, v.tolist(), int(v[0] * v[1] > 0 or v[0] > 0.7), 1.0) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "row_id int, f array<double>, label int, weight double").select("*", array_to_vector("f").alias("features"))
    fitted = getattr(clf, f"fit_{name}")(table.where("row_id < 350"), **settings)
    scored = fitted.score(table).select("row_id", "label", "prediction", "score").collect()
    right = [r.label == r.prediction for r in scored]
    assert np.mean(right[350:]) > 0.85 and all(0 <= r.score <= 1 for r in scored)
    if name == "decision_tree":
        assert all(right[:350])
