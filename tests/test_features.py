"""Training-set preparation: exact split sizes, encoding, scaling and class weights."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pyrorisk.operators import features as fx


def test_class_quotas_share_ceil_by_largest_remainder():
    # 2,099 rows with 529 positives: 0.2 * n = 419.8 -> 420 test rows.
    quotas = fx.class_quotas({0: 1570, 1: 529}, 0.2)
    assert sum(quotas.values()) == 420
    assert quotas == {0: 314, 1: 106}


def test_class_quotas_ties_go_to_lower_label():
    quotas = fx.class_quotas({0: 5, 1: 5}, 0.25)   # 1.25 each, 3 in all
    assert quotas == {0: 2, 1: 1}


def _panel(spark, n=203, with_duplicates=True):
    rows = []
    for i in range(n):
        region = f"R{i % 3}"
        biome = ["Cerrado", "Pampa", "Amazônia"][i % 3]
        rows.append((region, biome, dt.date(2025, 1, 1) + dt.timedelta(days=i % 150), float(i), int(i % 4 == 0)))
    if with_duplicates:
        rows += rows[:5]    # repeated rows, as the landed files can hold
    return spark.createDataFrame(rows, "region string, biome string, obs_date date, hotspots double, high_risk int")


def test_split_is_exact_and_repeatable(spark):
    panel = _panel(spark)
    counts = {r[0]: r[1] for r in panel.groupBy("high_risk").count().collect()}
    quotas = fx.class_quotas(counts, 0.2)
    split = fx.stratified_split(panel)
    got = {r[0]: r[1] for r in split.where("split = 'test'").groupBy("high_risk").count().collect()}
    assert got == quotas
    assert split.count() == panel.count()
    again = fx.stratified_split(panel.repartition(7)).where("split = 'test'")
    first = split.where("split = 'test'")
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_preprocessing_fits_on_training_rows_only(spark):
    train = spark.createDataFrame(
        [("b", "x", 1.0), ("a", "x", 3.0), ("a", "y", 5.0)], "region string, biome string, v double")
    test = spark.createDataFrame([("zz", "y", 7.0)], "region string, biome string, v double")
    prep = fx.fit_preprocessing(train, ["region", "biome"], ["v"])
    assert [s for s, _ in prep.slots] == ["region_a", "region_b", "biome_x", "biome_y", "v"]
    mean, std = 3.0, math.sqrt(8 / 3)
    vec = prep.transform(test).first()["features"].toArray().tolist()
    # An unseen region encodes as zeros; the value is scaled with the training mean and population deviation.
    assert vec[:4] == [0.0, 0.0, 0.0, 1.0]
    assert vec[4] == pytest.approx((7.0 - mean) / std)
    scaled = fx.standardized_columns(prep, train).agg(F.avg("v"), F.stddev_pop("v")).first()
    assert scaled[0] == pytest.approx(0.0, abs=1e-12) and scaled[1] == pytest.approx(1.0)


def test_constant_column_keeps_scale_one(spark):
    train = spark.createDataFrame([("a", "x", 2.0), ("b", "x", 2.0)], "region string, biome string, v double")
    prep = fx.fit_preprocessing(train, ["region", "biome"], ["v"])
    assert {r["v"] for r in fx.standardized_columns(prep, train).collect()} == {0.0}


def test_balanced_weights_sum_to_rows(spark):
    train = spark.createDataFrame([(0,)] * 7 + [(1,)] * 3, "high_risk int")
    weights = fx.class_weights(train)
    assert weights[0] == (7, 10 / 14) and weights[1] == (3, 10 / 6)
    assert sum(n * w for n, w in weights.values()) == pytest.approx(10.0)
