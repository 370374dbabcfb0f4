"""Saved models, next-day forecasts, the comparison job and the backtest."""

from __future__ import annotations

import os
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyrorisk.operators import features as fx
from pyrorisk.plans import models

# Quick settings; saving depends on the family alone.
QUICK = {"random_forest": {"trees_count": 5, "max_depth": 4}, "extra_trees": {"trees_count": 3}, "gradient_boosting": {"rounds": 3},
         "hist_gradient_boosting": {"rounds": 3}, "adaboost": {"rounds": 5}, "decision_tree": {"max_depth": 5}}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up panel rows of three months in which risk follows temperature."""
    rng, found = np.random.default_rng(1), []
    for i in range(240):
        warm = float(rng.normal(25, 5))
        found.append((f"R{i % 4}", "Pampa" if i % 2 else "Cerrado", date(2025, 1, 1) + timedelta(i // 4 + i % 4), warm,
                      float(warm + rng.normal() > 27) * 5 + i % 2))
    numeric = [f"{1 + j}.5D * (temp_c % {j + 2}) as {c}" for j, c in enumerate(fx.NUMERIC) if c != "temp_c"]
    table = spark.createDataFrame(found, "region string, biome string, obs_date date, temp_c double, hotspots_next double")
    return table.selectExpr("*", *numeric, "cast(hotspots_next > 3 as int) as high_risk")


@pytest.fixture(scope="module")
def ready(rows):
    return models.prepare(rows)


def test_effects_of_inputs_add_up_to_the_winners_metrics(spark, data_root):
    found = models.winner_input_effects(spark, os.path.join(data_root, "sf0.001"), names=["logistic_regression"]).collect()
    assert sorted(r.feature for r in found) == sorted([*fx.CATEGORICAL, *fx.NUMERIC])
    assert len({round(r.recall + r.recall_drop, 9) for r in found}) == len({round(r.roc_auc + r.roc_auc_drop, 9) for r in found}) == 1
    assert max(r.roc_auc_drop for r in found) > 0


def test_backtest_learns_only_from_what_was_known(rows):
    dated = rows.drop("high_risk").withColumn("next_date", F.date_add("obs_date", F.when(F.col("region") == "R0", 40).otherwise(1)))
    split = models.split_by_month(dated, date(2025, 2, 1)).collect()
    assert {r.split for r in split} == {"train", "test"}
    assert all(r.next_date < date(2025, 2, 1) if r.split == "train" else r.obs_date.month == 2 for r in split)
    for biome in ("Pampa", "Cerrado"):
        next_counts = [r.hotspots_next for r in split if r.biome == biome and r.split == "train"]
        threshold = np.quantile(next_counts, 0.75)
        assert all(r.high_risk == (r.hotspots_next >= threshold) for r in split if r.biome == biome)
    found = {r.month: r for r in models.backtest(dated, "logistic_regression").collect()}
    known = dated.where("region <> 'R0' or next_date < '2025-02-01'")
    assert date(2025, 1, 1) not in found and found[date(2025, 2, 1)].train_rows == known.where("next_date < '2025-02-01'").count()
    assert found[date(2025, 2, 1)].test_rows == dated.where("month(obs_date) = 2").count()
    assert all(0 <= r.recall <= 1 for r in found.values())
