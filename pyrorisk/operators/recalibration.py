"""Issued scores on one scale: the share of high-risk days that such scores met in earlier months.

The scale of a model and month is the rising step function that fits the outcomes of all
earlier months best. Neighbouring scores whose outcomes fall instead of rise are pooled.
Pools of one piece of the sorted scores stay together in the whole list, so pieces are
pooled first, each in its own task. What is left of n outcomes are rising fractions whose
denominators add up to n; there can only be about n ** (2/3) of them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrorisk.operators.ordered_values import in_blocks

POOL_SCHEMA = "model string, upto date, low double, high double, n bigint, positives bigint"
#: Forecasts of one model and month scored by one task.
FORECASTS_PER_TASK = 500_000


def pool_falling(pools: Iterable[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Pools (low, high, n, positives) in rising order, joined until their shares of positives rise strictly."""
    kept: list[tuple[float, float, int, int]] = []
    for low, high, n, positives in pools:
        # Shares are compared as whole numbers, so equal ones are always found equal.
        while kept and kept[-1][3] * n >= positives * kept[-1][2]:
            low, _, more, more_positives = kept.pop()
            n, positives = n + more, positives + more_positives
        kept.append((low, high, n, positives))
    return kept


def _pools_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The pools of a block's scores for each month, over the outcomes up to that month."""
    scores, at = np.unique(rows["score"].to_numpy(), return_inverse=True)
    n, positives = np.zeros(len(scores), np.int64), np.zeros(len(scores), np.int64)
    found = []
    months = rows["all_months"].iloc[0]
    for month in sorted(months):
        now = (rows["month"] == month).to_numpy()
        np.add.at(n, at[now], rows["n"].to_numpy()[now])
        np.add.at(positives, at[now], rows["positives"].to_numpy()[now])
        seen = n > 0
        values = scores[seen].tolist()
        found += [(rows["model"].iloc[0], month, *pool) for pool in pool_falling(zip(values, values, n[seen].tolist(), positives[seen].tolist()))]
    return pd.DataFrame(found, columns=["model", "upto", "low", "high", "n", "positives"])


def _joined_pools(pools: pd.DataFrame) -> pd.DataFrame:
    ordered = pools.sort_values("low")
    joined = pool_falling(ordered[["low", "high", "n", "positives"]].itertuples(index=False, name=None))
    return pd.DataFrame([(pools["model"].iloc[0], pools["upto"].iloc[0], *pool) for pool in joined], columns=pools.columns)


def _on_scale(forecasts: pd.DataFrame, pools: pd.DataFrame) -> pd.DataFrame:
    pools = pools.sort_values("low")
    calibrated = np.full(len(forecasts), np.nan)
    if len(pools):
        shares = (pools["positives"] / pools["n"]).to_numpy()
        knots = pools[["low", "high"]].to_numpy().ravel()
        # A pool of one score is one knot; np.interp holds the outermost values beyond the ends.
        distinct = np.append(True, np.diff(knots) > 0)
        calibrated = np.interp(forecasts["score"].to_numpy(np.float64, na_value=np.nan), knots[distinct], np.repeat(shares, 2)[distinct])
    return forecasts.drop(columns=["upto", "part"]).assign(calibration_rows=int(pools["n"].sum()), calibrated_score=calibrated)


def recalibrate_forecasts(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each current forecast with its calibrated score and the number of outcomes that this rests on.

    Only outcomes of the same model whose target date lies before the forecast's own target
    month count. Without any, or without a score, the calibrated score is null.
    """
    month = F.trunc("target_date", "month")
    known = outcomes.filter("score is not null").groupBy("model", month.alias("month"), F.col("score").cast("double").alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"))
    blocks = in_blocks(known, ["model"], "score")
    months = blocks.groupBy("model").agg(F.sort_array(F.collect_set("month")).alias("all_months"))
    pools = (blocks.join(months, "model").groupBy("model", "block").applyInPandas(_pools_of_block, POOL_SCHEMA)
             .groupBy("model", "upto").applyInPandas(_joined_pools, POOL_SCHEMA))

    # The newest month with outcomes before the forecast's own.
    issued = (current.select("forecast_id", "model", "target_date", "region", "biome", "score").join(months, "model", "left")
              .withColumn("upto", F.array_max(F.filter("all_months", lambda m: m < month))).drop("all_months"))
    # A popular model's forecasts are shared out among tasks, each with all pools.
    tasks = issued.groupBy("model", "upto").agg(F.ceil(F.count(F.lit(1)) / FORECASTS_PER_TASK).alias("_tasks"))
    same = (F.col("i.model") == F.col("t.model")) & F.col("i.upto").eqNullSafe(F.col("t.upto"))
    parts = issued.alias("i").join(tasks.alias("t"), same).select("i.*", F.pmod(F.xxhash64("forecast_id"), "_tasks").alias("part"))
    task = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tasks") - 1)).alias("for_part")
    shared = pools.join(tasks, ["model", "upto"]).select(
        F.col("model").alias("for_model"), F.col("upto").alias("for_upto"), task, "low", "high", "n", "positives")
    return parts.groupBy("model", "upto", "part").cogroup(shared.groupBy("for_model", "for_upto", "for_part")).applyInPandas(
        _on_scale, "forecast_id bigint, model string, target_date date, region string, biome string, score double, "
                   "calibration_rows bigint, calibrated_score double")
