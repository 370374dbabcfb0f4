"""How far the model's inputs have moved, month by month, from everything seen before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrorisk.operators.features import NUMERIC
from pyrorisk.operators.ordered_values import in_blocks

#: Inputs that follow the calendar always differ from the months before.
DRIFT_COLUMNS = [c for c in NUMERIC if c not in ("month", "day_of_year")]
DECIMALS = 6
#: Values compared at once inside a task.
VALUES_AT_ONCE = 50_000


def _largest_gaps(rows: pd.DataFrame, months: pd.DataFrame) -> pd.DataFrame:
    """Per month, the largest distance of its share of rows at or below a value of the block from that of all earlier months.

    ``months`` has the feature's months with their rows in all (``rows``) and in lower blocks (``before``).
    """
    months = months.sort_values("of_month", ignore_index=True)
    sizes = months["rows"].to_numpy(np.float64)
    earlier_sizes = np.cumsum(sizes) - sizes
    reached = months["before"].to_numpy(np.float64)
    gaps = np.zeros(len(months))
    values, at_value = np.unique(rows["value"].to_numpy(), return_inverse=True)
    at_month = months["of_month"].searchsorted(rows["month"])
    n = rows["n"].to_numpy()
    for start in range(0, len(values), VALUES_AT_ONCE):
        size = min(VALUES_AT_ONCE, len(values) - start)
        here = (at_value >= start) & (at_value < start + size)
        counts = np.zeros((size, len(months)))
        np.add.at(counts, (at_value[here] - start, at_month[here]), n[here])
        upto = reached + np.cumsum(counts, axis=0)
        earlier = np.cumsum(upto, axis=1) - upto
        shares = upto / sizes - earlier / np.maximum(earlier_sizes, 1)
        gaps = np.maximum(gaps, np.abs(shares).max(axis=0))
        reached = upto[-1]
    return pd.DataFrame({"feature": months["input"], "month": months["of_month"], "distance": gaps})


def monthly_input_drift(panel: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per input and month: rows and mean of the month and of all months before it, and the distance of their distributions.

    The distance is the Kolmogorov-Smirnov statistic over all values, not over bins. An
    input's first month has nothing before it and no row. Values are counted once per
    month and compared in blocks, each against the totals of the blocks below it.
    """
    columns = columns or DRIFT_COLUMNS
    month = F.trunc("obs_date", "month").alias("month")
    long = panel.select(month, *[F.round(F.col(c).cast("double"), DECIMALS).alias(c) for c in columns]).unpivot(
        ["month"], columns, "feature", "value").filter("value is not null")
    blocks = in_blocks(long.groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("n")), ["feature"], "value")

    before = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = blocks.groupBy("feature", "month").agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("value")).alias("_sum"))
    summary = months.select(
        "feature", "month", "rows", F.sum("rows").over(before).alias("earlier_rows"), (F.col("_sum") / F.col("rows")).alias("mean"),
        (F.sum("_sum").over(before) / F.sum("rows").over(before)).alias("earlier_mean")).filter("earlier_rows > 0")

    # Every block needs all months of its input, also those without a row in it.
    in_block = blocks.groupBy("feature", "block", "month").agg(F.sum("n").alias("_n"))
    lower = Window.partitionBy("feature", "month").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    reached = (blocks.select("feature", "block").distinct().join(months.select("feature", "month", "rows"), "feature")
               .join(in_block, ["feature", "block", "month"], "left")
               .select(F.col("feature").alias("input"), F.col("block").alias("piece"), F.col("month").alias("of_month"), "rows", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("before")))
    gaps = (blocks.groupBy("feature", "block").cogroup(reached.groupBy("input", "piece"))
            .applyInPandas(_largest_gaps, "feature string, month date, distance double"))
    return summary.join(gaps.groupBy("feature", "month").agg(F.max("distance").alias("distance")), ["feature", "month"])
