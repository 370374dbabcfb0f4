"""Exploratory tables over the labelled panel (the data behind its charts).

Each profile is one aggregate pass (or a few tiny ones) over the panel; wide
statistics are computed for all columns in a single ``agg`` and reshaped long
afterwards, so no profile scans the panel once per column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrorisk.operators.components import staged
from pyrorisk.operators.features import seeded_hash
from pyrorisk.operators.ordered_values import in_blocks, quantiles
from pyrorisk.functions.text import display_label

NON_NUMERIC = ["obs_date", "region", "biome", "site"]

# The 14 panel columns of the correlation matrix, in display order.
CORRELATION_COLUMNS = [
    "temp_c", "temp_max_c", "temp_min_c", "humidity_pct", "precip_mm", "wind_kmh", "dry_streak",
    "precip_sum7", "hotspots_lag1", "hotspots_sum7", "hotspots_mean7", "hotspots_mean15", "hotspots", "high_risk",
]
# Columns averaged per biome in the biome profile.
BIOME_PROFILE_COLUMNS = ["temp_c", "temp_max_c", "humidity_pct", "precip_mm", "dry_streak", "hotspots", "high_risk"]


def class_distribution(panel: DataFrame, label: str = "high_risk") -> DataFrame:
    counts = panel.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def panel_summary(panel: DataFrame) -> DataFrame:
    """Rows, column count, date range, total hotspots and exact distinct biomes and regions."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(panel.columns)).cast("int").alias("columns"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.sum("hotspots").cast("double").alias("total_hotspots"),
        F.count_distinct("biome").alias("biomes"),
        F.count_distinct("region").alias("regions"),
    )


def distinct_keys(panel: DataFrame, keys: tuple[str, ...] = ("region", "biome")) -> DataFrame:
    """Each distinct value of each key column with its row count and the column's distinct total."""
    long = panel.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("value")) for k in keys
    ])).alias("kv")).select("kv.*")
    counts = long.groupBy("key_column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("distinct_values", F.count(F.lit(1)).over(Window.partitionBy("key_column")))


def null_profile(df: DataFrame, source: str) -> DataFrame:
    """Per column: 1-based position, Spark type name, NULL count and non-NULL count (one scan)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(df.columns)], F.count(F.lit(1)).alias("_n"))
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(_type_name(t)).alias("data_type"),
            F.col(f"_{i}").alias("non_nulls"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ])
    return counts.select(F.col("_n"), F.inline(entries)).select(
        F.lit(source).alias("source"),
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        (F.col("_n") - F.col("non_nulls")).alias("nulls"),
        "non_nulls",
    )


def _type_name(dtype: str) -> str:
    return "timestamp" if dtype in ("timestamp", "timestamp_ntz") else dtype


def numeric_columns(panel: DataFrame) -> list[str]:
    return [c for c in panel.columns if c not in NON_NUMERIC]


def describe_numeric(panel: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum, exact quartiles and maximum of each numeric column.

    All are taken from the distinct values of each column with their numbers of rows, cut
    into blocks, so no task holds a whole column. A column without values has count 0.
    """
    cols = cols or numeric_columns(panel)
    long = panel.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column_name", "value").filter("value is not null")
    by = ["column_name"]
    blocks = in_blocks(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")), by, "value")
    basics = blocks.groupBy(*by).agg(F.sum("n").alias("count"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
                                     F.min("value").alias("min"), F.max("value").alias("max"))
    squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2))
    spread = blocks.join(basics, by).groupBy(*by).agg(F.when(F.sum("n") > 1, F.sqrt(squares / (F.sum("n") - 1))).alias("std"))
    quartiles = quantiles(blocks, by, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = panel.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return names.join(basics, by, "left").join(spread, by, "left").join(quartiles, by, "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_describe_numeric(panel: DataFrame, cols: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """As :func:`describe_numeric` in a single aggregate, with quartiles from a sketch of bounded size."""
    cols = cols or numeric_columns(panel)
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs: list[Column] = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.percentile_approx(x, quartiles, F.lit(accuracy)).alias("q"),
            F.max(x).alias("max"),
        ).alias(f"_{i}"))
    wide = panel.agg(*aggs)
    long = wide.select(F.inline(F.array(*[F.col(f"_{i}") for i in range(len(cols))])))
    return long.select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q")[0].cast("double").alias("p25"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"),
        "max",
    )


def monthly_totals(panel: DataFrame, date: str = "obs_date", value: str = "hotspots") -> DataFrame:
    """Sum per month labelled by month end, every month from the first to the last date, empty months 0."""
    sums = panel.groupBy(F.last_day(date).alias("month_end")).agg(F.sum(value).cast("double").alias(value))
    bounds = panel.agg(F.min(date).alias("lo"), F.max(date).alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        F.last_day("m").alias("month_end"))
    return months.join(sums, "month_end", "left").select("month_end", F.coalesce(F.col(value), F.lit(0.0)).alias(value))


def biome_profile(panel: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per biome: means rounded to 2 decimals (half to even), ranked by the rounded high-risk mean."""
    cols = cols or BIOME_PROFILE_COLUMNS
    means = panel.groupBy("biome").agg(*[F.bround(F.avg(F.col(c).cast("double")), 2).alias(c) for c in cols])
    order = Window.orderBy(F.desc_nulls_last("high_risk"), F.asc("biome"))
    return means.withColumn("rank", F.row_number().over(order).cast("int"))


def _pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """(pairs, r) over rows where both are present; r NULL for < 2 pairs or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    pairs = F.count(xs)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    r = F.when((pairs >= 2) & (sx > 0) & (sy > 0), F.try_divide(F.covar_samp(xs, ys), sx * sy))
    # Rounding noise can push |r| a hair past 1; least and greatest would turn a null into a bound.
    return pairs, F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pair_correlation(panel: DataFrame, x: str = "dry_streak", y: str = "hotspots") -> DataFrame:
    pairs, r = _pearson(F.col(x), F.col(y))
    return panel.agg(pairs.alias("pairs"), r.alias("r"))


def correlation_matrix(panel: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every two columns over the rows where both are present; null for fewer than 2 or a constant side.

    Each batch of rows adds up the sums of all pairs by matrix products, so a task
    returns one row per pair. Columns are first moved to their minimum, which keeps the
    sums small.
    """
    cols = cols or CORRELATION_COLUMNS
    values = staged(panel.select(*[F.col(c).cast("double").alias(c) for c in cols]), "correlated")
    least = values.agg(*[F.min(c).alias(c) for c in cols]).first()
    moved = values.select(*[(F.col(c) - F.lit(least[c])).alias(c) for c in cols])

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch.to_numpy(np.float64)
            there = ~np.isnan(x)
            filled, both = np.where(there, x, 0.0), there.astype(np.float64)
            low, high = ([reach(np.where(there[:, [i]] & there, x[:, [i]], none), axis=0, initial=none) for i in range(len(cols))]
                         for reach, none in ((np.min, np.inf), (np.max, -np.inf)))
            yield pd.DataFrame({
                "x": np.repeat(cols, len(cols)), "y": np.tile(cols, len(cols)), "n": (both.T @ both).ravel(), "sx": (filled.T @ both).ravel(),
                "sy": (both.T @ filled).ravel(), "sxx": ((filled**2).T @ both).ravel(), "syy": (both.T @ filled**2).ravel(),
                "sxy": (filled.T @ filled).ravel(), "low": np.concatenate(low),
                "high": np.concatenate(high)})

    sums = ("n", "sx", "sy", "sxx", "syy", "sxy")
    schema = "x string, y string, " + ", ".join(f"{c} double" for c in (*sums, "low", "high"))
    pairs = moved.mapInPandas(summed, schema).groupBy("x", "y").agg(
        *[F.sum(c).alias(c) for c in sums], (F.max("high") > F.min("low")).alias("varies"))
    n, sx, sy, sxx, syy, sxy = (F.col(c) for c in sums)
    r = (n * sxy - sx * sy) / F.sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))
    # The pair (y, x) tells whether y varies over the same rows.
    mirrored = pairs.select(F.col("x").alias("y"), F.col("y").alias("x"), F.col("varies").alias("other_varies"))
    every = panel.sparkSession.range(1).select(F.inline(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in cols for y in cols])))
    found = pairs.join(mirrored, ["x", "y"]).select("x", "y", F.when(
        F.col("varies") & F.col("other_varies"), F.when(F.col("x") == F.col("y"), 1.0).otherwise(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))).alias("r"))
    return every.join(found, ["x", "y"], "left").select("x", "y", "r", display_label("x").alias("x_label"), display_label("y").alias("y_label"))


def scatter_sample(panel: DataFrame, n: int = 2000, seed: int = 42, cols: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) panel rows without replacement, chosen by a seeded hash (a bounded top-n)."""
    cols = cols or ["region", "biome", "obs_date", "dry_streak", "hotspots", "high_risk"]
    keyed = panel.withColumn("_h", seeded_hash(seed, panel))
    return keyed.orderBy("_h", *cols).limit(n).select(*cols)


def panel_preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in stored order: region (NULL last), biome, date, count, then loaded_at if the panel has it."""
    ties = [c for c in ("loaded_at",) if c in panel.columns]
    return panel.orderBy(F.asc_nulls_last("region"), "biome", "obs_date", "hotspots", *ties).limit(n).drop(*ties)


# Reference SQL (DuckDB) for the panel profiles, given the panel's own SQL.
def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
        f"AND stddev_samp({a}) FILTER (WHERE {both}) > 0 AND stddev_samp({b}) FILTER (WHERE {both}) > 0 "
        f"THEN greatest(-1.0, least(1.0, corr({b}, {a}) FILTER (WHERE {both}))) END AS r FROM p"
    )


def reference_sql(panel_sql: str) -> dict[str, str]:
    p = f"WITH p AS ({panel_sql})\n"
    corr = "\nUNION ALL ".join(_corr_sql(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)
    means = ", ".join(f"round_even(avg({c}), 2) AS {c}" for c in BIOME_PROFILE_COLUMNS)
    return {
        "class_distribution": p + """
SELECT high_risk, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM p) AS share FROM p GROUP BY high_risk""",
        "panel_summary": p + """
SELECT count(*)::BIGINT AS rows, 28 AS columns, min(obs_date) AS first_date, max(obs_date) AS last_date,
       sum(hotspots)::DOUBLE AS total_hotspots, count(DISTINCT biome)::BIGINT AS biomes,
       count(DISTINCT region)::BIGINT AS regions
FROM p""",
        "distinct_keys": p + """,
k AS (SELECT 'region' AS key_column, region AS value FROM p UNION ALL SELECT 'biome', biome FROM p),
c AS (SELECT key_column, value, count(*)::BIGINT AS rows FROM k GROUP BY ALL)
SELECT *, (count(*) OVER (PARTITION BY key_column))::BIGINT AS distinct_values FROM c""",
        "monthly_hotspot_totals": p + """,
b AS (SELECT date_trunc('month', min(obs_date)) AS lo, date_trunc('month', max(obs_date)) AS hi FROM p),
m AS (SELECT last_day(r.d::DATE) AS month_end FROM b, range(b.lo, b.hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(d)),
s AS (SELECT last_day(obs_date) AS month_end, sum(hotspots) AS h FROM p GROUP BY 1)
SELECT m.month_end, coalesce(s.h, 0)::DOUBLE AS hotspots FROM m LEFT JOIN s USING (month_end)""",
        "biome_profile": p + f""",
g AS (SELECT biome, {means} FROM p GROUP BY biome)
SELECT *, (row_number() OVER (ORDER BY high_risk DESC NULLS LAST, biome))::INTEGER AS rank FROM g""",
        "dry_streak_correlation": p + "SELECT count(*) FILTER (WHERE dry_streak IS NOT NULL AND hotspots IS NOT NULL)::BIGINT AS pairs, r FROM ("
        + _corr_sql("dry_streak", "hotspots") + ") c, p GROUP BY r",
        "feature_correlation_matrix": p + f"""
SELECT x, y, r, replace(x, '_', ' ') AS x_label, replace(y, '_', ' ') AS y_label FROM (
{corr}
)""",
    }


def profile_tables(panel: DataFrame, raw_hotspots: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every exploratory table behind the panel's charts, all over the same (persisted) panel."""
    tables = {
        "panel_summary": panel_summary(panel),
        "class_distribution": class_distribution(panel),
        "distinct_keys": distinct_keys(panel),
        "null_profile": null_profile(panel, "panel"),
        "describe_numeric": describe_numeric(panel),
        "monthly_hotspot_totals": monthly_totals(panel),
        "biome_profile": biome_profile(panel),
        "dry_streak_correlation": pair_correlation(panel),
        "feature_correlation_matrix": correlation_matrix(panel),
        "scatter_sample": scatter_sample(panel),
        "panel_preview": panel_preview(panel),
    }
    if raw_hotspots is not None:
        tables["raw_null_profile"] = null_profile(raw_hotspots, "hotspot_daily")
    return tables


def profile_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All profile tables as one long table: (profile, row as JSON), for a single write or review."""
    parts = [df.select(F.lit(name).alias("profile"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
