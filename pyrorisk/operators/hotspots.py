"""Typing, cleaning and auditing of the landed daily hotspot-count file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrorisk.functions.parse import decimal_or_null, iso_date_prefix
from pyrorisk.functions.text import UNICODE_SPACE_CLASS, has_outer_space, strip_unicode_space
from pyrorisk.sources.tables import HOTSPOT_REQUIRED, require_columns

MISSING_BIOME = "nan"

CLEAN_COLUMNS = ["obs_date", "year", "month", "day_of_year", "region", "biome", "hotspots", "loaded_at"]


def clean_hotspot_rows(raw: DataFrame) -> DataFrame:
    """Typed hotspot rows: valid dates only, counts as doubles, biome trimmed, calendar recomputed.

    * ``obs_date`` must be a real ``YYYY-MM-DD`` date (a time of day after a space is
      ignored); other rows are dropped.
    * ``hotspots`` unreadable or missing counts as 0.
    * ``biome`` loses outer Unicode white space; a missing biome becomes the text ``nan``
      so it still forms a key of its own.
    * ``year``, ``month`` and ``day_of_year`` come from the date, never from the input.

    Narrow transformation only: no shuffle, filters and projections push into the scan.
    """
    require_columns(raw, HOTSPOT_REQUIRED, "hotspot_daily")
    loaded_at = F.col("loaded_at") if "loaded_at" in raw.columns else F.lit(None).cast("timestamp")
    typed = raw.select(
        iso_date_prefix(F.col("obs_date").cast("string")).alias("obs_date"),
        F.col("region").cast("string").alias("region"),
        F.coalesce(strip_unicode_space(F.col("biome").cast("string")), F.lit(MISSING_BIOME)).alias("biome"),
        F.coalesce(decimal_or_null(F.col("hotspots").cast("string")), F.lit(0.0)).alias("hotspots"),
        loaded_at.alias("loaded_at"),
    ).where(F.col("obs_date").isNotNull())
    return typed.select(
        "obs_date",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        F.dayofyear("obs_date").alias("day_of_year"),
        "region",
        "biome",
        "hotspots",
        "loaded_at",
    )


def quarantine_hotspot_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the panel job drops or repairs, with every reason that applies, in a fixed order."""
    require_columns(raw, HOTSPOT_REQUIRED, "hotspot_daily")
    date = iso_date_prefix(F.col("obs_date").cast("string"))
    count_text = F.col("hotspots").cast("string")
    reasons = F.array(
        F.when(date.isNull(), F.lit("bad_date")),
        F.when(decimal_or_null(count_text).isNull(), F.lit("bad_count")),
        F.when(has_outer_space(F.col("biome")), F.lit("padded_biome")),
        F.when(F.col("biome").isNull(), F.lit("null_biome")),
        F.when(F.col("region").isNull(), F.lit("null_region")),
        F.when(
            date.isNotNull()
            & (
                F.col("year").isNull()
                | F.col("month").isNull()
                | (F.col("year") != F.year(date))
                | (F.col("month") != F.month(date))
            ),
            F.lit("calendar_mismatch"),
        ),
    )
    loaded_at = F.col("loaded_at") if "loaded_at" in raw.columns else F.lit(None).cast("timestamp")
    return (
        raw.select(
            F.col("obs_date").cast("string").alias("obs_date"),
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.col("region").cast("string").alias("region"),
            F.col("biome").cast("string").alias("biome"),
            count_text.alias("hotspots"),
            loaded_at.alias("loaded_at"),
            F.array_compact(reasons).alias("reasons"),
        )
        .where(F.size("reasons") > 0)
    )


def hotspot_key_duplicates(clean: DataFrame) -> DataFrame:
    """(obs_date, region, biome) keys held by more than one cleaned row; a NULL region is a key value."""
    return (
        clean.groupBy("obs_date", "region", "biome")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("hotspots").alias("distinct_counts"),
            F.min("hotspots").alias("min_hotspots"),
            F.max("hotspots").alias("max_hotspots"),
        )
        .where(F.col("rows") > 1)
    )


def series_gap_report(clean: DataFrame) -> DataFrame:
    """Per (region, biome) series: span, observed days, missing days, repeats and longest gap.

    The longest gap comes from the distinct observed days of each series; one series
    has at most one row per calendar day after the distinct, so the window partition
    per series is bounded by the length of the period.
    """
    days = clean.select("region", "biome", "obs_date").distinct()
    w = Window.partitionBy("region", "biome").orderBy("obs_date")
    gaps = days.withColumn("gap", F.date_diff("obs_date", F.lag("obs_date").over(w)) - 1)
    per_series_days = gaps.groupBy("region", "biome").agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    totals = clean.groupBy("region", "biome").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    joined = totals.join(
        per_series_days,
        (totals["biome"] == per_series_days["biome"]) & totals["region"].eqNullSafe(per_series_days["region"]),
    ).select(totals["region"], totals["biome"], "first_date", "last_date", "observed_days", "rows", "longest_gap")
    return joined.select(
        "region",
        "biome",
        "first_date",
        "last_date",
        F.col("observed_days").cast("bigint").alias("observed_days"),
        (F.date_diff("last_date", "first_date") + 1 - F.col("observed_days")).cast("bigint").alias("missing_days"),
        (F.col("rows") - F.col("observed_days")).cast("bigint").alias("repeated_rows"),
        "longest_gap",
    )


# Reference SQL (DuckDB) for the cleaned rows; the same text rules as the DataFrame code.
_WS = UNICODE_SPACE_CLASS
CLEAN_HOTSPOT_ROWS_SQL = f"""
WITH typed AS (
  SELECT
    CASE WHEN regexp_matches(obs_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?$')
         THEN try_strptime(substr(obs_date, 1, 10), '%Y-%m-%d')::DATE END AS obs_date,
    region,
    coalesce(regexp_replace(biome, '^{_WS}+|{_WS}+$', '', 'g'), 'nan') AS biome,
    coalesce(CASE WHEN regexp_matches(hotspots, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                  THEN TRY_CAST(hotspots AS DOUBLE) END, 0.0) AS hotspots,
    loaded_at
  FROM hotspot_daily
)
SELECT obs_date, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       CAST(dayofyear(obs_date) AS INTEGER) AS day_of_year, region, biome, hotspots, loaded_at
FROM typed WHERE obs_date IS NOT NULL
"""

QUARANTINE_HOTSPOT_ROWS_SQL = f"""
WITH t AS (
  SELECT *,
    CASE WHEN regexp_matches(obs_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?$')
         THEN try_strptime(substr(obs_date, 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM hotspot_daily
), r AS (
  SELECT obs_date, year, month, region, biome, hotspots, loaded_at,
    list_filter([
      CASE WHEN d IS NULL THEN 'bad_date' END,
      CASE WHEN hotspots IS NULL OR NOT regexp_matches(hotspots, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN 'bad_count' END,
      CASE WHEN regexp_matches(biome, '^{_WS}|{_WS}$') THEN 'padded_biome' END,
      CASE WHEN biome IS NULL THEN 'null_biome' END,
      CASE WHEN region IS NULL THEN 'null_region' END,
      CASE WHEN d IS NOT NULL AND (year IS NULL OR month IS NULL OR year <> year(d) OR month <> month(d))
           THEN 'calendar_mismatch' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM t
)
SELECT * FROM r WHERE len(reasons) > 0
"""

HOTSPOT_KEY_DUPLICATES_SQL = f"""
WITH clean AS ({CLEAN_HOTSPOT_ROWS_SQL})
SELECT obs_date, region, biome, count(*)::BIGINT AS rows, count(DISTINCT hotspots)::BIGINT AS distinct_counts,
       min(hotspots) AS min_hotspots, max(hotspots) AS max_hotspots
FROM clean GROUP BY obs_date, region, biome HAVING count(*) > 1
"""

SERIES_GAP_REPORT_SQL = f"""
WITH clean AS ({CLEAN_HOTSPOT_ROWS_SQL}),
days AS (SELECT DISTINCT region, biome, obs_date FROM clean),
gaps AS (
  SELECT region, biome, obs_date,
         date_diff('day', lag(obs_date) OVER (PARTITION BY region, biome ORDER BY obs_date), obs_date) - 1 AS gap
  FROM days
),
g AS (SELECT region, biome, count(*) AS observed_days, coalesce(max(gap), 0) AS longest_gap FROM gaps GROUP BY ALL),
t AS (SELECT region, biome, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS rows FROM clean GROUP BY ALL)
SELECT t.region, t.biome, first_date, last_date, observed_days::BIGINT AS observed_days,
       (date_diff('day', first_date, last_date) + 1 - observed_days)::BIGINT AS missing_days,
       (rows - observed_days)::BIGINT AS repeated_rows, longest_gap::BIGINT AS longest_gap
FROM t JOIN g ON t.biome = g.biome AND t.region IS NOT DISTINCT FROM g.region
"""
