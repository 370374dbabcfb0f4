"""Raw satellite fire detections: de-duplication, daily counts and feed profiles.

The feed re-delivers detections (exact copies or later copies with a new
``received_at``) and delivers some rows days late. Each detection counts once, with
the attributes of its first delivery. One municipality holds a large share of all
rows, so every roll-up here is a hash aggregate with a map-side partial step and
never a window partitioned by a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrorisk.functions.parse import hours_between, utc_date
from pyrorisk.functions.text import strip_unicode_space
from pyrorisk.operators.hotspots import CLEAN_HOTSPOT_ROWS_SQL, MISSING_BIOME
from pyrorisk.operators.ordered_values import in_blocks, quantiles
from pyrorisk.sources.tables import require_columns

DETECTION_COLUMNS = [
    "detection_id", "detected_at", "received_at", "satellite", "lat", "lon", "frp_mw", "confidence",
    "daynight", "region", "biome", "state", "municipality_id", "municipality",
]
LATE_HOURS = 24.0


def dedupe_detections(detections: DataFrame) -> DataFrame:
    """One row per detection_id: its earliest delivery, plus the number of re-deliveries.

    Ties on ``received_at`` are broken by (region, biome, lat, lon, frp_mw, confidence)
    ascending with NULL first. The window is partitioned by detection_id, which is
    close to unique, so partitions stay small whatever the municipality skew.
    """
    require_columns(detections, DETECTION_COLUMNS, "fire_detections")
    by_id = Window.partitionBy("detection_id")
    first = by_id.orderBy(
        F.asc("received_at"),
        *[F.asc_nulls_first(c) for c in ("region", "biome", "lat", "lon", "frp_mw", "confidence")],
    )
    ranked = detections.select(
        *DETECTION_COLUMNS,
        F.row_number().over(first).alias("_rn"),
        (F.count(F.lit(1)).over(by_id) - 1).alias("redeliveries"),
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def first_deliveries(detections: DataFrame) -> DataFrame:
    """Each detection's first delivery: when it came, trimmed region and biome, and the UTC day of detection.

    Among equally early deliveries the smallest trimmed (region, biome), NULL first,
    wins. Built as a window over detection_id, like :func:`dedupe_detections`.
    """
    require_columns(detections, ["detection_id", "detected_at", "received_at", "region", "biome"], "fire_detections")
    trimmed = detections.select(
        "detection_id",
        "detected_at",
        "received_at",
        strip_unicode_space("region").alias("region"),
        strip_unicode_space("biome").alias("biome"),
    )
    first = Window.partitionBy("detection_id").orderBy(
        "received_at", F.asc_nulls_first("region"), F.asc_nulls_first("biome"))
    return (
        trimmed.withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") == 1)
        .select("detection_id", "received_at", utc_date("detected_at").alias("obs_date"), "region", "biome")
    )


def daily_detection_counts(detections: DataFrame) -> DataFrame:
    """Distinct detections per (UTC day, trimmed region, trimmed biome); re-deliveries count once."""
    return first_deliveries(detections).groupBy("obs_date", "region", "biome").agg(
        F.count(F.lit(1)).alias("hotspots"))


def reconcile_hotspot_sources(clean: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts of the landed hotspot file beside those of the raw detections, one row per key of either.

    Of a key sent several times the newest row counts, then the larger count. Both sides
    are reduced to one row per key before they meet.
    """
    key = ["obs_date", "region", "biome"]
    newest = F.max(F.struct("loaded_at", "hotspots"))["hotspots"].alias("file_hotspots")
    file = clean.withColumn("region", strip_unicode_space("region")).groupBy(*key).agg(newest)
    detected = counts.withColumn("biome", F.coalesce("biome", F.lit(MISSING_BIOME))).groupBy(*key).agg(
        F.sum("hotspots").alias("detected_hotspots"))
    joined = file.alias("f").join(detected.alias("d"), [F.col(f"f.{c}").eqNullSafe(F.col(f"d.{c}")) for c in key], "full")
    difference = F.coalesce("file_hotspots", F.lit(0.0)) - F.coalesce("detected_hotspots", F.lit(0))
    return joined.select(*[F.coalesce(f"f.{c}", f"d.{c}").alias(c) for c in key], "file_hotspots", "detected_hotspots",
                         difference.alias("difference"))


def monthly_detection_totals(counts: DataFrame, period_start: str = "2025-01-01", period_end: str = "2025-06-30") -> DataFrame:
    """Detections per (month end, biome) for every month of the period and every biome found; empty cells are 0.

    The month x biome grid is small (months in the period x distinct biomes) and is
    built from the distinct biomes, never from the rows.
    """
    totals = counts.groupBy(F.last_day("obs_date").alias("month_end"), "biome").agg(
        F.sum("hotspots").cast("bigint").alias("detections"))
    spark = counts.sparkSession
    months = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(period_start)), F.to_date(F.lit(period_end)), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    biomes = counts.select("biome").distinct()
    grid = months.crossJoin(biomes)
    joined = grid.join(
        totals,
        (grid["month_end"] == totals["month_end"]) & grid["biome"].eqNullSafe(totals["biome"]),
        "left",
    )
    return joined.select(grid["month_end"], grid["biome"], F.coalesce(totals["detections"], F.lit(0)).cast("bigint").alias("detections"))


def detection_latency_profile(deduped: DataFrame) -> DataFrame:
    """Per satellite: delivery latency in hours (min, mean, exact median, max) and the share a day or more late.

    Latencies are counted by value and ranked in blocks, so no task holds those of a whole satellite.
    """
    latency = deduped.select("satellite", hours_between("received_at", "detected_at").alias("hours"))
    blocks = in_blocks(latency.groupBy("satellite", "hours").agg(F.count(F.lit(1)).alias("n")), ["satellite"], "hours")
    late = F.when(F.col("hours") >= F.lit(LATE_HOURS), F.col("n")).otherwise(0)
    profile = blocks.groupBy("satellite").agg(
        F.sum("n").alias("detections"),
        F.min("hours").alias("min_hours"),
        (F.sum(F.col("n") * F.col("hours")) / F.sum("n")).alias("mean_hours"),
        F.max("hours").alias("max_hours"),
        F.sum(late).alias("late_detections"),
    )
    return profile.join(quantiles(blocks, ["satellite"], {"median_hours": 0.5}, "hours"), "satellite").select(
        "satellite", "detections", "min_hours", "mean_hours", "median_hours", "max_hours", "late_detections",
        (F.col("late_detections") / F.col("detections")).alias("late_share"))


def detections_by_satellite_day(deduped: DataFrame) -> DataFrame:
    """Per (satellite, UTC day): detections, daytime detections, mean FRP and missing FRP count."""
    return deduped.groupBy("satellite", utc_date("detected_at").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_if(F.col("daynight") == "D").alias("day_detections"),
        F.avg("frp_mw").alias("mean_frp_mw"),
        F.count_if(F.col("frp_mw").isNull()).alias("frp_missing"),
    )


def hot_municipality_ranking(deduped: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` municipalities with most detections, their latest name and share of all detections.

    A partial aggregate per municipality copes with the hot municipality; the name is
    the one on the most recently received detection (ties: smallest name), taken with
    a struct minimum over (-received time, name). The top-k is a bounded sort.
    """
    per_muni = deduped.groupBy("municipality_id").agg(
        F.count(F.lit(1)).alias("detections"),
        F.min(F.struct((-F.unix_micros("received_at")).alias("t"), F.col("municipality").alias("name")))["name"].alias("municipality"),
    )
    total = deduped.agg(F.count(F.lit(1)).alias("_total"))
    top = per_muni.orderBy(F.desc("detections"), F.asc("municipality_id")).limit(k)
    ranked = top.crossJoin(total).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("detections"), F.asc("municipality_id"))).cast("int"))
    return ranked.select("rank", "municipality_id", "municipality", "detections", (F.col("detections") / F.col("_total")).alias("share"))


def approx_daily_active_municipalities(detections: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per (UTC day, trimmed biome) of deduplicated detections: their number, and about how many municipalities had one."""
    return detections.groupBy(
        utc_date("detected_at").alias("obs_date"), strip_unicode_space("biome").alias("biome")
    ).agg(
        F.approx_count_distinct("municipality_id", rsd).cast("double").alias("municipalities"),
        F.count("*").alias("detections"),
    )


# Reference SQL (DuckDB) for the detection roll-ups, over a view named fire_detections.
_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DEDUPE_DETECTIONS_SQL = """
SELECT * EXCLUDE (_rn, _n), (_n - 1)::BIGINT AS redeliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY detection_id ORDER BY received_at,
           region NULLS FIRST, biome NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
           frp_mw NULLS FIRST, confidence NULLS FIRST) AS _rn,
         count(*) OVER (PARTITION BY detection_id) AS _n
  FROM fire_detections
) WHERE _rn = 1
"""

DETECTION_LATENCY_PROFILE_SQL = f"""
WITH d AS ({DEDUPE_DETECTIONS_SQL}),
l AS (SELECT satellite, (epoch_us(received_at) - epoch_us(detected_at)) / 3600000000.0 AS h FROM d)
SELECT satellite, count(*)::BIGINT AS detections, min(h) AS min_hours, avg(h) AS mean_hours,
       quantile_cont(h, 0.5) AS median_hours, max(h) AS max_hours,
       count(*) FILTER (WHERE h >= 24)::BIGINT AS late_detections,
       count(*) FILTER (WHERE h >= 24) / count(*) AS late_share
FROM l GROUP BY satellite
"""

DAILY_DETECTION_COUNTS_SQL = f"""
WITH t AS (
  SELECT detection_id, detected_at, received_at,
         regexp_replace(region, '^{_WS}+|{_WS}+$', '', 'g') AS region,
         regexp_replace(biome, '^{_WS}+|{_WS}+$', '', 'g') AS biome
  FROM fire_detections
), f AS (
  SELECT *, row_number() OVER (PARTITION BY detection_id
            ORDER BY received_at, region NULLS FIRST, biome NULLS FIRST) AS _rn FROM t
)
SELECT CAST(timezone('UTC', detected_at) AS DATE) AS obs_date, region, biome, count(*)::BIGINT AS hotspots
FROM f WHERE _rn = 1 GROUP BY ALL
"""

MONTHLY_DETECTION_TOTALS_SQL = f"""
WITH c AS ({DAILY_DETECTION_COUNTS_SQL}),
m AS (SELECT last_day(d::DATE) AS month_end FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) r(d)),
b AS (SELECT DISTINCT biome FROM c),
s AS (SELECT last_day(obs_date) AS month_end, biome, sum(hotspots) AS n FROM c GROUP BY ALL)
SELECT m.month_end, b.biome, coalesce(s.n, 0)::BIGINT AS detections
FROM m CROSS JOIN b LEFT JOIN s ON s.month_end = m.month_end AND s.biome IS NOT DISTINCT FROM b.biome
"""

DETECTIONS_BY_SATELLITE_DAY_SQL = f"""
WITH d AS ({DEDUPE_DETECTIONS_SQL})
SELECT satellite, CAST(timezone('UTC', detected_at) AS DATE) AS obs_date, count(*)::BIGINT AS detections,
       count(*) FILTER (WHERE daynight = 'D')::BIGINT AS day_detections, avg(frp_mw) AS mean_frp_mw,
       count(*) FILTER (WHERE frp_mw IS NULL)::BIGINT AS frp_missing
FROM d GROUP BY ALL
"""

HOT_MUNICIPALITY_RANKING_SQL = f"""
WITH d AS ({DEDUPE_DETECTIONS_SQL}),
g AS (
  SELECT municipality_id, count(*) AS detections,
         arg_min(municipality, (-epoch_us(received_at), municipality)) AS municipality
  FROM d GROUP BY municipality_id
), r AS (
  SELECT *, row_number() OVER (ORDER BY detections DESC, municipality_id) AS rank,
         detections / (SELECT count(*) FROM d) AS share FROM g
)
SELECT rank::INTEGER AS rank, municipality_id, municipality, detections::BIGINT AS detections, share
FROM r WHERE rank <= 20
"""

RECONCILE_HOTSPOT_SOURCES_SQL = f"""
WITH f AS (
  SELECT obs_date, regexp_replace(region, '^{_WS}+|{_WS}+$', '', 'g') AS region, biome, hotspots, loaded_at FROM ({CLEAN_HOTSPOT_ROWS_SQL})
  QUALIFY row_number() OVER (PARTITION BY obs_date, regexp_replace(region, '^{_WS}+|{_WS}+$', '', 'g'), biome
                               ORDER BY loaded_at DESC, hotspots DESC) = 1
), d AS (SELECT obs_date, region, coalesce(biome, 'nan') AS biome, sum(hotspots)::BIGINT AS n FROM ({DAILY_DETECTION_COUNTS_SQL}) GROUP BY ALL)
SELECT coalesce(f.obs_date, d.obs_date) AS obs_date, coalesce(f.region, d.region) AS region, coalesce(f.biome, d.biome) AS biome,
       f.hotspots AS file_hotspots, d.n AS detected_hotspots, coalesce(f.hotspots, 0) - coalesce(d.n, 0) AS difference
FROM f FULL JOIN d ON f.obs_date = d.obs_date AND f.region IS NOT DISTINCT FROM d.region AND f.biome = d.biome
"""
