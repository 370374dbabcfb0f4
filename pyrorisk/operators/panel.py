"""The labelled daily fire-risk panel: join, imputation, history windows, dry streaks and labels.

Sequences
---------
A *series* is one (region, biome); a NULL region is a series of its own. Rows of a
series are ordered by (obs_date, hotspots, loaded_at). In ``scope="biome"`` the
weather history runs along all rows of a biome ordered by (region nulls last,
obs_date, hotspots, loaded_at), so one region's first rows see the previous
region's last rows; ``scope="series"`` keeps it inside each series. Windows count
rows, not days: date gaps are never filled.

Partitioning
------------
Windows over rows are partitioned by series in either scope, so a biome with a large
share of all rows is spread over its series. In ``scope="biome"`` a series needs only
the last seven rows and the length of the dry run before its first row; both are carried
from series to series in a table with one row per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pyrorisk.operators.hotspots import MISSING_BIOME, clean_hotspot_rows
from pyrorisk.operators.weather import SITE_COLUMNS as WEATHER_SITE_COLUMNS
from pyrorisk.operators.weather import primary_weather
from pyrorisk.sources.files import read_csv_text
from pyrorisk.sources.tables import HOTSPOT_REQUIRED, require_columns

WEATHER_VALUES = ["temp_c", "temp_max_c", "temp_min_c", "humidity_pct", "precip_mm", "wind_ms", "wind_kmh"]
SITE_COLUMNS = ["site", "lat", "lon"]

PANEL_COLUMNS = [
    "obs_date", "year", "month", "region", "biome", "hotspots", "site", "lat", "lon",
    "temp_c", "temp_max_c", "temp_min_c", "humidity_pct", "precip_mm", "wind_ms", "wind_kmh",
    "hotspots_lag1", "hotspots_sum7", "hotspots_mean7", "hotspots_mean15",
    "precip_sum7", "humidity_mean7", "temp_mean7", "dry_streak",
    "hotspots_next", "risk_threshold", "high_risk", "day_of_year",
]

# Rain below this many millimetres makes a dry row.
DRY_LIMIT_MM = 1.0
RISK_QUANTILE = 0.75
SCOPES = ("biome", "series")
SERIES = ("region", "biome")
# What with_previous_series adds.
CARRIED = ("_n", "_earlier", "_dry_before")
# Rows that the weather history looks back on, and their values in it.
HISTORY_ROWS = 7
HISTORY_VALUES = ("precip_mm", "humidity_pct", "temp_c")


def series_window() -> WindowSpec:
    """Rows of one (region, biome) series in time order, equal keys ordered by count and load time."""
    return Window.partitionBy(*SERIES).orderBy("obs_date", "hotspots", "loaded_at")


def numbered_window() -> WindowSpec:
    """Rows of one series by ``_n``, so that rows with equal keys keep one order in every step."""
    return Window.partitionBy(*SERIES).orderBy("_n")


def _is_wet(limit: float) -> Column:
    return F.coalesce(F.col("precip_mm"), F.lit(0.0)) >= F.lit(limit)


def with_previous_series(df: DataFrame, limit: float = DRY_LIMIT_MM) -> DataFrame:
    """Number each series' rows (``_n``) and add what its biome's earlier series leave behind.

    ``_earlier`` holds the weather of up to HISTORY_ROWS rows before the series' first
    row, ``_dry_before`` the number of dry rows that end there. Series of a biome follow
    each other by region, NULL last; short ones hand on what came before them.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    numbered = df.withColumns({"_n": F.row_number().over(series_window()), "_size": size})
    last_rows = F.when(F.col("_n") > F.col("_size") - HISTORY_ROWS, F.struct("_n", *HISTORY_VALUES))
    ends = numbered.groupBy(*SERIES).agg(
        F.max("_n").alias("rows"), F.max(F.when(_is_wet(limit), F.col("_n"))).alias("last_wet"),
        F.sort_array(F.collect_list(last_rows)).alias("tail"))
    along = Window.partitionBy("biome").orderBy(F.asc_nulls_last("region"))
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    tails = F.flatten(F.collect_list("tail").over(along.rowsBetween(-HISTORY_ROWS, -1)))
    carried = ends.select(
        *[F.col(c).alias(f"_of_{c}") for c in SERIES], _last(tails, F.lit(HISTORY_ROWS)).alias("_earlier"),
        (F.col("start") - F.coalesce(F.max(F.col("start") + F.col("last_wet")).over(before), F.lit(0))).alias("_dry_before"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in SERIES]
    return numbered.join(carried, same).drop("_size", *[f"_of_{c}" for c in SERIES])


def _last(values: Column, n: Column) -> Column:
    """The last ``n`` elements of an array, or all if it has fewer."""
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), F.greatest(n, F.lit(0)))


def _check_scope(scope: str) -> None:
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")


def _trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The up to ``n`` rows before the current one; the current row is excluded."""
    return w.rowsBetween(-n, -1)


def join_weather_to_hotspots(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of cleaned hotspot rows to weather on (obs_date, biome), compared exactly.

    Duplicate weather keys fan out; hotspot rows without weather keep NULL weather.
    The weather side is a per-biome reference series (biomes x days); Spark chooses a
    broadcast join from its measured size and a shuffle join beyond the threshold.
    """
    right = weather.select("obs_date", "biome", *SITE_COLUMNS, *WEATHER_VALUES)
    return clean.join(right, ["obs_date", "biome"], "left").select(
        *clean.columns, *SITE_COLUMNS, *WEATHER_VALUES)


def impute_weather_gaps(df: DataFrame, cols: list[str] | None = None, by: str = "biome") -> DataFrame:
    """Fill each weather column with its ``by``-group mean, then with the overall mean after that fill.

    After the group fill every row of a group that has any value carries the group
    mean, so the overall mean is sum(mean_g * rows_g) / sum(rows_g) over groups with
    a mean. One aggregate over the rows gives all group means and counts; the second
    step aggregates only that small per-group table.
    """
    cols = cols or WEATHER_VALUES
    group_stats = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.avg(c).alias(f"_g_{c}") for c in cols],
    )
    overall = group_stats.agg(*[
        F.try_divide(
            F.sum(F.when(F.col(f"_g_{c}").isNotNull(), F.col(f"_g_{c}") * F.col("_rows"))),
            F.sum(F.when(F.col(f"_g_{c}").isNotNull(), F.col("_rows"))),
        ).alias(f"_o_{c}")
        for c in cols
    ])
    fills = group_stats.crossJoin(overall).select(
        F.col(by).alias("_key"), *[F.coalesce(F.col(f"_g_{c}"), F.col(f"_o_{c}")).alias(f"_f_{c}") for c in cols])
    joined = df.join(fills, F.col(by).eqNullSafe(F.col("_key")), "left").drop("_key")
    imputed = F.lit(False)
    for c in cols:
        imputed = imputed | F.col(c).isNull()
    out = joined.withColumn("imputed", imputed)
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_f_{c}")) for c in cols})
    return out.drop(*[f"_f_{c}" for c in cols])


def hotspot_history_features(df: DataFrame, w: WindowSpec | None = None) -> DataFrame:
    """Previous count and trailing 7/15-row sums and means per series, current row excluded, 0 at the start."""
    w = w or series_window()
    h = F.col("hotspots")
    return df.withColumns({
        "hotspots_lag1": F.coalesce(F.lag(h).over(w), F.lit(0.0)),
        "hotspots_sum7": F.coalesce(F.sum(h).over(_trailing(w, 7)), F.lit(0.0)),
        "hotspots_mean7": F.coalesce(F.avg(h).over(_trailing(w, 7)), F.lit(0.0)),
        "hotspots_mean15": F.coalesce(F.avg(h).over(_trailing(w, 15)), F.lit(0.0)),
    })


def weather_history_features(df: DataFrame, scope: str = "biome", w: WindowSpec | None = None) -> DataFrame:
    """Trailing 7-row rain total and humidity / temperature means along the chosen sequence.

    Rain is 0 where no earlier row has a value; the means fall back to the row's own value.
    ``w`` replaces the window of a series.
    """
    _check_scope(scope)
    carried = "_earlier" in df.columns
    if scope == "biome":
        df = df if carried else with_previous_series(df)
        w = numbered_window()
    before = _trailing(w or series_window(), HISTORY_ROWS)
    found = {"precip_sum7": F.sum("precip_mm").over(before), "humidity_mean7": F.avg("humidity_pct").over(before),
             "temp_mean7": F.avg("temp_c").over(before)}
    if scope == "biome":
        # Only a series' first rows look back beyond it; all others keep their window's value.
        own = F.collect_list(F.when(F.col("_n") <= HISTORY_ROWS, F.struct("_n", *HISTORY_VALUES))).over(before)
        df = df.withColumns({**found, "_own": own}).withColumn(
            "_seen", F.when(F.col("_n") <= HISTORY_ROWS, F.concat(_last(F.col("_earlier"), HISTORY_ROWS + 1 - F.col("_n")), "_own")))
        first = F.col("_n") <= HISTORY_ROWS
        found = {name: F.when(first, _summed(value, mean)).otherwise(F.col(name)) for name, value, mean in (
            ("precip_sum7", "precip_mm", False), ("humidity_mean7", "humidity_pct", True), ("temp_mean7", "temp_c", True))}
    own_value = {"precip_sum7": F.lit(0.0), "humidity_mean7": F.col("humidity_pct"), "temp_mean7": F.col("temp_c")}
    return df.withColumns({name: F.coalesce(value, own_value[name]) for name, value in found.items()}).drop(
        "_own", "_seen", *([] if carried else CARRIED))


def _summed(value: str, mean: bool) -> Column:
    """Sum or mean of one value of the rows in ``_seen``, NULL where none has it."""
    known = F.filter(F.transform("_seen", lambda row: row[value]), lambda x: x.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(known) > 0, total / F.size(known) if mean else total)


def dry_streaks(df: DataFrame, scope: str = "biome", limit: float = DRY_LIMIT_MM, w: WindowSpec | None = None) -> DataFrame:
    """Length of the current run of dry rows including this one; a wet row is 0.

    A row is wet when rain >= ``limit`` (missing rain counts as 0 mm). With ``_n`` the
    row number, the streak is ``_n`` minus the number of the last wet row so far, and
    before the first wet row of a series also what was dry before it. ``w`` replaces the
    window of a series.
    """
    _check_scope(scope)
    carried = "_earlier" in df.columns
    if scope == "biome":
        numbered, w = df if carried else with_previous_series(df, limit), numbered_window()
    else:
        # row_number cannot be nested inside another window aggregate, so number rows first.
        w = w or series_window()
        numbered = df.withColumns({"_n": F.row_number().over(w), "_dry_before": F.lit(0)})
    last_wet = F.max(F.when(_is_wet(limit), F.col("_n"))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    streak = F.col("_n") - F.coalesce(last_wet, -F.col("_dry_before"))
    return numbered.withColumn("dry_streak", streak.cast("bigint")).drop(*([] if carried else CARRIED))


def next_observation(df: DataFrame, w: WindowSpec | None = None) -> DataFrame:
    """The next row's count in the series (not the next calendar day); NULL on the last row."""
    w = w or series_window()
    return df.withColumn("hotspots_next", F.lead("hotspots").over(w))


def label_next_day_risk(df: DataFrame, quantile: float = RISK_QUANTILE, place: str = "region") -> DataFrame:
    """Drop rows without a next observation or ``place``, then threshold ``hotspots_next`` per biome.

    The threshold is the exact ``quantile`` (linear interpolation) of the remaining
    rows' next counts in the biome; ties with the threshold are high risk. Next counts
    are whole and repeat, and the aggregate keeps each distinct one with its number of
    rows, so no task holds the rows of a biome.
    """
    kept = df.where(F.col("hotspots_next").isNotNull() & F.col(place).isNotNull())
    thresholds = kept.groupBy("biome").agg(F.percentile("hotspots_next", F.lit(quantile)).alias("risk_threshold"))
    labelled = kept.join(thresholds, "biome")
    return labelled.withColumn("high_risk", (F.col("hotspots_next") >= F.col("risk_threshold")).cast("int"))


def next_day_risk_labels(clean: DataFrame, quantile: float = RISK_QUANTILE) -> DataFrame:
    labelled = label_next_day_risk(next_observation(clean), quantile)
    return labelled.select("region", "biome", "obs_date", "hotspots", "loaded_at", "hotspots_next", "risk_threshold", "high_risk")


def biome_risk_thresholds(labels: DataFrame) -> DataFrame:
    """Per biome: the risk threshold, the rows it was taken over and how many reach it."""
    return labels.groupBy("biome").agg(
        F.first("risk_threshold").alias("risk_threshold"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("high_risk") == 1).alias("high_risk_rows"),
    )


def approx_biome_thresholds(clean: DataFrame, quantile: float = RISK_QUANTILE, accuracy: int = 10_000) -> DataFrame:
    """Per biome, an approximate ``quantile`` of next-observation counts for very large panels.

    ``percentile_approx`` keeps a bounded sketch per biome instead of every value, so
    one huge biome needs no exact sort; the returned value is one of the observed next
    counts whose rank is within ``n / accuracy`` of ``quantile * n`` (1e-4 n by default).
    Row counts and the rows reaching the threshold are exact.
    """
    kept = next_observation(clean).where(F.col("hotspots_next").isNotNull() & F.col("region").isNotNull())
    thresholds = kept.groupBy("biome").agg(
        F.percentile_approx("hotspots_next", quantile, accuracy).cast("double").alias("risk_threshold"))
    return kept.join(thresholds, "biome").groupBy("biome").agg(
        F.first("risk_threshold").alias("risk_threshold"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("hotspots_next") >= F.col("risk_threshold")).alias("high_risk_rows"),
    )


def biome_high_risk_rate(labels: DataFrame) -> DataFrame:
    """Share of high-risk rows per biome, ranked highest first (ties by biome)."""
    rates = labels.groupBy("biome").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("high_risk") == 1).alias("high_risk_rows"),
    ).withColumn("high_risk_rate", F.col("high_risk_rows") / F.col("rows"))
    # One row per biome: a global ordering of a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.desc("high_risk_rate"), F.asc("biome")))
    return rates.withColumn("rank", rank.cast("int"))


def hotspot_input_from_counts(counts: DataFrame) -> DataFrame:
    """Daily detection counts shaped as cleaned hotspot rows (NULL load time, 'nan' for a missing biome)."""
    return counts.select(
        "obs_date",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        F.dayofyear("obs_date").alias("day_of_year"),
        "region",
        F.coalesce(F.col("biome"), F.lit(MISSING_BIOME)).alias("biome"),
        F.col("hotspots").cast("double").alias("hotspots"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def panel_features(clean: DataFrame, weather: DataFrame, scope: str = "biome") -> DataFrame:
    """Every cleaned hotspot row with its model inputs and next observation, NULL on a series' last row.

    Order of steps matters: imputation and the windows see every row, including each
    series' last row and NULL-region rows, which labelling drops.
    """
    imputed = impute_weather_gaps(join_weather_to_hotspots(clean, weather))
    if scope == "biome":
        w = numbered_window()
        with_weather = weather_history_features(dry_streaks(with_previous_series(imputed)))
        return next_observation(hotspot_history_features(with_weather, w), w).drop(*CARRIED)
    return next_observation(dry_streaks(weather_history_features(hotspot_history_features(imputed), "series"), "series"))


def panel_from_clean(clean: DataFrame, weather: DataFrame, scope: str = "biome", quantile: float = RISK_QUANTILE,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """The labelled panel from cleaned hotspot rows and a (date, biome) weather series.

    Rows without a next observation are dropped before the per-biome threshold is taken.
    """
    return label_next_day_risk(panel_features(clean, weather, scope), quantile).select(*PANEL_COLUMNS, *extra)


def build_risk_panel(hotspots_raw: DataFrame, payloads: DataFrame, sites: DataFrame, scope: str = "biome",
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw landed hotspot rows + weather payloads + sites -> the 28-column labelled panel, and ``extra`` columns such as loaded_at."""
    require_columns(sites, WEATHER_SITE_COLUMNS, "weather_sites")
    clean = clean_hotspot_rows(hotspots_raw)
    return panel_from_clean(clean, primary_weather(payloads, sites), scope, extra=extra)


def panel_from_csv(spark: SparkSession, hotspots: str, weather: str) -> DataFrame:
    """The labelled panel and loaded_at from a hotspot CSV and the CSV of one weather series per biome.

    Columns are found by their header; an empty field is NULL.
    """
    raw = require_columns(read_csv_text(spark, hotspots), HOTSPOT_REQUIRED, hotspots)
    if "loaded_at" in raw.columns:
        raw = raw.withColumn("loaded_at", F.col("loaded_at").try_cast("timestamp"))
    series = require_columns(read_csv_text(spark, weather), ["obs_date", "biome", *SITE_COLUMNS, *WEATHER_VALUES], weather)
    typed = series.withColumns({"obs_date": F.col("obs_date").try_cast("date"),
                                **{c: F.col(c).try_cast("double") for c in ("lat", "lon", *WEATHER_VALUES)}})
    return panel_from_clean(clean_hotspot_rows(raw), typed, extra=("loaded_at",))


def panel_sort_order() -> list[Column]:
    """The stored order of a panel with loaded_at: region (NULL last), biome, date, count, load time."""
    return [F.asc_nulls_last("region"), *map(F.asc, ("biome", "obs_date", "hotspots", "loaded_at"))]


# Reference SQL (DuckDB) for the panel steps, over views hotspot_daily,
# weather_payloads and weather_sites. Frames are written out in full.
def _panel_sql(scope: str, clean_sql: str, weather_sql: str) -> str:
    series = "PARTITION BY region, biome ORDER BY obs_date, hotspots, loaded_at"
    biome = "PARTITION BY biome ORDER BY region NULLS LAST, obs_date, hotspots, loaded_at"
    seq = biome if scope == "biome" else series
    vals = WEATHER_VALUES
    return f"""
WITH clean AS ({clean_sql}),
w AS ({weather_sql}),
j AS (
  SELECT c.*, w.site, w.lat, w.lon, {", ".join(f"w.{v}" for v in vals)}
  FROM clean c LEFT JOIN w ON c.obs_date = w.obs_date AND c.biome = w.biome
),
g AS (SELECT biome, count(*) AS _n, {", ".join(f"avg({v}) AS {v}" for v in vals)} FROM j GROUP BY biome),
o AS (SELECT {", ".join(f"sum({v} * _n) FILTER (WHERE {v} IS NOT NULL) / sum(_n) FILTER (WHERE {v} IS NOT NULL) AS {v}" for v in vals)} FROM g),
i AS (
  SELECT j.* REPLACE ({", ".join(f"coalesce(j.{v}, g.{v}, o.{v}) AS {v}" for v in vals)})
  FROM j JOIN g ON j.biome = g.biome CROSS JOIN o
),
n AS (SELECT *, row_number() OVER ({seq}) AS _rn FROM i),
f AS (
  SELECT *,
    coalesce(lag(hotspots) OVER ({series}), 0) AS hotspots_lag1,
    coalesce(sum(hotspots) OVER ({series} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS hotspots_sum7,
    coalesce(avg(hotspots) OVER ({series} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS hotspots_mean7,
    coalesce(avg(hotspots) OVER ({series} ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING), 0) AS hotspots_mean15,
    coalesce(sum(precip_mm) OVER ({seq} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS precip_sum7,
    coalesce(avg(humidity_pct) OVER ({seq} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), humidity_pct) AS humidity_mean7,
    coalesce(avg(temp_c) OVER ({seq} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), temp_c) AS temp_mean7,
    (_rn - coalesce(max(CASE WHEN coalesce(precip_mm, 0) >= 1.0 THEN _rn END)
        OVER ({seq} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0))::BIGINT AS dry_streak,
    lead(hotspots) OVER ({series}) AS hotspots_next
  FROM n
),
k AS (SELECT * FROM f WHERE hotspots_next IS NOT NULL AND region IS NOT NULL),
t AS (SELECT *, quantile_cont(hotspots_next, 0.75) OVER (PARTITION BY biome) AS risk_threshold FROM k)
SELECT obs_date, year::INTEGER AS year, month::INTEGER AS month, region, biome, hotspots, site, lat, lon,
       {", ".join(vals)}, hotspots_lag1, hotspots_sum7, hotspots_mean7, hotspots_mean15,
       precip_sum7, humidity_mean7, temp_mean7, dry_streak, hotspots_next, risk_threshold,
       (hotspots_next >= risk_threshold)::INTEGER AS high_risk, day_of_year::INTEGER AS day_of_year
FROM t
"""


def _reference_sql() -> dict[str, str]:
    from pyrorisk.operators.hotspots import CLEAN_HOTSPOT_ROWS_SQL
    from pyrorisk.operators.weather import PRIMARY_WEATHER_SQL

    return {
        "biome": _panel_sql("biome", CLEAN_HOTSPOT_ROWS_SQL, PRIMARY_WEATHER_SQL),
        "series": _panel_sql("series", CLEAN_HOTSPOT_ROWS_SQL, PRIMARY_WEATHER_SQL),
    }


BUILD_RISK_PANEL_SQL = _reference_sql()["biome"]
BUILD_RISK_PANEL_SERIES_SCOPE_SQL = _reference_sql()["series"]
