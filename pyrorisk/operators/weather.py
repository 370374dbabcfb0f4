"""Weather ingest: request table, payload validation, flattening and the daily weather table.

A landed payload is the raw text of one daily-point weather API response:
``{"properties": {"parameter": {CODE: {YYYYMMDD: value, ...}, ...}}}``. Every step
here is a narrow, per-payload transformation except choosing each site's latest
valid fetch, which shuffles only the payload keys, never the bodies' readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyrorisk.functions.parse import NUMBER_PATTERN, compact_date_or_null
from pyrorisk.sources.tables import require_columns

# Weather parameter codes requested for every site, in request order, with the
# panel column each one becomes.
PARAMETER_COLUMNS = [
    ("T2M", "temp_c"),
    ("T2M_MAX", "temp_max_c"),
    ("T2M_MIN", "temp_min_c"),
    ("RH2M", "humidity_pct"),
    ("PRECTOTCORR", "precip_mm"),
    ("WS10M", "wind_ms"),
]
PARAMETERS = [code for code, _ in PARAMETER_COLUMNS]

# Request settings of the daily-point API: period, community, format and time standard.
REQUEST_START = "20250101"
REQUEST_END = "20250630"
REQUEST_COMMUNITY = "AG"
REQUEST_FORMAT = "JSON"
REQUEST_TIME_STANDARD = "UTC"

# The API's fill value for a missing reading; it is kept as a reading, as landed.
FILL_VALUE = -999.0
KMH_PER_MS = 3.6

WEATHER_COLUMNS = [
    "site_id", "obs_date", "biome", "site", "lat", "lon",
    "temp_c", "temp_max_c", "temp_min_c", "humidity_pct", "precip_mm", "wind_ms", "wind_kmh",
]

# Each level is read as text first, so that one odd code or value cannot void the whole payload.
TEXT_MAP = "map<string,string>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def weather_requests(sites: DataFrame) -> DataFrame:
    """One daily-point request per site: coordinates, fixed period, parameter list and options."""
    require_columns(sites, ["site_id", "lat", "lon"], "weather_sites")
    return sites.select(
        F.col("site_id").cast("bigint").alias("site_id"),
        F.col("lat").cast("double").alias("latitude"),
        F.col("lon").cast("double").alias("longitude"),
        F.lit(REQUEST_START).alias("start_date"),
        F.lit(REQUEST_END).alias("end_date"),
        F.lit(",".join(PARAMETERS)).alias("parameters"),
        F.lit(REQUEST_COMMUNITY).alias("community"),
        F.lit(REQUEST_FORMAT).alias("response_format"),
        F.lit(REQUEST_TIME_STANDARD).alias("time_standard"),
    )


PAYLOAD_COLUMNS = ["payload_id", "site_id", "fetched_at", "http_status", "body"]
SITE_COLUMNS = ["site_id", "biome", "site", "lat", "lon", "is_primary"]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``params`` (code -> date key -> leaf text) and ``status`` / ``missing`` to each payload row."""
    require_columns(payloads, PAYLOAD_COLUMNS, "weather_payloads")
    body = F.col("body")
    # The body must be one whole JSON value: the only element of an array, and followed by the next key of an object.
    elements = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _STRICT_JSON)
    next_key = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"next":1}')), "next int", _STRICT_JSON)["next"]
    is_object = F.coalesce((F.size(elements) == 1) & (next_key == 1) & body.rlike(r"^\s*\{"), F.lit(False))
    parameters = F.from_json(F.from_json(body, TEXT_MAP)["properties"], TEXT_MAP)["parameter"]
    params = F.when(is_object, F.transform_values(F.from_json(parameters, TEXT_MAP), lambda _, series: F.from_json(series, TEXT_MAP)))
    expected = F.array(*[F.lit(p) for p in PARAMETERS])
    with_params = payloads.select(
        F.col("payload_id").cast("bigint").alias("payload_id"),
        F.col("site_id").cast("bigint").alias("site_id"),
        F.col("fetched_at"),
        F.col("http_status").cast("int").alias("http_status"),
        is_object.alias("_is_object"),
        params.alias("params"),
    )
    keys = F.map_keys("params")
    absent = F.filter(expected, lambda p: ~F.array_contains(keys, p))
    all_dates = F.flatten(F.transform(F.map_values("params"), lambda m: F.coalesce(F.map_keys(m), F.array().cast("array<string>"))))
    bad_date = F.exists(all_dates, lambda d: ~F.coalesce(
        d.rlike(r"^[0-9]{8}$") & F.try_to_date(d, "yyyyMMdd").isNotNull(), F.lit(False)))
    status = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(~F.col("_is_object"), "not_json")
        .when(F.col("params").isNull() | (F.size("params") == 0), "no_parameters")
        .when(F.size(absent) > 0, "missing_parameter")
        .when(bad_date, "bad_date")
        .otherwise("valid")
    )
    return with_params.select(
        "payload_id", "site_id", "fetched_at", "http_status", "params",
        status.alias("status"),
    ).withColumn(
        "missing",
        F.when(F.col("status") == "missing_parameter", absent).otherwise(F.array().cast("array<string>")),
    )


def _latest_valid_flag(parsed: DataFrame) -> DataFrame:
    """Mark the latest valid payload of each site (ties: highest payload_id).

    Shuffles only (site_id, fetched_at, payload_id) of the valid rows; the chosen
    keys are joined back, so the bodies never go through a window sort.
    """
    valid = parsed.where(F.col("status") == "valid")
    latest = valid.groupBy("site_id").agg(
        F.max(F.struct("fetched_at", "payload_id"))["payload_id"].alias("latest_payload_id"))
    return latest


def validate_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Status of every payload, missing codes, and whether a later valid fetch of its site supersedes it."""
    parsed = parse_payloads(payloads)
    latest = _latest_valid_flag(parsed)
    joined = parsed.join(latest, "site_id", "left")
    return joined.select(
        "payload_id",
        "site_id",
        "status",
        "missing",
        ((F.col("status") == "valid") & (F.col("payload_id") != F.col("latest_payload_id"))).alias("superseded"),
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Raw rows of the payloads that fail validation, with their status, for a quarantine table."""
    status = validate_weather_payloads(payloads).where(F.col("status") != "valid").select("payload_id", "status", "missing")
    return payloads.join(status, "payload_id")


def _leaf_value(leaf: F.Column) -> F.Column:
    """A leaf's text as a number: JSON numbers and decimal text parse; 'n/a', null and other text are NULL."""
    return F.when(leaf.rlike(NUMBER_PATTERN), leaf.try_cast("double"))


def weather_long_readings(payloads: DataFrame) -> DataFrame:
    """One row per (payload, parameter, date key) of every valid payload, superseded or not."""
    valid = parse_payloads(payloads).where(F.col("status") == "valid")
    per_param = valid.select("payload_id", "site_id", F.explode("params").alias("parameter", "series"))
    readings = per_param.select(
        "payload_id", "site_id", "parameter", F.explode("series").alias("date_key", "leaf"))
    return readings.select(
        "payload_id",
        "site_id",
        "parameter",
        compact_date_or_null("date_key").alias("obs_date"),
        _leaf_value(F.col("leaf")).alias("value"),
    )


def used_payloads(payloads: DataFrame) -> DataFrame:
    """Each site's latest valid payload with its parsed parameter map."""
    parsed = parse_payloads(payloads)
    latest = _latest_valid_flag(parsed)
    return parsed.join(latest, (parsed["site_id"] == latest["site_id"]) & (parsed["payload_id"] == latest["latest_payload_id"]), "left_semi")


def wide_readings(used: DataFrame) -> DataFrame:
    """One row per (site, date key) of a payload with the six parameters side by side.

    The date set is the union of the date keys of the six parameters, so a date in
    any series survives (a full outer alignment). Done per payload row, so there is
    no shuffle: each payload expands within its own task.
    """
    params = F.col("params")
    dates = F.array_distinct(F.flatten(F.array(*[
        F.coalesce(F.map_keys(params[p]), F.array().cast("array<string>")) for p in PARAMETERS])))
    exploded = used.select("site_id", "payload_id", "params", F.explode(dates).alias("date_key"))
    return exploded.select(
        "site_id",
        "payload_id",
        compact_date_or_null("date_key").alias("obs_date"),
        *[_leaf_value(params[code][F.col("date_key")]).alias(name) for code, name in PARAMETER_COLUMNS],
    )


def build_weather_table(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Typed daily weather per (site_id, obs_date) from each site's latest valid fetch.

    The site dimension is joined by key; Spark broadcasts it when its measured size
    is small and falls back to a shuffle join otherwise.
    """
    require_columns(sites, ["site_id", "biome", "site", "lat", "lon"], "weather_sites")
    wide = wide_readings(used_payloads(payloads))
    site_cols = sites.select(
        F.col("site_id").cast("bigint").alias("site_id"), "biome", "site",
        F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    joined = wide.join(site_cols, "site_id")
    return joined.select(
        "site_id", "obs_date", "biome", "site", "lat", "lon",
        "temp_c", "temp_max_c", "temp_min_c", "humidity_pct", "precip_mm", "wind_ms",
        (F.col("wind_ms") * F.lit(KMH_PER_MS)).alias("wind_kmh"),
    )


def primary_weather(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Weather rows of the one primary reference site per biome, the panel's weather input."""
    primary = sites.where(F.col("is_primary"))
    return build_weather_table(payloads, primary)


def weather_coverage(payloads: DataFrame, period_start: str = "2025-01-01", period_end: str = "2025-06-30") -> DataFrame:
    """Per (site, parameter) of each used fetch: present, numeric, fill-value, null and absent days."""
    used = used_payloads(payloads)
    per_param = used.select(
        "site_id", F.explode(F.array(*[F.lit(p) for p in PARAMETERS])).alias("parameter"), "params")
    series = per_param.select(
        "site_id", "parameter",
        F.coalesce(F.col("params")[F.col("parameter")], F.create_map().cast("map<string,string>")).alias("series"))
    start = F.to_date(F.lit(period_start))
    end = F.to_date(F.lit(period_end))
    period_days = F.date_diff(end, start) + 1
    values = F.map_values("series")
    dates = F.transform(F.map_keys("series"), lambda k: compact_date_or_null(k))
    numbers = F.transform(values, lambda v: _leaf_value(v))
    in_period = F.array_distinct(F.filter(dates, lambda d: d.isNotNull() & (d >= start) & (d <= end)))
    return series.select(
        "site_id",
        "parameter",
        F.size("series").cast("bigint").alias("present_days"),
        F.size(F.filter(numbers, lambda v: v.isNotNull() & (v != F.lit(FILL_VALUE)))).cast("bigint").alias("numeric_days"),
        F.size(F.filter(numbers, lambda v: v == F.lit(FILL_VALUE))).cast("bigint").alias("fill_days"),
        F.size(F.filter(numbers, lambda v: v.isNull())).cast("bigint").alias("null_days"),
        (period_days - F.size(in_period)).cast("bigint").alias("absent_days"),
    )


# Reference SQL (DuckDB) over views weather_payloads and weather_sites, stating the
# same rules with DuckDB's JSON functions.
_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CODES = "['T2M', 'T2M_MAX', 'T2M_MIN', 'RH2M', 'PRECTOTCORR', 'WS10M']"

PAYLOAD_STATUS_SQL = f"""
WITH p AS (
  SELECT payload_id, site_id, fetched_at, http_status, TRY_CAST(body AS JSON) AS doc,
         coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS is_obj
  FROM weather_payloads
), q AS (
  SELECT *, CASE WHEN is_obj THEN json_extract(doc, '$.properties.parameter') END AS params FROM p
), r AS (
  SELECT *, CASE WHEN params IS NOT NULL AND json_type(params) = 'OBJECT' THEN json_keys(params) END AS codes FROM q
), s AS (
  SELECT *,
    list_filter({_CODES}, lambda x: NOT list_contains(coalesce(codes, []), x)) AS absent,
    flatten(list_transform(coalesce(codes, []),
        lambda c: coalesce(json_keys(json_extract(params, '$."' || c || '"')), []))) AS date_keys
  FROM r
)
SELECT payload_id, site_id, fetched_at, params,
  CASE WHEN http_status <> 200 THEN 'http_error'
       WHEN NOT is_obj THEN 'not_json'
       WHEN codes IS NULL OR len(codes) = 0 THEN 'no_parameters'
       WHEN len(absent) > 0 THEN 'missing_parameter'
       WHEN list_bool_or(list_transform(date_keys,
            lambda k: NOT (regexp_full_match(k, '[0-9]{{8}}') AND try_strptime(k, '%Y%m%d') IS NOT NULL))) THEN 'bad_date'
       ELSE 'valid' END AS status,
  absent
FROM s
"""

VALIDATE_WEATHER_PAYLOADS_SQL = f"""
WITH s AS ({PAYLOAD_STATUS_SQL}),
l AS (SELECT site_id, arg_max(payload_id, (fetched_at, payload_id)) AS latest FROM s WHERE status = 'valid' GROUP BY site_id)
SELECT payload_id, s.site_id, status,
       CASE WHEN status = 'missing_parameter' THEN absent ELSE []::VARCHAR[] END AS missing,
       (status = 'valid' AND payload_id <> l.latest) AS superseded
FROM s LEFT JOIN l ON s.site_id = l.site_id
"""

USED_PAYLOADS_SQL = f"""
SELECT * FROM ({PAYLOAD_STATUS_SQL}) WHERE status = 'valid'
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, payload_id DESC) = 1
"""


def _leaf_sql(code: str) -> str:
    v = f"""json_extract_string(params, '$."{code}"."' || date_key || '"')"""
    return f"CASE WHEN regexp_full_match({v}, '{_NUMBER_RE}') THEN TRY_CAST({v} AS DOUBLE) END"


BUILD_WEATHER_TABLE_SQL = f"""
WITH u AS ({USED_PAYLOADS_SQL}),
d AS (
  SELECT site_id, params, unnest(list_distinct(flatten([
    {", ".join(f"coalesce(json_keys(params, '$.\"{c}\"'), [])" for c in PARAMETERS)}
  ]))) AS date_key
  FROM u
), v AS (
  SELECT site_id, CASE WHEN regexp_full_match(date_key, '[0-9]{{8}}') THEN try_strptime(date_key, '%Y%m%d')::DATE END AS obs_date,
    {", ".join(f"{_leaf_sql(code)} AS {name}" for code, name in PARAMETER_COLUMNS)}
  FROM d
)
SELECT v.site_id, obs_date, s.biome, s.site, s.lat, s.lon,
       temp_c, temp_max_c, temp_min_c, humidity_pct, precip_mm, wind_ms, wind_ms * 3.6 AS wind_kmh
FROM v JOIN weather_sites s ON v.site_id = s.site_id
"""

PRIMARY_WEATHER_SQL = f"""
SELECT w.* FROM ({BUILD_WEATHER_TABLE_SQL}) w
WHERE w.site_id IN (SELECT site_id FROM weather_sites WHERE is_primary)
"""

WEATHER_LONG_READINGS_SQL = f"""
WITH v AS (SELECT * FROM ({PAYLOAD_STATUS_SQL}) WHERE status = 'valid'),
c AS (SELECT payload_id, site_id, params, unnest(json_keys(params)) AS parameter FROM v),
k AS (SELECT payload_id, site_id, params, parameter,
             unnest(json_keys(json_extract(params, '$."' || parameter || '"'))) AS date_key FROM c),
t AS (SELECT *, json_extract_string(params, '$."' || parameter || '"."' || date_key || '"') AS leaf FROM k)
SELECT payload_id, site_id, parameter,
       CASE WHEN regexp_full_match(date_key, '[0-9]{{8}}') THEN try_strptime(date_key, '%Y%m%d')::DATE END AS obs_date,
       CASE WHEN regexp_full_match(leaf, '{_NUMBER_RE}') THEN TRY_CAST(leaf AS DOUBLE) END AS value
FROM t
"""

WEATHER_REQUESTS_SQL = """
SELECT site_id, lat AS latitude, lon AS longitude, '20250101' AS start_date, '20250630' AS end_date,
       'T2M,T2M_MAX,T2M_MIN,RH2M,PRECTOTCORR,WS10M' AS parameters, 'AG' AS community,
       'JSON' AS response_format, 'UTC' AS time_standard
FROM weather_sites
"""
