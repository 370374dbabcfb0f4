"""The labelled daily risk panel per municipality, with weather from the nearest site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrorisk.functions.parse import utc_date
from pyrorisk.functions.sphere import AXES, EARTH_RADIUS_KM, earth_point, grid_cubes, squared_distance
from pyrorisk.functions.text import OUTER_SPACE_PATTERN, strip_unicode_space
from pyrorisk.operators import panel as pn
from pyrorisk.operators.detections import DEDUPE_DETECTIONS_SQL
from pyrorisk.operators.hotspots import MISSING_BIOME
from pyrorisk.operators.weather import BUILD_WEATHER_TABLE_SQL

SERIES = ("municipality_id", "biome")
# Sides of the search grids in kilometres; neighbouring cubes of the first cover the whole Earth.
GRID_SIDES = [2.05 * EARTH_RADIUS_KM / 8**k for k in range(4)]
COLUMNS = ["municipality_id", "biome", "obs_date", "month", "day_of_year", "hotspots", "site_id", *pn.WEATHER_VALUES,
           "hotspots_lag1", "hotspots_sum7", "hotspots_mean7", "hotspots_mean15", "precip_sum7", "humidity_mean7", "temp_mean7",
           "dry_streak", "hotspots_next", "risk_threshold", "high_risk"]


def nearest_sites(places: DataFrame, sites: DataFrame, place: str) -> DataFrame:
    """``place`` and the site_id nearest to it on the globe, ties to the lowest site_id.

    Both tables have lat and lon; rows without them are left out. A place first finds the
    finest grid that has a site in or next to its cube. The nearest site then lies in or
    next to its cube of the next coarser grid, so only those sites are compared.
    """
    sides = F.array(*[F.lit(side) for side in GRID_SIDES])
    placed, sited = (t.filter("lat is not null and lon is not null").select(key, *[c.alias(a) for a, c in earth_point("lat", "lon").items()])
                     for t, key in ((places, place), (sites, "site_id")))
    in_grids = sited.select("*", F.posexplode(sides).alias("grid", "side")).select("*", F.explode(grid_cubes(F.col("side"), False)).alias("cube"))
    around = placed.select("*", F.posexplode(sides).alias("grid", "side")).select(
        "*", F.explode(grid_cubes(F.col("side"), True)).alias("cube"))
    finest = (around.join(in_grids.select("grid", "cube").distinct(), ["grid", "cube"])
              .groupBy(place).agg(F.greatest(F.max("grid") - 1, F.lit(0)).alias("grid")))
    candidates = around.join(finest, [place, "grid"]).select(place, "grid", "cube", *[F.col(a).alias(f"p{a}") for a in AXES])
    compared = candidates.join(in_grids.select("grid", "cube", "site_id", *[F.col(a).alias(f"s{a}") for a in AXES]), ["grid", "cube"])
    return compared.groupBy(place).agg(F.min(F.struct(squared_distance("p", "s").alias("d"), "site_id"))["site_id"].alias("site_id"))


def municipal_risk_panel(deduped: DataFrame, weather: DataFrame) -> DataFrame:
    """The panel from deduplicated detections and the weather table of all sites.

    A series is one municipality in one biome. A day without detections has no row, and
    each series' last day is dropped, as nothing follows it. Imputation means and risk
    thresholds are taken per biome, everything else per series.
    """
    biome = F.coalesce(strip_unicode_space("biome"), F.lit(MISSING_BIOME))
    counts = deduped.groupBy("municipality_id", biome.alias("biome"), utc_date("detected_at").alias("obs_date")).agg(
        F.count(F.lit(1)).cast("double").alias("hotspots"))
    with_place = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    places = deduped.filter(with_place).groupBy("municipality_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    nearest = nearest_sites(places, weather.select("site_id", "lat", "lon").distinct(), "municipality_id")
    daily = weather.select("site_id", "obs_date", *pn.WEATHER_VALUES)
    rows = pn.impute_weather_gaps(counts.join(nearest, "municipality_id", "left").join(daily, ["site_id", "obs_date"], "left"))
    series = Window.partitionBy(*SERIES).orderBy("obs_date")
    history = pn.weather_history_features(pn.hotspot_history_features(rows, series), "series", series)
    labelled = pn.label_next_day_risk(pn.next_observation(pn.dry_streaks(history, "series", w=series), series), place="municipality_id")
    return labelled.withColumns({"month": F.month("obs_date"), "day_of_year": F.dayofyear("obs_date")}).select(*COLUMNS)


_SERIES = "PARTITION BY municipality_id, biome ORDER BY obs_date"
_WEEK = f"({_SERIES} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
#: The same panel with every municipality compared with every site.
MUNICIPAL_RISK_PANEL_SQL = f"""
WITH d AS ({DEDUPE_DETECTIONS_SQL}), w AS ({BUILD_WEATHER_TABLE_SQL}),
c AS (SELECT municipality_id, coalesce(regexp_replace(biome, '{OUTER_SPACE_PATTERN}', '', 'g'), '{MISSING_BIOME}') AS biome,
             CAST(timezone('UTC', detected_at) AS DATE) AS obs_date, count(*)::DOUBLE AS hotspots FROM d GROUP BY ALL),
m AS (SELECT municipality_id, radians(avg(lat)) AS lat, radians(avg(lon)) AS lon FROM d WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1),
s AS (SELECT DISTINCT site_id, radians(lat) AS lat, radians(lon) AS lon FROM w),
n AS (SELECT municipality_id, arg_min(site_id, (round(pow(sin((m.lat - s.lat) / 2), 2)
                + cos(m.lat) * cos(s.lat) * pow(sin((m.lon - s.lon) / 2), 2), 15), site_id)) AS site_id FROM m CROSS JOIN s GROUP BY 1),
j AS (SELECT c.*, n.site_id, {", ".join(f"w.{v}" for v in pn.WEATHER_VALUES)} FROM c LEFT JOIN n USING (municipality_id)
      LEFT JOIN w ON w.site_id = n.site_id AND w.obs_date = c.obs_date),
g AS (SELECT biome, count(*) AS _n, {", ".join(f"avg({v}) AS {v}" for v in pn.WEATHER_VALUES)} FROM j GROUP BY biome),
o AS (SELECT {", ".join(f"sum({v} * _n) / sum(_n) FILTER (WHERE {v} IS NOT NULL) AS {v}" for v in pn.WEATHER_VALUES)} FROM g),
i AS (SELECT j.* REPLACE ({", ".join(f"coalesce(j.{v}, g.{v}, o.{v}) AS {v}" for v in pn.WEATHER_VALUES)}),
             row_number() OVER ({_SERIES}) AS _rn FROM j JOIN g USING (biome) CROSS JOIN o),
f AS (SELECT *, month(obs_date)::INTEGER AS month, dayofyear(obs_date)::INTEGER AS day_of_year,
        coalesce(lag(hotspots) OVER ({_SERIES}), 0) AS hotspots_lag1, coalesce(sum(hotspots) OVER {_WEEK}, 0) AS hotspots_sum7,
        coalesce(avg(hotspots) OVER {_WEEK}, 0) AS hotspots_mean7,
        coalesce(avg(hotspots) OVER ({_SERIES} ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING), 0) AS hotspots_mean15,
        coalesce(sum(precip_mm) OVER {_WEEK}, 0) AS precip_sum7, coalesce(avg(humidity_pct) OVER {_WEEK}, humidity_pct) AS humidity_mean7,
        coalesce(avg(temp_c) OVER {_WEEK}, temp_c) AS temp_mean7,
        (_rn - coalesce(max(CASE WHEN precip_mm >= 1 THEN _rn END) OVER ({_SERIES} ROWS UNBOUNDED PRECEDING), 0))::BIGINT AS dry_streak,
        lead(hotspots) OVER ({_SERIES}) AS hotspots_next FROM i),
t AS (SELECT *, quantile_cont(hotspots_next, 0.75) OVER (PARTITION BY biome) AS risk_threshold FROM f WHERE hotspots_next IS NOT NULL)
SELECT * REPLACE (high_risk::INTEGER AS high_risk) FROM (SELECT {", ".join(COLUMNS[:-1])}, hotspots_next >= risk_threshold AS high_risk FROM t)
"""
