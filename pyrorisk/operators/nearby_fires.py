"""The past week's fire detections inside each municipality and around it, as fires spread across borders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrorisk.functions.parse import utc_date
from pyrorisk.functions.sphere import AXES, earth_point, grid_cubes, squared_distance, straight_km
from pyrorisk.operators.detections import DEDUPE_DETECTIONS_SQL

NEARBY_KM = 50.0
DAYS = 7
#: Parts into which the detections of each grid cube are split, so that one crowded place isn't one task.
PARTS = 16


def nearby_fire_history(deduped: DataFrame, km: float = NEARBY_KM, days: int = DAYS) -> DataFrame:
    """Per municipality and day, the detections of the ``days`` days before: its own, and those of others within ``km``.

    Distances run from the mean place of a municipality's detections to each detection.
    Detections without a place count only inside. Days on which both numbers are 0 have
    no row. Each detection meets only the municipalities in and next to its grid cube, and
    counts are summed per day before they are spread over the following days.
    """
    seen = deduped.select("detection_id", "municipality_id", "lat", "lon", utc_date("detected_at").alias("day"))
    placed = seen.filter("lat is not null and lon is not null")
    side = F.lit(straight_km(km))
    towns = (placed.groupBy("municipality_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
             .select("municipality_id", *[c.alias(a) for a, c in earth_point("lat", "lon").items()]))
    around = towns.select("municipality_id", *[F.col(a).alias(f"t{a}") for a in AXES], F.explode(grid_cubes(side, True)).alias("cube")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    fires = (placed.select("municipality_id", "day", F.pmod(F.hash("detection_id"), F.lit(PARTS)).alias("part"),
                           *[c.alias(a) for a, c in earth_point("lat", "lon").items()])
             .select(F.col("municipality_id").alias("of"), "day", "part", *[F.col(a).alias(f"f{a}") for a in AXES],
                     grid_cubes(side, False)[0].alias("cube")))
    near = fires.join(around, ["cube", "part"]).filter((F.col("of") != F.col("municipality_id")) & (squared_distance("f", "t") <= side * side))

    def daily(found: DataFrame, name: str) -> DataFrame:
        counts = found.groupBy("municipality_id", "day").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("municipality_id", "day", *[(F.col("n") if c == name else F.lit(0).cast("long")).alias(c) for c in ("inside", "nearby")])

    per_day = daily(seen, "inside").unionByName(daily(near, "nearby"))
    following = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("obs_date")
    return per_day.select("municipality_id", following, "inside", "nearby").groupBy("municipality_id", "obs_date").agg(
        F.sum("inside").alias("inside_sum7"), F.sum("nearby").alias("nearby_sum7"))


#: Every detection compared with every municipality.
NEARBY_FIRE_HISTORY_SQL = f"""
WITH d AS (SELECT detection_id, municipality_id, lat, lon, CAST(timezone('UTC', detected_at) AS DATE) AS day FROM ({DEDUPE_DETECTIONS_SQL})),
m AS (SELECT municipality_id, avg(lat) AS lat, avg(lon) AS lon FROM d WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL),
c AS (SELECT municipality_id, day, 1 AS inside, 0 AS nearby FROM d
      UNION ALL SELECT m.municipality_id, d.day, 0, 1 FROM m JOIN d ON m.municipality_id <> d.municipality_id
      WHERE 2 * 6371 * asin(sqrt(pow(sin(radians(m.lat - d.lat) / 2), 2)
            + cos(radians(m.lat)) * cos(radians(d.lat)) * pow(sin(radians(m.lon - d.lon) / 2), 2))) <= 50)
SELECT municipality_id, (day + k::INTEGER)::DATE AS obs_date, sum(inside)::BIGINT AS inside_sum7, sum(nearby)::BIGINT AS nearby_sum7
FROM c CROSS JOIN range(1, 8) r(k) GROUP BY ALL
"""
