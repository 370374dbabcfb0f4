"""What a forecaster could know: detections by the time they were seen and the time they arrived.

Each detection enters the count of its series at one moment and leaves it a week later,
so the count at any moment is a running total of such changes. Totals per series and hour
are taken first; then only the hours in which a forecast was issued are run through
change by change. No forecast is paired with detections, and a series with a large share
of all rows is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrorisk.functions.text import OUTER_SPACE_PATTERN, strip_unicode_space
from pyrorisk.operators.detections import DEDUPE_DETECTIONS_SQL
from pyrorisk.operators.forecasts import MERGE_RISK_FORECASTS_SQL

HOUR_MICROS = 3_600_000_000
SERIES = ("region", "biome")
COUNTS = ("known", "final")


def forecast_inputs_as_known(forecasts: DataFrame, deduped: DataFrame, hours: int = 168) -> DataFrame:
    """Each forecast with its series' detections of the ``hours`` before it was issued.

    ``hotspots_final`` counts all that were ever delivered, ``hotspots_known`` those
    delivered by the time of issue. A NULL region or biome matches nothing.
    """
    seen, arrived, leaves = (F.col(c) for c in ("seen", "arrived", "leaves"))
    events = deduped.select(
        *[strip_unicode_space(c).alias(c) for c in SERIES], F.unix_micros("detected_at").alias("seen"),
        F.greatest(F.unix_micros("detected_at"), F.unix_micros("received_at")).alias("arrived"),
        (F.unix_micros("detected_at") + hours * HOUR_MICROS).alias("leaves")).dropna(subset=list(SERIES))
    counted = (arrived < leaves).cast("int")
    steps = F.array(*[F.struct(at.alias("at"), F.lit(known).alias("known"), F.lit(final).alias("final")) for at, known, final in (
        (seen, 0, 1), (arrived, counted, 0), (leaves, -counted, -1))])
    changes = events.select(*SERIES, F.explode(steps).alias("step")).select(*SERIES, "step.*")
    changes = changes.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    issued = forecasts.select(*SERIES, F.struct(*forecasts.columns).alias("forecast"), F.unix_micros("issued_at").alias("at"),
                              *[F.lit(0).alias(c) for c in COUNTS]).withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    asked = issued.select(*SERIES, "hour").distinct()
    hourly = changes.groupBy(*SERIES, "hour").agg(*[F.sum(c).alias(c) for c in COUNTS])
    earlier = Window.partitionBy(*SERIES).orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    before = (hourly.unionByName(asked.select("*", *[F.lit(0).cast("long").alias(c) for c in COUNTS]))
              .groupBy(*SERIES, "hour").agg(*[F.sum(c).alias(c) for c in COUNTS])
              .select(*SERIES, "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in COUNTS]))
    # The frame takes in all changes of the very moment of issue.
    until = Window.partitionBy(*SERIES, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = changes.join(asked, [*SERIES, "hour"], "left_semi").unionByName(issued, allowMissingColumns=True)
    totals = within.withColumns({f"{c}_within": F.sum(c).over(until) for c in COUNTS}).filter("forecast is not null")
    found = totals.join(before, [*SERIES, "hour"], "left")
    return found.select("forecast.*", *[(F.coalesce(F.col(f"{c}_before"), F.lit(0)) + F.col(f"{c}_within")).cast("long").alias(f"hotspots_{c}")
                                        for c in COUNTS])


_TRIMMED = {c: f"regexp_replace(d.{c}, '{OUTER_SPACE_PATTERN}', '', 'g')" for c in SERIES}
FORECAST_INPUTS_AS_KNOWN_SQL = f"""
WITH d AS ({DEDUPE_DETECTIONS_SQL}), f AS ({MERGE_RISK_FORECASTS_SQL})
SELECT f.forecast_id, f.model, f.issued_at, f.target_date, f.region, f.biome,
       count(d.detection_id) FILTER (WHERE d.received_at <= f.issued_at) AS hotspots_known, count(d.detection_id) AS hotspots_final
FROM f LEFT JOIN d ON {_TRIMMED["region"]} = f.region AND {_TRIMMED["biome"]} = f.biome
  AND d.detected_at > f.issued_at - INTERVAL 168 HOUR AND d.detected_at <= f.issued_at
GROUP BY ALL
"""
