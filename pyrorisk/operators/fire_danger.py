"""The Monte Alegre fire danger index: dryness that builds up from day to day and that rain takes away."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame

#: Share of the index that a day's rain leaves, by the rain in mm that the day stays below.
KEPT_AFTER_RAIN = ((2.5, 1.0), (5.0, 0.7), (10.0, 0.4))
KEPT_AFTER_HEAVY_RAIN = 0.2
#: More rain than this clears the index.
CLEARING_RAIN_MM = 12.9
WIND_EFFECT = 0.04


def danger_indices(humidity: pd.Series, rain: pd.Series) -> list[float]:
    """The index after each of a site's days, given in order; missing or impossible readings count as no dryness and no rain."""
    found, index = [], 0.0
    for h, r in zip(humidity, rain):
        if r > CLEARING_RAIN_MM:
            index = 0.0
        else:
            # A missing reading is not a number, for which every comparison fails.
            kept = next((share for limit, share in KEPT_AFTER_RAIN if not r >= limit), KEPT_AFTER_HEAVY_RAIN)
            index = kept * index + (100.0 / h if h > 0 else 0.0)
        found.append(index)
    return found


def daily_fire_danger(weather: DataFrame) -> DataFrame:
    """The index of every site and day of the weather table, alone and with the day's wind.

    A site has one row a day, so its whole history fits a task. Missing days are skipped.
    """
    def of_site(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("obs_date")
        index = pd.Series(danger_indices(days["humidity_pct"], days["precip_mm"]), index=days.index)
        wind = days["wind_ms"].where(days["wind_ms"] >= 0)
        return days[["site_id", "obs_date", "biome"]].assign(danger_index=index, danger_index_wind=index * (WIND_EFFECT * wind).map(math.exp))

    readings = weather.select("site_id", "obs_date", "biome", *[weather[c].cast("double").alias(c) for c in ("humidity_pct", "precip_mm", "wind_ms")])
    return readings.groupBy("site_id").applyInPandas(
        of_site, "site_id bigint, obs_date date, biome string, danger_index double, danger_index_wind double")
