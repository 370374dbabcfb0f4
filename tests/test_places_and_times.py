"""Nearest sites, the municipal panel and counts as known at issue time, on small rows invented for the tests."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np

from pyrorisk.operators import known_inputs, municipal


def test_nearest_sites_match_brute_force(spark):
    rng = np.random.default_rng(3)
    # Towns far from any site, at the poles and at the date line; sites crowd in one place and repeat.
    sites = [(i, float(rng.normal(-10, 0.2)), float(rng.normal(-50, 0.2))) for i in range(80)]
    sites += [(100, -10.0, -50.0), (99, -10.0, -50.0), (101, 60.0, 179.9), (102, None, 1.0)]
    towns = [(i, float(rng.normal(-10, 0.3)), float(rng.normal(-50, 0.3))) for i in range(60)]
    towns += [(100, -10.0, -50.0), (101, 61.0, -179.9), (102, 90.0, 0.0), (103, -90.0, 0.0), (104, 10.0, 130.0), (105, None, None)]

    def far(a, b):
        (la, oa), (lb, ob) = ([math.radians(x) for x in p[1:]] for p in (a, b))
        return round(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2, 14)

    expected = {t[0]: min((far(t, s), s[0]) for s in sites if s[1] is not None)[1] for t in towns if t[1] is not None}
    found = municipal.nearest_sites(spark.createDataFrame(towns, "town int, lat double, lon double"),
                                    spark.createDataFrame(sites, "site_id int, lat double, lon double"), "town")
    assert {r.town: r.site_id for r in found.collect()} == expected


def test_municipal_panel_follows_each_municipality(spark):
    day = datetime(2025, 1, 1, 12)
    # One town seen on four days, a second only once; the site has weather for two of the days.
    seen = [(1, day, 1), (2, day, 1), (3, day + timedelta(1), 1), (4, day + timedelta(4), 1), (5, day + timedelta(5), 1), (6, day, 2)]
    rows = [(i, at, town, -10.0 - town, -50.0, " Pampa ") for i, at, town in seen]
    deduped = spark.createDataFrame(rows, "detection_id int, detected_at timestamp, municipality_id bigint, lat double, lon double, biome string")
    weather = [(7, date(2025, 1, 1), -11.0, -50.0, 3.0), (7, date(2025, 1, 2), -11.0, -50.0, 0.0), (8, date(2025, 1, 5), 40.0, 0.0, 9.0)]
    values = ["temp_c", "temp_max_c", "temp_min_c", "humidity_pct", "wind_ms", "wind_kmh"]
    table = spark.createDataFrame(weather, "site_id bigint, obs_date date, lat double, lon double, precip_mm double")
    panel = municipal.municipal_risk_panel(deduped, table.selectExpr("*", *[f"1.0D as {v}" for v in values])).orderBy("obs_date").collect()
    # The missing rain of 5 January is the biome's mean over the rows of both towns that have any: (3 + 0 + 3) / 3.
    assert [(r.municipality_id, r.biome, r.obs_date.day, r.hotspots, r.site_id, r.precip_mm, r.precip_sum7, r.dry_streak, r.hotspots_sum7,
             r.hotspots_next, r.risk_threshold, r.high_risk, r.day_of_year) for r in panel] == [
        (1, "Pampa", 1, 2.0, 7, 3.0, 0.0, 0, 0.0, 1.0, 1.0, 1, 1), (1, "Pampa", 2, 1.0, 7, 0.0, 3.0, 1, 2.0, 1.0, 1.0, 1, 2),
        (1, "Pampa", 5, 1.0, 7, 2.0, 3.0, 0, 3.0, 1.0, 1.0, 1, 5)]


def test_counts_as_known_at_issue_time(spark):
    issue = datetime(2025, 2, 10, 6)
    hour, week = timedelta(hours=1), timedelta(hours=168)
    # (seen, received): at the edges of the week and of the issue time, late, and received before seen.
    cases = [(issue, issue), (issue - week, issue), (issue - week + timedelta(microseconds=1), issue), (issue - hour, issue + hour),
             (issue - 2 * hour, issue), (issue + timedelta(microseconds=1), issue), (issue - hour, issue - 2 * hour), (issue - hour, issue + 2 * week)]
    rows = [(i, *case, "Norte\t", "Pampa") for i, case in enumerate(cases)] + [(90, issue, issue, None, "Pampa"), (91, issue, issue, "Sul", "pampa")]
    deduped = spark.createDataFrame(rows, "detection_id int, detected_at timestamp, received_at timestamp, region string, biome string")
    forecasts = [(1, issue, "Norte", "Pampa"), (2, issue, "Norte", "Pampa"), (3, issue, None, "Pampa"), (4, issue, "Sul", "Pampa"),
                 (5, issue + hour, "Norte", "Pampa"), (6, issue + week * 3, "Norte", "Pampa")]
    table = spark.createDataFrame(forecasts, "forecast_id int, issued_at timestamp, region string, biome string")
    found = known_inputs.forecast_inputs_as_known(table, deduped).orderBy("forecast_id").collect()
    expected = []
    for forecast_id, at, region, _ in forecasts:
        due = [c for c in cases if region == "Norte" and at - week < c[0] <= at]
        expected.append((forecast_id, sum(c[1] <= at for c in due), len(due)))
    assert [(r.forecast_id, r.hotspots_known, r.hotspots_final) for r in found] == expected
