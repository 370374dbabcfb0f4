"""Cases that the landed tables do not hold, each with its expected rows written out."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyrorisk.functions.parse import decimal_or_null, iso_date_prefix
from pyrorisk.operators import detections, features, profile, weather


def test_only_a_time_of_day_may_follow_a_date(spark):
    texts = ["2025-01-01", "2025-01-01 06:30:00", "2025-01-01 foo", "2025-02-30", "2025-01-01 24:00", "2025-01-01 9:60", "2025-01-01\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_date_prefix("t")).collect()
    assert [r[0] for r in found] == [date(2025, 1, 1), date(2025, 1, 1), *[None] * 5]


def test_a_line_break_ends_no_number(spark):
    found = spark.createDataFrame([("5",), ("5\n",), ("5 ",), (".5",)], "t string").select(decimal_or_null("t")).collect()
    assert [r[0] for r in found] == [5.0, None, None, 0.5]


def test_correlation_is_null_without_variation(spark):
    panel = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "a double, b double")
    found = {(r.x, r.y): r.r for r in profile.correlation_matrix(panel, ["a", "b"]).collect()}
    assert found == {("a", "a"): 1.0, ("a", "b"): None, ("b", "a"): None, ("b", "b"): None}


def test_equal_remainders_go_to_the_lower_label():
    assert features.class_quotas({0: 7, 1: 12}, 0.2) == {0: 2, 1: 2}


def test_split_ignores_partitioning_and_last_bits(spark):
    rows = [(f"r{i}", "b", i % 2, 0.1 + 0.2 if i % 3 else 0.3) for i in range(200)]
    other = [(r, b, y, 0.3 if v != 0.3 else 0.1 + 0.2) for r, b, y, v in rows]
    splits = [features.stratified_split(spark.createDataFrame(table, "region string, biome string, y int, v double").repartition(n),
                                        label="y", keys=["region", "biome"]).select("region", "split").collect()
              for table, n in ((rows, 1), (other, 7))]
    assert sorted(splits[0]) == sorted(splits[1])


def test_payload_validation_is_strict_about_json_only(spark):
    series = {code: {"20250101": 1.5} for code in weather.PARAMETERS}
    good = json.dumps({"properties": {"parameter": series}})
    # Bodies altered for the test.
    bodies = [good, json.dumps({"properties": {"parameter": series | {"X": 5}}}), good + " trailing", good.replace('"', "'"),
              good.replace("1.5", "NaN"), "{}", None, good[:40], good + "],[1", good + ',"more":1', good + "}", f" {good}\n"]
    rows = [(i, 1, datetime(2025, 1, 1), 200, body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "payload_id bigint, site_id bigint, fetched_at timestamp, http_status int, body string")
    found = weather.validate_weather_payloads(table).orderBy("payload_id").collect()
    assert [r.status for r in found] == ["valid", "valid", "not_json", "not_json", "not_json", "no_parameters", "not_json", "not_json",
                                          "not_json", "not_json", "not_json", "valid"]


def test_active_municipalities_come_with_exact_counts(spark):
    rows = [(datetime(2025, 1, 1, 3), " Pampa ", m) for m in (1, 1, 2)]
    table = spark.createDataFrame(rows, "detected_at timestamp, biome string, municipality_id bigint")
    assert [tuple(r) for r in detections.approx_daily_active_municipalities(table).collect()] == [(date(2025, 1, 1), "Pampa", 2.0, 3)]
