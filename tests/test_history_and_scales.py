"""Exact ranks, drift of inputs, recalibrated forecasts, fire danger and fires nearby, on small rows invented for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from pyrorisk.operators import fire_danger, input_drift, nearby_fires, recalibration


def test_drift_matches_distribution_functions(spark, monkeypatch):
    monkeypatch.setattr(input_drift, "VALUES_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    # Months with ties, a month without values, and one whose values lie above all earlier ones.
    months = {1: rng.integers(0, 9, 80), 2: rng.integers(3, 12, 60), 4: rng.normal(5, 2, 50).round(2), 5: [], 6: [99, 98]}
    rows = [(date(2025, m, 1 + i % 28), float(v), 1.0) for m, values in months.items() for i, v in enumerate(values)] + [(date(2025, 5, 3), None, 1.0)]
    panel = spark.createDataFrame(rows, "obs_date date, rain double, fixed double")
    found = {(r.feature, r.month.month): r for r in input_drift.monthly_input_drift(panel, ["rain", "fixed"]).collect()}
    assert set(found) == {("rain", 2), ("rain", 4), ("rain", 6)} | {("fixed", m) for m in (2, 4, 5, 6)}
    for month in (2, 4, 6):
        now, earlier = np.array(months[month], float), np.concatenate([months[m] for m in months if m < month])
        gap = max(abs((now <= x).mean() - (earlier <= x).mean()) for x in np.append(now, earlier))
        r = found["rain", month]
        assert (r.rows, r.earlier_rows) == (len(now), len(earlier))
        assert (r.mean, r.earlier_mean, r.distance) == pytest.approx((now.mean(), earlier.mean(), gap))
    assert found["rain", 6].distance == 1 and found["fixed", 5].distance == 0


def rising_fit(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rising fit by its definition: the largest, over starts, of the smallest mean up to an end."""
    values = np.unique(scores)
    fit = [max(min(labels[(scores >= a) & (scores <= b)].mean() for b in values[values >= v]) for a in values[values <= v]) for v in values]
    return values, np.array(fit)


def test_recalibrated_scores_match_the_best_rising_fit(spark, monkeypatch):
    monkeypatch.setattr(recalibration, "FORECASTS_PER_TASK", 9)
    rng = np.random.default_rng(3)
    outcomes = [("a", date(2025, m, int(rng.integers(1, 28))), float(s), int(rng.random() < s)) for m in (1, 2, 3) for s in rng.random(40).round(2)]
    outcomes += [("b", date(2025, 3, 1), s, y) for s, y in ((0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1))] + [("b", date(2025, 3, 1), None, 1)]
    issued = [("a", date(2025, m, 5), float(s)) for m in (1, 2, 4) for s in rng.random(30)]
    issued += [("a", date(2025, 3, 31), None), ("b", date(2025, 4, 1), 0.4), ("b", date(2025, 4, 1), 0.6), ("b", date(2025, 4, 1), 1.5), ("c", date(2025, 4, 1), 0.5)]
    current = spark.createDataFrame([(i, m, d, None, "Pampa", s) for i, (m, d, s) in enumerate(issued)],
                                    "forecast_id bigint, model string, target_date date, region string, biome string, score double")
    known = spark.createDataFrame(outcomes, "model string, target_date date, score double, label int")
    found = {r.forecast_id: r for r in recalibration.recalibrate_forecasts(current, known).collect()}
    assert len(found) == len(issued)
    for i, (model, day, score) in enumerate(issued):
        before = [(s, y) for m, d, s, y in outcomes if m == model and s is not None and d < day.replace(day=1)]
        assert found[i].calibration_rows == len(before) and found[i].score == score
        if before and score is not None:
            assert found[i].calibrated_score == pytest.approx(np.interp(score, *rising_fit(*map(np.array, zip(*before)))))
        else:
            assert found[i].calibrated_score is None


def test_fire_danger_builds_up_and_is_washed_out(spark):
    # (humidity, rain, wind, expected index); 5 January is missing.
    days = {1: (50.0, 0.0, 0.0, 2.0), 2: (25.0, 2.5, 5.0, 5.4), 3: (None, 5.0, None, 2.16), 4: (-999.0, 12.9, -1.0, 0.432), 6: (20.0, None, 1.0, 5.432),
            7: (10.0, 13.0, 1.0, 0.0), 8: (100.0, -999.0, 1.0, 1.0)}
    rows = [(site, date(2025, 1, d), "Pampa", *v[:3]) for site in (1, 2) for d, v in reversed(days.items())]
    weather = spark.createDataFrame(rows, "site_id bigint, obs_date date, biome string, humidity_pct double, precip_mm double, wind_ms double")
    found = fire_danger.daily_fire_danger(weather).filter("site_id = 2").orderBy("obs_date").collect()
    assert [r.danger_index for r in found] == pytest.approx([v[3] for v in days.values()])
    winds = [None if v[2] is None or v[2] < 0 else v[3] * np.exp(0.04 * v[2]) for v in days.values()]
    assert [r.danger_index_wind for r in found] == [w if w is None else pytest.approx(w) for w in winds]


def test_fires_nearby_cross_borders(spark):
    day = datetime(2025, 1, 1, 12)
    # Towns 1 and 2 lie about 33 km apart across the date line, town 3 far away, town 4 has no place.
    rows = [(1, day, 1, 0.0, 179.9), (2, day, 1, None, 179.9), (3, day + timedelta(2), 2, 0.0, -179.8), (4, day, 3, 50.0, 0.0), (5, day, 4, None, None)]
    deduped = spark.createDataFrame(rows, "detection_id bigint, detected_at timestamp, municipality_id bigint, lat double, lon double")
    found = {(r.municipality_id, r.obs_date.day): (r.inside_sum7, r.nearby_sum7) for r in nearby_fires.nearby_fire_history(deduped).collect()}
    expected = {(town, d): (0, 0) for town in (1, 2, 3, 4) for d in range(2, 11)}
    for (town, d) in expected:
        first, third = 2 <= d <= 8, 4 <= d <= 10
        expected[town, d] = {1: (2 * first, 1 * third), 2: (1 * third, 1 * first), 3: (1 * first, 0), 4: (1 * first, 0)}[town]
    assert found == {k: v for k, v in expected.items() if v != (0, 0)}
