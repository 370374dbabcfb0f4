"""Weather history that runs on from series to series of a biome, against plain lists."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np

from pyrorisk.operators import panel

COLUMNS = ("region string, biome string, obs_date date, hotspots double, loaded_at timestamp, "
           "precip_mm double, humidity_pct double, temp_c double")


def rounded(rows) -> list[str]:
    """Rows with their last three values rounded, as sums differ in the last bit."""
    return sorted(repr((*r[:4], *(None if v is None else round(float(v), 9) + 0.0 for v in r[4:]))) for r in rows)


def test_history_runs_on_over_short_and_dry_series(spark):
    rng, rows = np.random.default_rng(6), []
    for biome in ("Cerrado", "Pampa"):
        # Series of one row, of a few, and long ones; whole series stay dry; one has no region.
        for k, size in enumerate([1, 1, 3, 20, 2, 1, 1, 9, 12, 1, 8]):
            region = None if k == 10 else f"r{k:02}"
            for day in range(size):
                rain = 0.0 if k in (4, 5, 6, 7) else float(rng.choice([0.0, 0.5, 4.0], p=[0.6, 0.2, 0.2]))
                rows.append((region, biome, date(2025, 1, 1) + timedelta(day), float(day % 3), datetime(2025, 1, 1),
                             None if rng.random() < 0.1 else rain, None if rng.random() < 0.3 else float(rng.normal()), float(rng.normal())))
    # Repeated rows have equal keys, and still follow one another.
    rows += [row for row in rows if row[0] in ("r03", "r08")]
    expected = []
    for biome in ("Cerrado", "Pampa"):
        of_biome = sorted((r for r in rows if r[1] == biome), key=lambda r: (r[0] is None, r[0] or "", r[2]))
        dry = 0
        for i, row in enumerate(of_biome):
            dry = 0 if (row[5] or 0) >= 1 else dry + 1
            rain, humid, warm = ([r[c] for r in of_biome[max(0, i - 7):i] if r[c] is not None] for c in (5, 6, 7))
            expected.append((row[0], biome, row[2], dry, sum(rain), sum(humid) / len(humid) if humid else row[6],
                             sum(warm) / len(warm) if warm else row[7]))
    table = spark.createDataFrame(rows, COLUMNS)
    together = panel.weather_history_features(panel.dry_streaks(panel.with_previous_series(table))).drop(*panel.CARRIED)
    apart = panel.dry_streaks(panel.weather_history_features(table))
    for found in (together, apart):
        assert set(found.columns) == {*table.columns, "dry_streak", "precip_sum7", "humidity_mean7", "temp_mean7"}
        got = found.select("region", "biome", "obs_date", "dry_streak", "precip_sum7", "humidity_mean7", "temp_mean7").collect()
        assert rounded(got) == rounded(expected)
