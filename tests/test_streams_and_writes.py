"""Stream jobs on deliveries in awkward order, and the jobs that write tables."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from pyrorisk.operators import panel
from pyrorisk.plans import tables
from pyrorisk.sources.tables import MissingColumnsError
from tests.conftest import assert_equal_rows

DETECTION = "detection_id bigint, detected_at timestamp, received_at timestamp, region string, biome string"


def test_panel_from_csv_equals_the_panel(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    found = tables.panel_from_csv_files(spark, base, f"file://{tmp_path}/out")
    assert_equal_rows(found.collect(), tables.build_risk_panel(spark, base).collect())
    with pytest.raises(AnalysisException, match="no-such-file"):
        panel.panel_from_csv(spark, f"file://{tmp_path}/no-such-file", f"file://{tmp_path}/out")
    spark.createDataFrame([("x",)], "region string").write.option("header", True).csv(f"file://{tmp_path}/narrow")
    with pytest.raises(MissingColumnsError, match="obs_date, year, month, biome, hotspots"):
        panel.panel_from_csv(spark, f"file://{tmp_path}/narrow", f"file://{tmp_path}/narrow")
