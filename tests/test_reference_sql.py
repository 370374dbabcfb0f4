"""Every job with reference SQL returns the same rows as that SQL on the landed tables."""

from __future__ import annotations

import os

import pytest

from pyrorisk.plans import oracles, tables
from tests.conftest import assert_same_rows, duck

NAMES = sorted(oracles.reference_sql())


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    con = duck(base)
    assert_same_rows(getattr(tables, name)(spark, base), con, oracles.reference_sql()[name])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    con = duck(base)
    assert_same_rows(getattr(tables, name)(spark, base), con, oracles.reference_sql()[name])
