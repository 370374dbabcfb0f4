"""Scans of the landed Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

HOTSPOT_REQUIRED = ("obs_date", "year", "month", "region", "biome", "hotspots")


class MissingColumnsError(ValueError):
    """Raised when an input table lacks columns a job needs; names every missing one."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail before any job starts when ``df`` lacks any of ``columns``; extra columns are fine."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    return df


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))
