"""Raw input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``raw_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
