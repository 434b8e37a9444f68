"""Landed tables: raw lines, payloads and reference data stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("instruments", "symbol_file_lines", "sector_payloads", "sync_watermarks",
                 "bar_payloads", "tick_payloads", "daily_zip_lines", "index_csv_lines",
                 "minute_zip_lines", "zip_manifest_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
