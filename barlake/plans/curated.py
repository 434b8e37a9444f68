"""Partition values of bar tables, and the log of written partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators import audits


def append_ingestion_log(rows: DataFrame, root: str, table_name: str, source: str,
                         partition_cols: list[str], ingested_at: str, time_col: str = "time") -> None:
    """Append one audit row per written partition to ``meta/ingestion_log``; earlier entries stay."""
    log = audits.ingestion_log_rows(table_name, source, rows, partition_cols, ingested_at, time_col)
    log.repartition(1).write.mode("append").parquet(f"{root.rstrip('/')}/meta/ingestion_log")


def with_partition_keys(df: DataFrame, grain: str) -> DataFrame:
    """Partition values of a bar table: ``exchange/year/month`` for daily grains,
    ``trade_date/exchange`` for minutes; zero-padded strings cut from the time text."""
    if grain == "daily":
        return df.withColumn("year", F.substring("time", 1, 4)).withColumn("month", F.substring("time", 6, 2))
    if grain == "minute":
        return df.withColumn("trade_date", F.substring("time", 1, 10))
    raise ValueError(f"unknown grain {grain!r}")
