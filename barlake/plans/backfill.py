"""Idempotent backfill of corrected daily rows into the stored daily lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import audits, imports
from barlake.operators.dedup import last_per_key
from barlake.plans import lake

DAILY_SCHEMA = lake.schema_of(lake.DAILY_ARCHIVE_FIELDS, lake.MONTH_KEYS)


def is_fix_archive(path_col: str = "archive_path"):
    return F.col(path_col).contains("_fix")


def correction_rows(lines: DataFrame) -> DataFrame:
    """Rows of ``_fix`` archives, parsed and checked like an import, last per key."""
    rows = imports.accepted_daily_rows(lines.filter(is_fix_archive()))
    return last_per_key(rows, ["symbol", "time"], ["archive_path", "entry_name", "line_no"])


def apply_corrections(spark: SparkSession, updates: DataFrame, root: str,
                      ingested_at: str | None = None) -> DataFrame:
    """Merge corrected rows into the month partitions they touch.

    Updates replace the stored row of their (symbol, time) or add one; other
    rows and untouched partitions stay. The merged partitions are staged and
    swapped in (one writer per partition); each rewritten partition is
    appended to ``meta/ingestion_log``. Applying the same updates twice
    gives the same table.
    """
    path = lake.table_path(root, "daily_bars")
    merged = lake.merge_into_partitions(spark, updates.select(*[f.name for f in DAILY_SCHEMA.fields]), path,
                                        DAILY_SCHEMA, ["symbol", "time"], lake.MONTH_KEYS,
                                        staging=f"{root.rstrip('/')}/staging/backfill")
    stamp = ingested_at or dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(sep=" ")
    log = audits.ingestion_log_rows("daily_bars", "backfill", merged, lake.MONTH_KEYS, stamp)
    log.repartition(1).write.mode("append").parquet(f"{root.rstrip('/')}/meta/ingestion_log")
    return merged


def backfill_daily(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Store the non-correction import, apply the ``_fix`` corrections, return the table.

    ``from_update`` marks rows taken from the corrections.
    """
    path = lake.table_path(root, "daily_bars")
    stored = imports.merge_daily_archives(lines.filter(~is_fix_archive()))
    lake.write_partitioned(stored.select(*[f.name for f in DAILY_SCHEMA.fields]), path, lake.MONTH_KEYS,
                           mode="dynamic")
    updates = correction_rows(lines)
    apply_corrections(spark, updates, root)
    table = lake.read_partitioned(spark, path, DAILY_SCHEMA)
    keys = updates.select("symbol", "time", F.lit(True).alias("from_update"))
    out = table.join(keys, ["symbol", "time"], "left")
    return out.select(*imports.DAILY_COLUMNS, F.coalesce("from_update", F.lit(False)).alias("from_update"))
