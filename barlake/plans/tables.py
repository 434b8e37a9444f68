"""Jobs that store their result in the lake and return the stored rows.

Each writes below a folder of its own run (see :func:`barlake.plans.jobs.lake_root`),
so the result holds the rows of the given tables and no others. The rows come
from :mod:`barlake.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import apibars, curate, planning
from barlake.operators.dedup import tasks_for
from barlake.plans import jobs, jsonlake, lake, raw, sync
from barlake.plans.imports import publish_checked_lines, record_archives, write_minute_parts
from barlake.session import path_exists
from barlake.sources.tables import read_table

DAY_KEYS = ["trade_date", "exchange"]


def store(spark: SparkSession, folder: str, table: str, rows: DataFrame, keys: list[str], **options) -> DataFrame:
    """Write ``rows`` as a partitioned lake table and read them back under the same schema."""
    path = lake.table_path(jobs.lake_root(spark, folder), table)
    lake.write_partitioned(rows, path, keys, **options)
    fields = [f for f in rows.schema if f.name not in keys] + [rows.schema[k] for k in keys]
    return lake.read_partitioned(spark, path, T.StructType(fields)).select(*rows.columns)


def append(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a state table below ``meta`` and read that table."""
    path = f"{jobs.lake_root(spark, folder)}/meta/{name}"
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ imports


def import_daily_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Daily archives as the lake's daily bars; the last delivery per symbol and day wins."""
    return store(spark, folder, "daily_bars", jobs.import_daily_archives(spark, folder), lake.MONTH_KEYS)


def import_daily_archives_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Daily archives as the lake's daily bars; the last archive that touches a month replaces it."""
    return store(spark, folder, "daily_bars", jobs.import_daily_archives_replace(spark, folder), lake.MONTH_KEYS)


def publish_checked_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily archives, of which only months with sound bars are published; returns the log of all months."""
    return publish_checked_lines(spark, read_table(spark, folder, "daily_zip_lines"), jobs.lake_root(spark, folder), jobs.INGESTED_AT)


def import_index_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Index files as the lake's index bars."""
    return store(spark, folder, "index_daily_bars", jobs.import_index_csv(spark, folder), lake.MONTH_KEYS)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the file imports reject, kept with the reason for correction."""
    return append(spark, folder, "rejected_lines", jobs.quarantine_rejected_rows(spark, folder))


def import_minute_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pending minute archives as part files of the minute table, then recorded in the manifest; returns the numbered rows."""
    root = jobs.lake_root(spark, folder)
    rows, pending = jobs.pending_minute_rows(spark, folder, root)
    write_minute_parts(rows, root, tasks=tasks_for(rows))
    counts = rows.groupBy("archive_path").agg(F.count("*").alias("written"))
    counts.write.mode("append").parquet(f"{root}/meta/minute_imports")
    record_archives(pending, root)
    return rows


# ----------------------------------------------------------- curated tables


def curate_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The typed daily table of both sources."""
    rows = curate.with_month_partition(jobs.curate_daily_bars(spark, folder))
    return store(spark, folder, "daily_bars", rows, lake.MONTH_KEYS).select(*curate.CURATED_DAILY_COLUMNS)


def curate_index_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The typed index table."""
    rows = jobs.curate_index_bars(spark, folder)
    return store(spark, folder, "index_daily_bars", curate.with_month_partition(rows), lake.MONTH_KEYS).select(*rows.columns)


def curate_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The typed one-minute table."""
    return store(spark, folder, "minute_bars_1m", jobs.curate_minute_bars(spark, folder), DAY_KEYS,
                 by_symbol=True)


def _resampled(spark: SparkSession, folder: str, minutes: int) -> DataFrame:
    bars = curate.resample_minutes(jobs.cross_source_minute_dedup(spark, folder), minutes)
    stored = store(spark, folder, f"minute_bars_{minutes}m", bars, DAY_KEYS, sort_cols=("symbol", "bucket_end"))
    return stored.drop(*DAY_KEYS)


def resample_minute_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute bars as a table of their own."""
    return _resampled(spark, folder, 5)


def resample_minute_15m(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen-minute bars as a table of their own."""
    return _resampled(spark, folder, 15)


# ------------------------------------------------------------ API responses


def land_raw_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor response as received, in the raw zone."""
    root = jobs.lake_root(spark, folder)
    raw.write_raw(jobs.land_raw_payloads(spark, folder), root)
    return raw.read_raw(spark, root)


def _stored_api_bars(spark: SparkSession, root: str) -> DataFrame:
    schema = lake.schema_of(lake.DAILY_API_FIELDS, lake.MONTH_KEYS)
    path = lake.table_path(root, "api_daily_bars")
    stored = lake.read_partitioned(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return stored.select(*lake.DAILY_API_FIELDS)


def sync_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars of the vendor's responses: landed, merged into the lake and reported under ``meta/sync_reports``."""
    root = jobs.lake_root(spark, folder)
    answers = read_table(spark, folder, "bar_payloads").where("period = '1d'")
    sync.sync_daily(spark, answers, root, vendor=jobs.VENDOR).write.mode("append").parquet(f"{root}/meta/sync_reports")
    return _stored_api_bars(spark, root)


def sync_daily_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars after the stored watermark, merged month by month; the watermark follows each month's data."""
    root = jobs.lake_root(spark, folder)
    span = jobs.resume_sync_range(spark, folder).where("dataset = 'daily_bars'").first()
    if span and not span.done:
        start, end = span.start.isoformat(), span.end.isoformat()
        answers = read_table(spark, folder, "bar_payloads").where(
            (F.col("period") == "1d") & (F.col("end_date") >= start.replace("-", "")))
        (sync.sync_daily(spark, answers, root, f"{root}/meta/sync_watermarks", jobs.VENDOR, start, end)
         .write.mode("append").parquet(f"{root}/meta/sync_reports"))
    return _stored_api_bars(spark, root)


def replay_raw_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of one year rebuilt from the raw zone and merged into the partitions that they touch."""
    root = jobs.lake_root(spark, folder)
    raw.write_raw(jobs.land_raw_payloads(spark, folder), root)
    return raw.replay_raw(spark, root, jobs.VENDOR, *jobs.REPLAY_DATES)


def _parsed_once(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Normalized API bars, staged so that several writers share one parse."""
    jobs.normalized_bars(spark, folder).write.parquet(f"{root}/staging/bars")
    return spark.read.parquet(f"{root}/staging/bars")


def write_daily_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Append daily API bars to the JSON lake; returns the lines' fields and folders."""
    root = jobs.lake_root(spark, folder)
    bars = _parsed_once(spark, folder, root)
    jsonlake.write_daily_jsonl(bars, f"{root}/json")
    return apibars.daily_jsonl_rows(bars)


def write_minute_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Append minute API bars to the JSON lake; returns the lines' fields and folders."""
    root = jobs.lake_root(spark, folder)
    bars = _parsed_once(spark, folder, root)
    jsonlake.write_minute_jsonl(bars, f"{root}/json")
    return apibars.minute_jsonl_rows(bars)


def route_normalized_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Append API bars of both periods to their JSON lakes; returns the lines' fields and folders."""
    root = jobs.lake_root(spark, folder)
    bars = _parsed_once(spark, folder, root)
    jsonlake.write_daily_jsonl(bars, f"{root}/json")
    jsonlake.write_minute_jsonl(bars, f"{root}/json")
    return jsonlake.routed_rows(bars)


# -------------------------------------------------------------------- state


def ingestion_log(spark: SparkSession, folder: str) -> DataFrame:
    """One log entry per partition that the imports write."""
    return append(spark, folder, "ingestion_log", jobs.ingestion_log(spark, folder))


def advance_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The watermarks that a resumed sync appends, one per finished month and one at the end."""
    due = jobs.resume_sync_range(spark, folder).where("dataset = 'daily_bars'")
    return append(spark, folder, "sync_watermarks", planning.watermark_appends(due))


def dataset_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """The latest bar time of each dataset."""
    return append(spark, folder, "watermark", jobs.dataset_watermarks(spark, folder))
