"""File imports that write the lake: daily ZIPs, index CSVs, minute ZIPs.

Each import is one plan over all its input: parse, check, deduplicate, one
shuffle on the partition columns, write. Writes replace only the partitions
the input touches (dynamic overwrite), so reruns are safe; the minute import
records each archive's fingerprint in the manifest only after its data is
written, so a stopped run resumes by skipping recorded archives and
re-importing changed ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.text import to_calendar_date
from barlake.operators import audits, checks, imports
from barlake.operators.dedup import tasks_for
from barlake.operators.lines import parse_daily_lines, parse_index_lines, parse_minute_lines
from barlake.plans import lake
from barlake.plans.curated import append_ingestion_log
from barlake.plans.reports import file_counts, minute_counts
from barlake.session import path_exists
from barlake.sources.files import csv_lines, list_files, manifest_lines, zip_lines

DAILY_SCHEMA = lake.schema_of(lake.DAILY_ARCHIVE_FIELDS, lake.MONTH_KEYS)
INDEX_SCHEMA = lake.schema_of(lake.INDEX_FIELDS, lake.MONTH_KEYS)
MINUTE_SCHEMA = lake.schema_of(lake.MINUTE_FIELDS, lake.MINUTE_KEYS)
# A month with more contradictory bars than this is not published.
MAX_BAD_PERCENT = 1


def _now() -> str:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")


def _parse_once(spark: SparkSession, parsed: DataFrame, rejected: F.Column, root: str, table: str) -> tuple[DataFrame, str]:
    """Parsed records with the flag ``rejected``, written once for all later steps, and the folder of this run."""
    run = lake.run_folder(f"{root.rstrip('/')}/staging/{table}")
    parsed.withColumn("rejected", rejected).write.parquet(f"{run}/parsed")
    return spark.read.parquet(f"{run}/parsed"), run


def import_daily_lines(spark: SparkSession, lines: DataFrame, root: str, mode: str = "merge",
                       archives: DataFrame | None = None) -> DataFrame:
    """Import daily archive lines into ``curated/daily_bars``; returns the per-file summary.

    ``merge`` (default): all archives merged, the last delivered row per
    (symbol, time) wins, and stored rows of touched partitions rank before
    new rows. ``replace``: each touched month is replaced by the rows of the
    last archive touching it, as delivered. ``archives`` lists the input files
    (archive_path), so that the summary has those without any line and ``lines`` are read only once.
    """
    if mode not in ("merge", "replace"):
        raise ValueError(f"unknown mode {mode!r}")
    path = lake.table_path(root, "daily_bars")
    cols = [f.name for f in DAILY_SCHEMA.fields]
    parsed = parse_daily_lines(imports.daily_archive_lines(lines))
    parsed, run = _parse_once(spark, parsed, imports.daily_reject_reason(parsed).isNotNull(), root, "daily_bars")
    accepted = parsed.where("not rejected").drop("rejected")
    if mode == "merge":
        new = imports.last_daily_rows(accepted)
        written = lake.merge_into_partitions(spark, new.select(*cols), path, DAILY_SCHEMA, ["symbol", "time"],
                                             lake.MONTH_KEYS, staging=run)
    else:
        new = imports.rows_of_last_archives(accepted)
        written = new.select(*cols)
        lake.write_partitioned(written, path, lake.MONTH_KEYS, mode="dynamic")
    append_ingestion_log(written, root, "daily_bars", "zip", lake.MONTH_KEYS, _now())
    files = imports.daily_archive_lines(lines if archives is None else archives)
    return file_counts(files, "archive_path", parsed, F.col("rejected"), new, lake.MONTH_KEYS, "daily")


def publish_checked_lines(spark: SparkSession, lines: DataFrame, root: str, ingested_at: str,
                          max_bad_percent: float = MAX_BAD_PERCENT) -> DataFrame:
    """Import daily archive lines, but publish only the month partitions whose bars pass their checks.

    The new rows are staged where no reader sees them and checked there. A
    partition with more than ``max_bad_percent`` percent of contradictory bars fails: it stays
    as the lake holds it, and the others are published. Every partition gets a
    row in ``meta/ingestion_log``, failed ones with the reason. Returns these rows.
    """
    root = root.rstrip("/")
    run = lake.run_folder(f"{root}/staging/checked")
    imports.merge_daily_archives(lines).select(*DAILY_SCHEMA.names).write.parquet(f"{run}/rows")
    rows = spark.read.schema(DAILY_SCHEMA).parquet(f"{run}/rows")
    audits.checked_partition_rows("daily_bars", "zip", rows, checks.daily_bar_problems(rows), lake.MONTH_KEYS, ingested_at,
                                  max_bad_percent).write.parquet(f"{run}/log")
    log = spark.read.parquet(f"{run}/log")
    passed = rows.join(log.where("status = 'ok'").select(*lake.MONTH_KEYS), lake.MONTH_KEYS, "left_semi").select(*DAILY_SCHEMA.names)
    lake.merge_into_partitions(spark, passed, lake.table_path(root, "daily_bars"), DAILY_SCHEMA, ["symbol", "time"],
                               lake.MONTH_KEYS, staging=f"{run}/merge")
    log = log.drop(*lake.MONTH_KEYS)
    log.drop("bars", "bad_bars").coalesce(1).write.mode("append").parquet(f"{root}/meta/ingestion_log")
    return log


def import_index_lines(spark: SparkSession, lines: DataFrame, root: str, files: DataFrame | None = None) -> DataFrame:
    """Import index CSV lines into ``curated/index_daily_bars``; returns the summary.

    ``files`` lists the input files (file_path), as ``archives`` does for :func:`import_daily_lines`.
    """
    path = lake.table_path(root, "index_daily_bars")
    parsed, run = _parse_once(spark, parse_index_lines(imports.index_file_lines(lines)), to_calendar_date("time").isNull(),
                              root, "index_daily_bars")
    new = imports.last_index_rows(parsed.where("not rejected").drop("rejected"))
    written = lake.merge_into_partitions(spark, new.select(*INDEX_SCHEMA.names), path, INDEX_SCHEMA, ["symbol", "time"],
                                         lake.MONTH_KEYS, staging=run)
    append_ingestion_log(written, root, "index_daily_bars", "csv", lake.MONTH_KEYS, _now())
    return file_counts(imports.index_file_lines(lines if files is None else files), "file_path", parsed, F.col("rejected"),
                       new, lake.MONTH_KEYS, "index")


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/meta/zip_manifest"


SOURCES_SCHEMA = "archive_path string, source string"


def assigned_sources(spark: SparkSession, root: str) -> DataFrame:
    """The lineage id of every minute archive imported so far."""
    path = f"{root.rstrip('/')}/meta/minute_sources"
    return spark.read.schema(SOURCES_SCHEMA).parquet(path) if path_exists(spark, path) \
        else spark.createDataFrame([], SOURCES_SCHEMA)


def stage_minute_rows(parsed: DataFrame, run: str, tasks: int, part_rows: int = imports.MINUTE_PART_ROWS) -> DataFrame:
    """Parsed minute rows, deduplicated within each archive and numbered by part.

    The rows are stored below ``run`` once, and so are the few symbols that lie
    in later parts; reading the result numbers the stored rows without another shuffle.
    """
    spark = parsed.sparkSession
    imports.ranked_minute_rows(parsed, tasks).write.parquet(f"{run}/rows")
    ranked = spark.read.parquet(f"{run}/rows")
    imports.slices_past_part(ranked, part_rows).write.parquet(f"{run}/later_parts")
    return imports.number_minute_parts(ranked, spark.read.parquet(f"{run}/later_parts"), part_rows)


def write_minute_parts(rows: DataFrame, root: str, part_rows: int = imports.MINUTE_PART_ROWS, *, tasks: int) -> str:
    """Write numbered minute rows as part files of the minute table; returns the table's path.

    Every (partition, part) goes to one of ``tasks`` tasks: a hot partition, such as a
    whole-market backfill archive, is written by many of them, each file with at most ``part_rows`` rows.
    """
    path = lake.table_path(root, "minute_bars_1m")
    data = rows.repartition(tasks, *lake.MINUTE_KEYS, "part").select(*[f.name for f in MINUTE_SCHEMA.fields])
    lake.write_partitioned(data, path, lake.MINUTE_KEYS, mode="dynamic", max_records=part_rows, cluster_cols=[])
    return path


def record_archives(archives: DataFrame, root: str) -> None:
    """Append the fingerprints of archives to the manifest, after their data is written."""
    archives.select(F.col("fingerprint").alias("value")).coalesce(1).write.mode("append").text(manifest_path(root))


def import_minute_lines(spark: SparkSession, lines: DataFrame, root: str, part_rows: int = imports.MINUTE_PART_ROWS,
                        archives: DataFrame | None = None) -> DataFrame:
    """Import pending minute archives into ``curated/minute_bars_1m``.

    Partitions are ``trade_date/exchange/source``; each holds part files of
    at most ``part_rows`` rows sorted by (symbol, time). Rewriting a
    partition removes its stale parts. After the data is written, the
    fingerprints of all imported archives (even those without rows) are
    appended to the manifest. An archive keeps the lineage id of its first
    import, and no other archive ever gets it. ``archives`` lists the input
    files (archive_path, archive_bytes, modified_at), so that those without any
    line are recorded too. Returns the summary of all archives, recorded ones marked as skipped.
    """
    root = root.rstrip("/")
    manifest = manifest_lines(spark, manifest_path(root))
    archives = imports.minute_archives(lines if archives is None else archives)
    # Pin the pending set as a written table before the data write: once the
    # manifest is appended, re-evaluating it would differ.
    run = lake.run_folder(f"{root}/staging/minute_import")
    staged_pending = f"{run}/archives"
    recorded = imports.manifest_entries(manifest).select("fingerprint", F.lit(True).alias("skipped"))
    archives.join(recorded, "fingerprint", "left").write.parquet(staged_pending)
    archives = spark.read.parquet(staged_pending)
    pending = archives.where("skipped is null")
    imports.assign_sources(pending.select("archive_path"), assigned_sources(spark, root)).write.parquet(f"{run}/sources")
    spark.read.parquet(f"{run}/sources").coalesce(1).write.mode("append").parquet(f"{root}/meta/minute_sources")
    sources = assigned_sources(spark, root)
    todo = pending.select("archive_path").join(sources, "archive_path")
    parse_minute_lines(imports.lines_of(lines, todo), carry=["source"]).write.parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    tasks = tasks_for(parsed)
    rows = stage_minute_rows(parsed, run, tasks, part_rows)
    path = write_minute_parts(rows, root, part_rows, tasks=tasks)
    # Log the partitions this run wrote: the sources of the imported archives,
    # read back from the lake (one pruned read instead of recomputing the import).
    if path_exists(spark, path):
        imported = sources.join(pending.select("archive_path"), "archive_path", "left_semi").select("source")
        written = lake.read_partitioned(spark, path, MINUTE_SCHEMA).join(imported, "source", "left_semi")
        append_ingestion_log(written, root, "minute_bars_1m", "zip", ["trade_date", "exchange"], _now())
    record_archives(pending, root)
    return minute_counts(archives.withColumn("_pending", F.when(F.col("skipped").isNull(), True)), parsed)


def import_daily_folder(spark: SparkSession, input_dir: str, root: str, mode: str = "merge") -> DataFrame:
    """Daily ZIP archives directly in ``input_dir`` (subfolders are not read)."""
    files = list_files(spark, input_dir, "zip")
    return import_daily_lines(spark, zip_lines(spark, files), root, mode, files.select(F.col("rel_path").alias("archive_path")))


def import_index_folder(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    """Index CSV files directly in ``input_dir``."""
    files = list_files(spark, input_dir, "csv")
    return import_index_lines(spark, csv_lines(spark, files), root, files.select(F.col("rel_path").alias("file_path")))


def import_minute_folder(spark: SparkSession, input_dir: str, root: str,
                         part_rows: int = imports.MINUTE_PART_ROWS) -> DataFrame:
    """Minute ZIP archives at any depth under ``input_dir``; recorded archives are never read."""
    files = list_files(spark, input_dir, "zip", recursive=True)
    meta = files.select("path", F.col("rel_path").alias("archive_path"), F.col("size").alias("archive_bytes"),
                        "modified_at")
    manifest = manifest_lines(spark, manifest_path(root))
    todo = meta.join(imports.pending_archives(meta, manifest).select("archive_path"), "archive_path", "left_semi")
    listing = todo.select("path", F.col("archive_path").alias("rel_path"), F.col("archive_bytes").alias("size"),
                          "modified_at")
    return import_minute_lines(spark, zip_lines(spark, listing), root, part_rows, archives=meta)
