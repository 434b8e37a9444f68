"""Per-file import summary, shared by the three file imports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.text import to_calendar_date
from barlake.operators import imports
from barlake.operators.lines import parse_daily_lines, parse_index_lines, parse_minute_lines


def file_counts(files: DataFrame, path_col: str, parsed: DataFrame, rejected: F.Column,
                written: DataFrame, partition_cols: list[str], dataset: str) -> DataFrame:
    """Per file: records parsed, rejected and written, and partitions touched."""
    p = parsed.groupBy(F.col(path_col).alias("path")).agg(
        F.count(F.lit(1)).alias("parsed"), F.count(F.when(rejected, 1)).alias("rejected"))
    w = written.groupBy(F.col(path_col).alias("path")).agg(
        F.count(F.lit(1)).alias("written"),
        F.count_distinct(F.concat_ws("\u0001", *[F.col(c) for c in partition_cols])).alias("partitions"))
    f = files.select(F.col(path_col).alias("path"), F.lit(False).alias("skipped")).distinct()
    out = f.join(p, "path", "left").join(w, "path", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(F.lit(dataset).alias("dataset"), "path", "skipped",
                      *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                        for c in ("parsed", "rejected", "written", "partitions")])


def ingest_summary(daily_lines: DataFrame, index_lines: DataFrame, minute_lines: DataFrame,
                   manifest_lines: DataFrame) -> DataFrame:
    """Per file of each import: records parsed, rejected and written, partitions touched."""
    dl = imports.daily_archive_lines(daily_lines)
    dparsed = parse_daily_lines(dl)
    daily = file_counts(dl, "archive_path", dparsed, imports.daily_reject_reason(dparsed).isNotNull(),
                    imports.merge_daily_archives(daily_lines), imports.MONTH_KEYS, "daily")

    il = imports.index_file_lines(index_lines)
    iparsed = parse_index_lines(il)
    index = file_counts(il, "file_path", iparsed, to_calendar_date("time").isNull(),
                    imports.merge_index_files(index_lines), imports.MONTH_KEYS, "index")

    archives = imports.minute_archives(minute_lines)
    pending = imports.pending_archives(minute_lines, manifest_lines).select(
        "archive_path", F.lit(True).alias("_pending"))
    files = archives.join(pending, "archive_path", "left")
    mparsed = parse_minute_lines(imports.pending_minute_lines(minute_lines, manifest_lines))
    minute = minute_counts(files, mparsed)
    return daily.unionByName(index).unionByName(minute)


def minute_counts(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Minute counts from one parse: deduplication is per (archive, symbol, time)
    and the rejection depends only on the key's time, so a key either writes
    one row or is rejected whole; two aggregations give every count."""
    bad = to_calendar_date("trade_date").isNull()
    keys = parsed.groupBy("archive_path", "symbol", "time").agg(
        F.count(F.lit(1)).alias("_parsed"), F.count(F.when(bad, 1)).alias("_rejected"),
        F.first(F.concat_ws("\u0001", "trade_date", "exchange")).alias("_part"))
    per_file = keys.groupBy(F.col("archive_path").alias("path")).agg(
        F.sum("_parsed").alias("parsed"), F.sum("_rejected").alias("rejected"),
        F.count(F.when(F.col("_rejected") == 0, 1)).alias("written"),
        F.count_distinct(F.when(F.col("_rejected") == 0, F.col("_part"))).alias("partitions"))
    f = files.select(F.col("archive_path").alias("path"), F.col("_pending").isNull().alias("skipped"))
    zero = F.lit(0).cast("bigint")
    return f.join(per_file, "path", "left").select(
        F.lit("minute").alias("dataset"), "path", "skipped",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("parsed", "rejected", "written", "partitions")])
