"""The file imports as DataFrame plans: which rows each import accepts,
rejects and keeps.

These functions are pure (no writes). :mod:`barlake.plans.imports` runs them
and writes the lake; the audits (summary, quarantine, ingestion log) reuse
them so every report agrees with what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.text import file_fingerprint, source_id, to_calendar_date, utrim
from barlake.operators.dedup import last_in_slices, last_per_key, number_in_blocks, slices_past_block
from barlake.operators.lines import (DAILY_MEASURES, INDEX_MEASURES, MINUTE_MEASURES,
                                     parse_daily_lines, parse_index_lines, parse_minute_lines)

MINUTE_PART_ROWS = 200_000
MONTH_KEYS = ["exchange", "year", "month"]

DAILY_COLUMNS = ["exchange", "year", "month", "symbol", "time"] + DAILY_MEASURES
INDEX_COLUMNS = ["symbol", "exchange", "time"] + INDEX_MEASURES + ["year", "month"]
MINUTE_COLUMNS = ["archive_path", "source", "symbol", "exchange", "time", "trade_date"] + MINUTE_MEASURES


def _is_zip(c: str):
    return F.lower(F.col(c)).endswith(".zip")


def _top_level(c: str):
    return ~F.col(c).contains("/")


# ------------------------------------------------------------------ daily ZIPs


def daily_archive_lines(lines: DataFrame) -> DataFrame:
    """Lines of daily archives directly in the input folder (subfolders ignored)."""
    return lines.filter(_top_level("archive_path") & _is_zip("archive_path"))


def daily_reject_reason(parsed: DataFrame):
    return (F.when(to_calendar_date("time").isNull(), F.lit("bad_date"))
            .when(F.col("exchange") == "", F.lit("empty_exchange")))


def accepted_daily_rows(lines: DataFrame) -> DataFrame:
    """Parsed daily rows with a real date and a non-empty exchange."""
    parsed = parse_daily_lines(daily_archive_lines(lines))
    return parsed.filter(daily_reject_reason(parsed).isNull())


def merge_daily_archives(lines: DataFrame) -> DataFrame:
    """All daily archives merged: last row per (symbol, time) in delivery order.

    Delivery order is archive path, entry name and line number, bytewise, so
    later archives (such as ``_fix`` corrections) win. Keeps ``archive_path``
    as lineage.
    """
    return last_daily_rows(accepted_daily_rows(lines))


def last_daily_rows(rows: DataFrame) -> DataFrame:
    """The last delivered of the accepted rows of every symbol and time."""
    return last_per_key(rows, ["symbol", "time"], ["archive_path", "entry_name", "line_no"])


def replace_daily_archives(lines: DataFrame) -> DataFrame:
    """Whole-partition replacement: per month partition, the last archive wins.

    Only rows of the last archive (bytewise path order) touching a partition
    survive there, duplicates included; earlier archives' rows are dropped.
    """
    return rows_of_last_archives(accepted_daily_rows(lines))


def rows_of_last_archives(rows: DataFrame) -> DataFrame:
    """The accepted rows that the last archive of every month partition delivered."""
    keys = ["exchange", "year", "month"]
    winners = rows.groupBy(*keys).agg(F.max("archive_path").alias("archive_path"))
    return rows.join(winners, on=keys + ["archive_path"], how="left_semi")


# --------------------------------------------------------------- index CSVs


def index_file_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(_top_level("file_path") & F.lower("file_path").endswith(".csv"))


def accepted_index_rows(lines: DataFrame) -> DataFrame:
    parsed = parse_index_lines(index_file_lines(lines))
    return parsed.filter(to_calendar_date("time").isNotNull())


def merge_index_files(lines: DataFrame) -> DataFrame:
    """Index rows, last per (symbol, time) in file path then line order."""
    return last_index_rows(accepted_index_rows(lines))


def last_index_rows(rows: DataFrame) -> DataFrame:
    """The last delivered of the accepted rows of every index and time, with their month."""
    last = last_per_key(rows, ["symbol", "time"], ["file_path", "line_no"])
    return last.withColumn("year", F.substring("time", 1, 4)).withColumn("month", F.substring("time", 6, 2))


# -------------------------------------------------------------- minute ZIPs


def minute_archives(lines: DataFrame) -> DataFrame:
    """One row per minute archive (any folder depth) with its fingerprint."""
    arch = (lines.filter(_is_zip("archive_path"))
            .select("archive_path", "archive_bytes", "modified_at").distinct())
    fp = file_fingerprint("archive_path", "archive_bytes", "modified_at")
    return arch.select("archive_path", "archive_bytes",
                       F.split(fp, "\t").getItem(2).cast("bigint").alias("mtime_secs"),
                       fp.alias("fingerprint"))


def manifest_entries(manifest_lines: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank manifest lines with their recorded path."""
    line = utrim("line")
    m = manifest_lines.select(line.alias("fingerprint")).filter(F.col("fingerprint") != "").distinct()
    return m.withColumn("recorded_path", F.substring_index("fingerprint", "\t", 1))


def pending_archives(lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Archives whose exact fingerprint the manifest lacks (never content-read)."""
    return unrecorded(minute_archives(lines), manifest_lines).select("archive_path", "archive_bytes", "mtime_secs", "fingerprint")


def unrecorded(archives: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """The listed archives without those that the manifest records.

    An outer join compares one fingerprint per archive; Spark would move an
    anti join in front of the listing and compute the fingerprint of every line.
    """
    recorded = manifest_entries(manifest_lines).select("fingerprint", F.lit(True).alias("_recorded"))
    return archives.join(recorded, "fingerprint", "left").where("_recorded is null").drop("_recorded")


def changed_archives(lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Pending archives the manifest already records under an older fingerprint."""
    recorded = (manifest_entries(manifest_lines).groupBy("recorded_path")
                .agg(F.count(F.lit(1)).alias("recorded_lines")))
    pend = pending_archives(lines, manifest_lines)
    return pend.join(recorded, pend.archive_path == recorded.recorded_path, "inner") \
        .select("archive_path", "fingerprint", "recorded_lines")


def archive_source_ids(lines: DataFrame) -> DataFrame:
    """Lineage id per archive path, flagging ids shared by several archives.

    The ids are counted over a window: a join on them would make Spark derive the id of every line.
    """
    paths = lines.select("archive_path").where("archive_path is not null").distinct()
    same_id = F.count(F.lit(1)).over(Window.partitionBy("source_id"))
    return paths.withColumn("source_id", source_id("archive_path")).select("archive_path", "source_id", (same_id > 1).alias("collides"))


def unique_sources(archive_paths: DataFrame) -> DataFrame:
    """``archive_path -> source``; colliding ids get a path-hash suffix."""
    ids = archive_source_ids(archive_paths)
    suffix = F.substring(F.sha2(F.col("archive_path"), 256), 1, 10)
    return ids.select("archive_path", F.when(F.col("collides"), F.concat_ws("-", "source_id", suffix))
                      .otherwise(F.col("source_id")).alias("source"))


def assign_sources(archive_paths: DataFrame, assigned: DataFrame) -> DataFrame:
    """``archive_path -> source`` for archives that have none yet.

    ``assigned`` holds the ids given before. An id that another archive has,
    now or before, gets a path-hash suffix.
    """
    new = archive_paths.distinct().join(assigned, "archive_path", "left_anti").withColumn("source", source_id("archive_path"))
    taken = (new.groupBy("source").count().where("count > 1").select("source")
             .union(assigned.select(source_id("archive_path").alias("source"))).distinct().withColumn("_taken", F.lit(True)))
    suffixed = F.concat_ws("-", "source", F.substring(F.sha2("archive_path", 256), 1, 10))
    return new.join(taken, "source", "left").select(
        "archive_path", F.when(F.col("_taken"), suffixed).otherwise(F.col("source")).alias("source"))


def pending_minute_lines(lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    pend = pending_archives(lines, manifest_lines).select("archive_path")
    return lines.join(F.broadcast(pend), "archive_path", "left_semi")


def accepted_minute_rows(lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    parsed = parse_minute_lines(pending_minute_lines(lines, manifest_lines))
    return parsed.filter(to_calendar_date("trade_date").isNotNull())


def import_minute_rows(lines: DataFrame, manifest_lines: DataFrame, part_rows: int = MINUTE_PART_ROWS,
                       with_parts: bool = True, sources: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Minute rows of pending archives, deduplicated within each archive.

    Per (archive, symbol, time) the last row in entry then line order wins;
    duplicates across archives stay. ``part`` numbers blocks of
    ``part_rows`` rows within each (trade_date, exchange, source) in
    (symbol, time) order; readers that do not need it pass
    ``with_parts=False`` and skip the ranking.

    The archive table (one row per archive: fingerprint, pending or not,
    lineage id) is built once and joined to the lines once, so the line
    table is read a single time for the content. Source ids are made unique
    over all listed archives; ``sources`` (archive_path, source) gives them
    where earlier imports have to be respected as well. ``tasks`` is the number
    of tasks that deduplicate (see :func:`barlake.operators.dedup.last_per_key`).
    """
    archives = minute_archives(lines)
    pending = unrecorded(archives, manifest_lines)
    if sources is None:
        sources = unique_sources(archives.select("archive_path"))
    todo = pending.select("archive_path").join(sources, "archive_path")
    parsed = parse_minute_lines(lines_of(lines, todo), carry=["source"])
    if not with_parts:
        return last_minute_rows(parsed, tasks)
    ranked = ranked_minute_rows(parsed, tasks)
    return number_minute_parts(ranked, slices_past_part(ranked, part_rows), part_rows)


def lines_of(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """Lines of the listed ``archives`` with the list's columns.

    The list has one row per file and goes to the lines. Dealing the lines by
    archive instead would leave a whole-market archive to one task.
    """
    return lines.join(F.broadcast(archives), "archive_path")


def last_minute_rows(parsed: DataFrame, tasks: int | None = None) -> DataFrame:
    """The last of the parsed rows of every archive, symbol and time, without those of impossible dates."""
    parsed = parsed.filter(to_calendar_date("trade_date").isNotNull())
    return last_per_key(parsed, ["archive_path", "symbol", "time"], ["entry_name", "line_no"], tasks).select(*MINUTE_COLUMNS)


def ranked_minute_rows(parsed: DataFrame, tasks: int | None = None) -> DataFrame:
    """The rows of :func:`last_minute_rows` with their ``rank`` among the minutes of their archive, symbol and day."""
    parsed = parsed.filter(to_calendar_date("trade_date").isNotNull())
    last = last_in_slices(parsed, ["archive_path", "trade_date", "symbol"], "time", ["entry_name", "line_no"], tasks)
    return last.select(*MINUTE_COLUMNS, "rank")


def slices_past_part(ranked: DataFrame, part_rows: int = MINUTE_PART_ROWS) -> DataFrame:
    """Symbols that reach beyond the first part of their (trade_date, exchange, source)."""
    return slices_past_block(ranked, ["trade_date", "exchange", "source"], "symbol", part_rows)


def number_minute_parts(ranked: DataFrame, past: DataFrame, part_rows: int = MINUTE_PART_ROWS) -> DataFrame:
    """Replace ``rank`` by ``part``: blocks of ``part_rows`` rows per (trade_date, exchange, source).

    ``past`` comes from :func:`slices_past_part`. Both read ``ranked``; pass a
    stored table so that the import is not computed twice.
    """
    return number_in_blocks(ranked, past, part_rows)


# Reference SQL (DuckDB, tables registered as views under their names) used to
# test the archive bookkeeping above on whole tables.
MINUTE_ARCHIVE_FINGERPRINTS_SQL = """
WITH a AS (SELECT DISTINCT archive_path, archive_bytes, modified_at FROM minute_zip_lines
           WHERE lower(archive_path) LIKE '%.zip'),
f AS (SELECT archive_path, archive_bytes, floor(epoch(modified_at))::BIGINT AS mtime_secs FROM a)
SELECT *, archive_path || chr(9) || archive_bytes::VARCHAR || chr(9) || mtime_secs::VARCHAR AS fingerprint
FROM f
"""

PENDING_ARCHIVES_SQL = f"""
WITH g AS ({MINUTE_ARCHIVE_FINGERPRINTS_SQL}),
m AS (SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS l FROM zip_manifest_lines)
SELECT archive_path, archive_bytes, mtime_secs, fingerprint FROM g WHERE fingerprint NOT IN (SELECT l FROM m)
"""

CHANGED_ARCHIVES_SQL = f"""
WITH p AS ({PENDING_ARCHIVES_SQL}),
m AS (SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS l FROM zip_manifest_lines),
r AS (SELECT split_part(l, chr(9), 1) AS recorded_path, count(*) AS recorded_lines FROM m
      WHERE l <> '' GROUP BY 1)
SELECT archive_path, fingerprint, recorded_lines FROM p JOIN r ON p.archive_path = r.recorded_path
"""

ARCHIVE_SOURCE_IDS_SQL = """
WITH p AS (SELECT DISTINCT archive_path FROM minute_zip_lines),
s AS (SELECT archive_path,
             regexp_replace(regexp_replace(regexp_replace(archive_path, '[^A-Za-z0-9._-]', '_', 'g'),
                                           '_+', '_', 'g'), '^_+|_+$', '', 'g') AS source_id FROM p)
SELECT archive_path, source_id, count(*) OVER (PARTITION BY source_id) > 1 AS collides FROM s
"""
