"""The lake's jobs and reports, each as ``job(spark, folder) -> DataFrame``.

``folder`` holds the landed tables (``<name>.parquet``): raw file lines,
vendor payloads, the security master and the sync state. Every job reads
those tables, composes operators from :mod:`barlake.operators`, and returns
a lazy DataFrame; jobs that must show a lake behaviour (pruned reads,
streaming landing, compaction) build that lake under the session's work root
first. The run parameters the scheduled jobs use are the module constants
below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import apibars, audits, calls, checks, curate, imports, panel, payloads, planning, symbols, ticks
from barlake.operators.audits import reject_reasons
from barlake.operators.dedup import tasks_for
from barlake.operators.lines import csv_records, parse_daily_lines, parse_index_lines, parse_minute_lines
from barlake.functions.text import utrim
from barlake.plans import lake
from barlake.plans.curated import with_partition_keys
from barlake.plans.imports import stage_minute_rows
from barlake.session import job_folder
from barlake.sources.tables import read_table

# Run parameters of the scheduled jobs.
INGESTED_AT = "2025-01-10 00:00:00"
SYNC_START, SYNC_END = "2023-01-01", "2024-12-31"
VENDOR = "vendor_x"
POOL_RANGE = ("2024-03-01", "2024-03-31")
MARKET_DAY = "2024-06-03"
SYMBOL_MINUTES = ("000011.SZ", "2024-06-01", "2024-06-30")
REPLAY_DATES = ("2024-01-01", "2024-12-31")
# Tasks per curated minute partition: copies of one day from many archives
# are written in parallel instead of by one task.


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def lake_root(spark: SparkSession, folder: str) -> str:
    """A lake folder of this run alone, so that it holds the rows of the given tables and no others."""
    return lake.run_folder(job_folder(spark, "lakes"))


# ----------------------------------------------------------------- payloads


def located_bars(spark, folder) -> DataFrame:
    return payloads.locate_bar_objects(_t(spark, folder, "bar_payloads"))


def normalized_bars(spark, folder) -> DataFrame:
    return payloads.normalize_bars(located_bars(spark, folder))


def payload_bar_objects(spark, folder) -> DataFrame:
    b = located_bars(spark, folder)
    return b.select("request_no", "period", "symbol", payloads.bar_json(F.col("bar")).alias("bar"))


def normalize_bar_payloads(spark, folder) -> DataFrame:
    return normalized_bars(spark, folder).drop("bar_order")


def payload_tick_objects(spark, folder) -> DataFrame:
    t = payloads.locate_tick_objects(_t(spark, folder, "tick_payloads"))
    return t.select("request_no", "symbol", F.to_json("tick").alias("tick"))


def normalize_tick_payloads(spark, folder) -> DataFrame:
    return _normalized_ticks(spark, folder, "tick_payloads").drop("tick_order")


def _normalized_ticks(spark, folder, name: str) -> DataFrame:
    return payloads.normalize_ticks(payloads.locate_tick_objects(_t(spark, folder, name)))


def sector_members(spark, folder) -> DataFrame:
    return symbols.sector_members(_t(spark, folder, "sector_payloads"))


def list_sectors(spark, folder) -> DataFrame:
    return symbols.list_sectors(_t(spark, folder, "sector_payloads"))


def discover_universe(spark, folder) -> DataFrame:
    return symbols.discover_universe(_t(spark, folder, "sector_payloads"))


def filter_a_shares(spark, folder) -> DataFrame:
    return symbols.filter_a_shares(_t(spark, folder, "instruments"))


def read_symbol_file(spark, folder) -> DataFrame:
    return symbols.read_symbol_file(_t(spark, folder, "symbol_file_lines"))


def latest_instruments(spark, folder) -> DataFrame:
    return symbols.latest_instruments(_t(spark, folder, "instruments"))


def canonicalize_symbols(spark, folder) -> DataFrame:
    raw = None
    for name in ("daily_zip_lines", "minute_zip_lines"):
        recs = csv_records(_t(spark, folder, name), "entry_name", 1)
        vals = recs.select(utrim(F.coalesce(F.col("_rec.f0"), F.lit(""))).alias("raw"))
        raw = vals if raw is None else raw.unionByName(vals)
    return symbols.canonicalize_symbols(raw)


def resolve_pool_symbols(spark, folder) -> DataFrame:
    pool = read_symbol_file(spark, folder)
    return symbols.resolve_pool_symbols(pool, latest_instruments(spark, folder))


def audit_universe_against_master(spark, folder) -> DataFrame:
    return audits.audit_universe_against_master(discover_universe(spark, folder),
                                                latest_instruments(spark, folder))


# ---------------------------------------------------------------- sync plan


def resume_sync_range(spark, folder) -> DataFrame:
    return planning.resume_ranges(_t(spark, folder, "sync_watermarks"), SYNC_START, SYNC_END)


def _daily_range(spark, folder) -> DataFrame:
    return resume_sync_range(spark, folder).filter(F.col("dataset") == "daily_bars")


def plan_market_requests(spark, folder) -> DataFrame:
    batches = planning.batch_symbols(read_symbol_file(spark, folder))
    windows = planning.month_windows(_daily_range(spark, folder))
    return planning.plan_requests(batches, windows)


def fetch_failures(spark, folder) -> DataFrame:
    """Requests of a fetch run that the vendor has not answered."""
    return calls.fetch_failures(_t(spark, folder, "fetch_calls"))


# ------------------------------------------------------------ API bar flows


def sync_daily_bars(spark, folder) -> DataFrame:
    return apibars.sync_daily_rows(normalized_bars(spark, folder)).drop("request_no")


def minute_bars_from_payloads(spark, folder) -> DataFrame:
    return apibars.minute_bars_from_payloads(normalized_bars(spark, folder)).drop("bar_order")


def write_daily_jsonl(spark, folder) -> DataFrame:
    return apibars.daily_jsonl_rows(normalized_bars(spark, folder))


def write_minute_jsonl(spark, folder) -> DataFrame:
    return apibars.minute_jsonl_rows(normalized_bars(spark, folder))


def route_normalized_bars(spark, folder) -> DataFrame:
    from barlake.plans.jsonlake import routed_rows
    return routed_rows(normalized_bars(spark, folder))


def land_raw_payloads(spark, folder) -> DataFrame:
    from barlake.plans.raw import raw_rows
    return raw_rows(_t(spark, folder, "bar_payloads"), VENDOR)


def stream_raw_landing(spark, folder) -> DataFrame:
    from barlake.streaming.landing import land_stream, read_raw
    root = lake_root(spark, folder) + "/stream-landing"
    land_stream(spark, f"{folder.rstrip('/')}/bar_payloads.parquet", root, VENDOR)
    return read_raw(spark, root)


def flush_intraday_minutes(spark, folder) -> DataFrame:
    from barlake.streaming.intraday import flush_intraday
    root = lake_root(spark, folder) + "/intraday"
    return flush_intraday(spark, f"{folder.rstrip('/')}/bar_payloads.parquet", root)


# ----------------------------------------------------------- file imports


def parse_daily_lines_job(spark, folder) -> DataFrame:
    return parse_daily_lines(_t(spark, folder, "daily_zip_lines"))


def parse_index_lines_job(spark, folder) -> DataFrame:
    return parse_index_lines(_t(spark, folder, "index_csv_lines"))


def parse_minute_lines_job(spark, folder) -> DataFrame:
    return parse_minute_lines(_t(spark, folder, "minute_zip_lines"))


def import_daily_archives(spark, folder) -> DataFrame:
    m = imports.merge_daily_archives(_t(spark, folder, "daily_zip_lines"))
    return m.select(*imports.DAILY_COLUMNS)


def import_daily_archives_replace(spark, folder) -> DataFrame:
    r = imports.replace_daily_archives(_t(spark, folder, "daily_zip_lines"))
    return r.select("exchange", "year", "month", "archive_path", *imports.DAILY_COLUMNS[3:])


def import_index_csv(spark, folder) -> DataFrame:
    return imports.merge_index_files(_t(spark, folder, "index_csv_lines")).select(*imports.INDEX_COLUMNS)


def _minute_tasks(spark, folder) -> int:
    return tasks_for(_t(spark, folder, "minute_zip_lines"))


def _minute_import(spark, folder) -> DataFrame:
    return imports.import_minute_rows(_t(spark, folder, "minute_zip_lines"), _t(spark, folder, "zip_manifest_lines"),
                                      with_parts=False, tasks=_minute_tasks(spark, folder))


def import_minute_archives(spark, folder) -> DataFrame:
    """Imported minute rows with their part numbers."""
    return pending_minute_rows(spark, folder, lake_root(spark, folder))[0]


def pending_minute_rows(spark, folder, root: str) -> tuple[DataFrame, DataFrame]:
    """Numbered minute rows of the pending archives, staged below ``root``, and the list of these archives.

    The archives are listed once and stored, as every listing reads all lines.
    """
    lines, run = _t(spark, folder, "minute_zip_lines"), f"{root}/staging/minute_import"
    imports.minute_archives(lines).write.parquet(f"{run}/archives")
    archives = spark.read.parquet(f"{run}/archives")
    pending = imports.unrecorded(archives, _t(spark, folder, "zip_manifest_lines"))
    todo = pending.select("archive_path").join(imports.unique_sources(archives), "archive_path")
    parsed = parse_minute_lines(imports.lines_of(lines, todo), carry=["source"])
    return stage_minute_rows(parsed, run, _minute_tasks(spark, folder)), pending


def archive_source_ids(spark, folder) -> DataFrame:
    return imports.archive_source_ids(_t(spark, folder, "minute_zip_lines"))


def pending_archives(spark, folder) -> DataFrame:
    return imports.pending_archives(_t(spark, folder, "minute_zip_lines"), _t(spark, folder, "zip_manifest_lines"))


def changed_archives(spark, folder) -> DataFrame:
    return imports.changed_archives(_t(spark, folder, "minute_zip_lines"), _t(spark, folder, "zip_manifest_lines"))


def ingest_summary(spark, folder) -> DataFrame:
    from barlake.plans.reports import ingest_summary as summary
    return summary(_t(spark, folder, "daily_zip_lines"), _t(spark, folder, "index_csv_lines"),
                   _t(spark, folder, "minute_zip_lines"), _t(spark, folder, "zip_manifest_lines"))


def quarantine_rejected_rows(spark, folder) -> DataFrame:
    daily = imports.daily_archive_lines(_t(spark, folder, "daily_zip_lines"))
    index = imports.index_file_lines(_t(spark, folder, "index_csv_lines"))
    minute = imports.pending_minute_lines(_t(spark, folder, "minute_zip_lines"),
                                          _t(spark, folder, "zip_manifest_lines"))
    d = reject_reasons(daily, "entry_name", 2, 10, exchange_required=False).select(
        F.lit("daily").alias("dataset"), F.col("archive_path").alias("path"), "entry_name", "line_no",
        "reason", "line")
    i = reject_reasons(index, "file_path", 2, 10, exchange_required=True).select(
        F.lit("index").alias("dataset"), F.col("file_path").alias("path"), F.lit("").alias("entry_name"),
        "line_no", "reason", "line")
    m = reject_reasons(minute, "entry_name", 2, 19, exchange_required=True).select(
        F.lit("minute").alias("dataset"), F.col("archive_path").alias("path"), "entry_name", "line_no",
        "reason", "line")
    return d.unionByName(i).unionByName(m).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- curation


def _zip_daily(spark, folder) -> DataFrame:
    return curate.curate_zip_daily(imports.merge_daily_archives(_t(spark, folder, "daily_zip_lines")),
                                   INGESTED_AT)


def curate_daily_bars(spark, folder) -> DataFrame:
    zip_rows = imports.merge_daily_archives(_t(spark, folder, "daily_zip_lines"))
    api_rows = apibars.sync_daily_rows(normalized_bars(spark, folder))
    return curate.curate_daily(zip_rows, api_rows, INGESTED_AT).select(*curate.CURATED_DAILY_COLUMNS)


def curate_index_bars(spark, folder) -> DataFrame:
    return curate.curate_index(imports.merge_index_files(_t(spark, folder, "index_csv_lines")), INGESTED_AT)


def curate_minute_bars(spark, folder) -> DataFrame:
    return curate.curate_minute(_minute_import(spark, folder), INGESTED_AT).select(*curate.CURATED_MINUTE_COLUMNS)


def _minute_archive_times(spark, folder) -> DataFrame:
    lines = _t(spark, folder, "minute_zip_lines")
    return lines.select("archive_path", "modified_at").distinct()


def cross_source_minute_dedup(spark, folder) -> DataFrame:
    return curate.cross_source_minute_dedup(curate_minute_bars(spark, folder), _minute_archive_times(spark, folder),
                                            _minute_tasks(spark, folder))


def _resample(spark, folder, n) -> DataFrame:
    r = curate.resample_minutes(cross_source_minute_dedup(spark, folder), n)
    return r.select("symbol", "bucket_end", "open", "high", "low", "close", "volume", "amount", "bar_count")


def resample_minute_5m(spark, folder) -> DataFrame:
    return _resample(spark, folder, 5)


def resample_minute_15m(spark, folder) -> DataFrame:
    return _resample(spark, folder, 15)


def adjust_prices_backward(spark, folder) -> DataFrame:
    return curate.adjust_backward(_zip_daily(spark, folder))


def adjust_prices_forward(spark, folder) -> DataFrame:
    return curate.adjust_forward(_zip_daily(spark, folder))


def daily_adjusted_returns(spark, folder) -> DataFrame:
    """Daily close-to-close returns of archive bars on backward-adjusted prices."""
    return curate.daily_returns(_zip_daily(spark, folder))


def active_pool_bars(spark, folder) -> DataFrame:
    return audits.active_pool_bars(curate_daily_bars(spark, folder), latest_instruments(spark, folder))


def reconcile_minute_with_daily(spark, folder) -> DataFrame:
    return audits.reconcile_minute_with_daily(cross_source_minute_dedup(spark, folder), _zip_daily(spark, folder))


def compare_api_and_archive_daily(spark, folder) -> DataFrame:
    return audits.compare_api_and_archive_daily(sync_daily_bars(spark, folder), import_daily_archives(spark, folder))


def duplicate_delivery_audit(spark, folder) -> DataFrame:
    return audits.duplicate_delivery_audit(curate_minute_bars(spark, folder), _minute_tasks(spark, folder))


def approx_minute_partition_profile(spark, folder) -> DataFrame:
    return audits.minute_partition_profile(curate_minute_bars(spark, folder))


def daily_coverage_gaps(spark, folder) -> DataFrame:
    return audits.daily_coverage_gaps(_zip_daily(spark, folder))


def _date_text(c):
    return F.date_format(c, "yyyy-MM-dd")


def _timestamp_text(c):
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def _as_is(c):
    return c


def _watermarks(spark, folder, per_symbol: bool) -> DataFrame:
    d = audits.watermark_rows("daily_bars", curate_daily_bars(spark, folder), _date_text, per_symbol,
                              INGESTED_AT)
    i = audits.watermark_rows("index_daily_bars", import_index_csv(spark, folder), _as_is, per_symbol,
                              INGESTED_AT)
    m = audits.watermark_rows("minute_bars_1m", curate_minute_bars(spark, folder), _timestamp_text,
                              per_symbol, INGESTED_AT)
    return d.unionByName(i).unionByName(m)


def dataset_watermarks(spark, folder) -> DataFrame:
    return _watermarks(spark, folder, per_symbol=False)


def symbol_watermarks(spark, folder) -> DataFrame:
    return _watermarks(spark, folder, per_symbol=True)


def ingestion_log(spark, folder) -> DataFrame:
    d = audits.ingestion_log_rows("daily_bars", "zip", import_daily_archives(spark, folder),
                                  ["exchange", "year", "month"], INGESTED_AT)
    i = audits.ingestion_log_rows("index_daily_bars", "csv", import_index_csv(spark, folder),
                                  ["exchange", "year", "month"], INGESTED_AT)
    m = audits.ingestion_log_rows("minute_bars_1m", "zip", _minute_import(spark, folder),
                                  ["trade_date", "exchange"], INGESTED_AT)
    return d.unionByName(i).unionByName(m)


# ----------------------------------------------------------- lake reads


def _curated_daily_lake(spark, folder) -> str:
    root = lake_root(spark, folder)
    daily = curate.with_month_partition(curate_daily_bars(spark, folder))
    lake.write_partitioned(daily, lake.table_path(root, "daily_bars"), lake.MONTH_KEYS, mode="dynamic")
    return root


CURATED_DAILY_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("time", T.DateType()),
    T.StructField("source", T.StringType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("pre_close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("amount", T.DoubleType()),
    T.StructField("adj_factor", T.DoubleType()), T.StructField("turnover_rate", T.DoubleType()),
    T.StructField("suspended", T.BooleanType()), T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("exchange", T.StringType()), T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
])

CURATED_MINUTE_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampNTZType()), T.StructField("source", T.StringType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("amount", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()), T.StructField("trade_count", T.LongType()),
    T.StructField("bar_minute_key", T.StringType()), T.StructField("adj_factor", T.DoubleType()),
    T.StructField("turnover_rate", T.DoubleType()), T.StructField("suspended", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("trade_date", T.DateType()), T.StructField("exchange", T.StringType()),
])


def read_pool_range(spark, folder) -> DataFrame:
    root = _curated_daily_lake(spark, folder)
    pool = read_symbol_file(spark, folder)
    start, end = POOL_RANGE
    df = lake.read_bars(spark, root, "daily_bars", CURATED_DAILY_SCHEMA, symbols=pool, start=start, end=end)
    return df.select(*curate.CURATED_DAILY_COLUMNS)


def _curated_minute_lake(spark, folder) -> str:
    root = lake_root(spark, folder)
    rows = curate_minute_bars(spark, folder)
    lake.write_partitioned(rows, lake.table_path(root, "minute_bars_1m"), ["trade_date", "exchange"],
                           mode="dynamic", by_symbol=True)
    return root


def _read_minutes(spark, root) -> DataFrame:
    return lake.read_partitioned(spark, lake.table_path(root, "minute_bars_1m"), CURATED_MINUTE_SCHEMA)


def read_market_minutes_day(spark, folder) -> DataFrame:
    df = _read_minutes(spark, _curated_minute_lake(spark, folder))
    return df.filter(F.col("trade_date") == F.lit(MARKET_DAY).cast("date")).select(*curate.CURATED_MINUTE_COLUMNS)


def read_symbol_minutes(spark, folder) -> DataFrame:
    sym, start, end = SYMBOL_MINUTES
    df = _read_minutes(spark, _curated_minute_lake(spark, folder))
    df = df.filter(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
                   & (F.col("symbol") == sym))
    return df.select(*curate.CURATED_MINUTE_COLUMNS)


def backfill_daily_partitions(spark, folder) -> DataFrame:
    from barlake.plans.backfill import backfill_daily
    return backfill_daily(spark, _t(spark, folder, "daily_zip_lines"), lake_root(spark, folder) + "/backfill")


def compact_partitions(spark, folder) -> DataFrame:
    from barlake.plans.compaction import compact_lakes
    return compact_lakes(spark, import_daily_archives(spark, folder), _minute_import(spark, folder),
                         lake_root(spark, folder) + "/compaction")


def validate_daily_bars(spark, folder) -> DataFrame:
    """Archive bars that contradict themselves or their neighbours."""
    return checks.daily_bar_problems(import_daily_archives(spark, folder))


def adjustment_factor_table(spark, folder) -> DataFrame:
    """Write the periods of constant adjustment factor as a table of their own and read it back."""
    periods = checks.factor_periods(curate_daily_bars(spark, folder).filter(F.col("source") == "zip"))
    path = lake.table_path(lake_root(spark, folder), "adjustment_factors")
    periods.write.parquet(path)
    return spark.read.parquet(path)


def sync_daily_bars_written_rows(spark, folder) -> DataFrame:
    """All rows of the month partitions that a resumed sync rewrites, and what the run did to each.

    ``change`` is ``added``, ``replaced`` or ``kept``; replacing whole months
    instead of merging would lose the kept rows.
    """
    root = lake_root(spark, folder)
    path = lake.table_path(root, "api_daily_bars")
    stored = with_partition_keys(_t(spark, folder, "stored_daily_bars"), "daily")
    lake.write_partitioned(stored, path, lake.MONTH_KEYS)
    bars = payloads.normalize_bars(payloads.locate_bar_objects(_t(spark, folder, "sync_run_payloads")))
    fresh = f"{root}/staging/run_rows"
    with_partition_keys(apibars.sync_daily_rows(bars).drop("request_no"), "daily").write.parquet(fresh)
    fresh = spark.read.parquet(fresh)
    schema = lake.schema_of(lake.DAILY_API_FIELDS, lake.MONTH_KEYS)
    keys = ["exchange", "symbol", "time"]
    merged = lake.merge_into_partitions(spark, fresh, path, schema, keys, lake.MONTH_KEYS, staging=f"{root}/staging/merge")
    marked = (merged.join(fresh.select(*keys, F.lit(True).alias("_new")), keys, "left")
              .join(stored.select(*keys, F.lit(True).alias("_old")), keys, "left"))
    change = F.when(F.col("_new").isNull(), "kept").when(F.col("_old").isNull(), "added").otherwise("replaced")
    return marked.select(*lake.DAILY_API_FIELDS, "year", "month", change.alias("change"))


# ------------------------------------------------- tables from several sources


def tick_snapshots_to_minute_bars(spark, folder, counts: Observation | None = None) -> DataFrame:
    """Minute bars of the sessions whose tick snapshots were kept.

    The numbers of all and of rejected snapshots are written to the lake's
    ``meta/tick_snapshots`` when ``counts`` is not given to receive them.
    """
    own = counts or Observation("tick_snapshots")
    root = lake_root(spark, folder)
    path = lake.table_path(root, "tick_minute_bars_1m")
    ticks.snapshots_to_minutes(_normalized_ticks(spark, folder, "session_tick_payloads"), own).write.parquet(path)
    if counts is None:
        spark.createDataFrame([own.get], "snapshots long, rejected long").write.parquet(f"{root}/meta/tick_snapshots")
    return spark.read.parquet(path)


def reconcile_minute_with_ticks(spark, folder) -> DataFrame:
    """How well the vendor's minute bars agree with bars built from tick snapshots."""
    return ticks.reconcile_minutes(tick_snapshots_to_minute_bars(spark, folder), cross_source_minute_dedup(spark, folder))


UNIFIED_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("time", T.DateType()), T.StructField("origin", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "pre_close"]],
    T.StructField("volume", T.LongType()), T.StructField("amount", T.DoubleType()),
    T.StructField("adj_factor", T.DoubleType()), T.StructField("minute_bars", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in lake.MONTH_KEYS],
])


def unified_daily_bars(spark, folder) -> DataFrame:
    """One daily table without gaps, written as a lake table of its own and read back."""
    root = lake_root(spark, folder)
    merged = f"{root}/staging/merged"
    panel.first_source_bars(curate_daily_bars(spark, folder), cross_source_minute_dedup(spark, folder)).write.parquet(merged)
    bars = curate.with_month_partition(panel.fill_previous_close(spark.read.parquet(merged)))
    path = lake.table_path(root, "unified_daily_bars")
    lake.write_partitioned(bars, path, lake.MONTH_KEYS)
    return lake.read_partitioned(spark, path, UNIFIED_SCHEMA).select(*panel.UNIFIED_COLUMNS)


def backtest_panel(spark, folder) -> DataFrame:
    """Every listed stock on every trade day, with what was known of it on that day."""
    bars = unified_daily_bars(spark, folder)
    days = bars.select(F.col("time").alias("day")).distinct()
    return panel.point_in_time_panel(panel.stock_days(latest_instruments(spark, folder), days), bars,
                                     adjustment_factor_table(spark, folder), _t(spark, folder, "instruments"))


def index_constituent_returns(spark, folder) -> DataFrame:
    """Daily returns of the indexes beside those of their member stocks."""
    return panel.index_member_returns(import_index_csv(spark, folder), _t(spark, folder, "index_sectors"),
                                      sector_members(spark, folder), unified_daily_bars(spark, folder))


def sync_run_report(spark, folder) -> DataFrame:
    """Run a whole sync into a fresh lake and report on each requested month.

    The recorded responses of a run stand in for the vendor: they answer all
    requests at once, with the repeats that the run made.
    """
    from barlake.plans.sync import sync_range
    answers = _t(spark, folder, "sync_run_payloads").where("period = '1d'")
    asked = answers.agg(F.min("start_date"), F.max("end_date")).first()
    universe = symbols.ranked(answers.select(F.explode("stock_codes").alias("symbol")), "symbol")
    return sync_range(spark, lake_root(spark, folder), universe, lambda requests: answers,
                      asked[0] or SYNC_START, asked[1] or SYNC_END, VENDOR)
