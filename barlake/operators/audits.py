"""Checks and audit reports over imported and curated bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.text import dot_part, to_calendar_date, utrim
from barlake.operators.lines import csv_records

SESSION_MINUTES = 240  # 09:31-11:30 and 13:01-15:00


def _ts(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def reconcile_minute_with_daily(minutes: DataFrame, daily: DataFrame) -> DataFrame:
    """Per (symbol, day) in both: do minute volumes add up to the daily bar?"""
    m = minutes.groupBy("symbol", F.col("trade_date").alias("day")).agg(
        F.count(F.lit(1)).alias("bars"), F.sum("volume").cast("bigint").alias("minute_volume"))
    d = daily.select("symbol", F.col("time").alias("day"), F.col("volume").alias("daily_volume"))
    j = m.join(d, ["symbol", "day"], "inner")
    ratio = F.when(F.col("daily_volume") != 0, F.col("minute_volume") / F.col("daily_volume"))
    return j.select("symbol", "day", "bars", "minute_volume", "daily_volume",
                    ratio.alias("volume_ratio"), (F.col("bars") == SESSION_MINUTES).alias("complete"))


def compare_api_and_archive_daily(api: DataFrame, archive: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per (symbol, time) in both sources: do close and volume agree?"""
    a = api.select("symbol", "time", F.col("close").alias("api_close"), F.col("volume").alias("api_volume"))
    z = archive.select("symbol", "time", F.col("close").alias("zip_close"), F.col("volume").alias("zip_volume"))
    j = a.join(z, ["symbol", "time"], "inner")
    diff = F.col("api_close") - F.col("zip_close")
    agrees = (F.col("api_close").isNotNull() & F.col("zip_close").isNotNull()
              & (F.abs(diff) <= tolerance) & F.col("api_volume").eqNullSafe(F.col("zip_volume")))
    return j.select("symbol", "time", "api_close", "zip_close", diff.alias("close_diff"),
                    "api_volume", "zip_volume", F.coalesce(agrees, F.lit(False)).alias("agrees"))


def duplicate_delivery_audit(curated_minutes: DataFrame, tasks: int | None = None) -> DataFrame:
    """Minute bars delivered by two or more archives, and whether they differ.

    An archive has one row per symbol and minute, so rows count archives.
    Deliveries differ where a value's extremes do or only some have the value,
    which needs less memory than distinct counts. With ``tasks`` the bars are dealt over that
    many tasks first, so that the groups of one task do not grow with the table.
    """
    values = ["open", "high", "low", "close", "volume", "amount"]
    bars = curated_minutes.select("symbol", "time", *values)
    if tasks:
        bars = bars.repartition(tasks, "symbol", "time")
    g = bars.groupBy("symbol", "time").agg(
        F.count(F.lit(1)).alias("archives"),
        *[f(c).alias(f"{f.__name__}_{c}") for c in values for f in (F.min, F.max, F.count)])
    differing = F.lit(False)
    for c in values:
        differing = differing | (F.col(f"count_{c}") > 0) & (
            (F.col(f"min_{c}") != F.col(f"max_{c}")) | (F.col(f"count_{c}") < F.col("archives")))
    return g.filter(F.col("archives") >= 2).select("symbol", "time", "archives", differing.alias("differing"))


def minute_partition_profile(curated_minutes: DataFrame) -> DataFrame:
    """Cheap per-partition profile: exact rows, sketch-based distinct symbols
    (HyperLogLog++) and approximate volume quantiles (Greenwald-Khanna)."""
    q = F.percentile_approx("volume", [0.5, 0.99], 10000)
    g = curated_minutes.groupBy("trade_date", "exchange").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol", 0.01).alias("approx_symbols"), q.alias("_q"))
    return g.select("trade_date", "exchange", "rows", "approx_symbols",
                    F.col("_q")[0].cast("bigint").alias("volume_p50"),
                    F.col("_q")[1].cast("bigint").alias("volume_p99"))


def daily_coverage_gaps(daily: DataFrame) -> DataFrame:
    """Trade days inside a symbol's own span on which it has no bar.

    The candidate days per symbol come from ``sequence(first, last)``, so the
    work is bounded by calendar days per symbol; all joins are equi-joins.
    """
    days = daily.select(F.col("time").alias("missing_day")).distinct()
    spans = daily.groupBy("symbol").agg(F.min("time").alias("_a"), F.max("time").alias("_b"))
    cand = spans.select("symbol", F.explode(F.sequence("_a", "_b")).alias("missing_day"))
    cand = cand.join(days, "missing_day", "inner")
    have = daily.select("symbol", F.col("time").alias("missing_day"))
    return cand.join(have, ["symbol", "missing_day"], "left_anti").select("symbol", "missing_day")


def audit_universe_against_master(universe: DataFrame, master: DataFrame) -> DataFrame:
    """Symbols missing from the vendor universe or the master, or inactive."""
    u = universe.select("symbol", F.lit(True).alias("_u"))
    m = master.filter(F.col("asset_type") == "stock").select(
        "symbol", F.lit(True).alias("_m"), F.col("is_active").alias("master_active"))
    j = u.join(m, "symbol", "full_outer")
    in_u = F.coalesce("_u", F.lit(False))
    in_m = F.coalesce("_m", F.lit(False))
    status = (F.when(in_u & in_m & F.coalesce(F.col("master_active"), F.lit(False)), F.lit("ok"))
              .when(in_u & in_m, F.lit("inactive_listed"))
              .when(in_u, F.lit("missing_in_master"))
              .otherwise(F.lit("missing_in_universe")))
    return j.select("symbol", in_u.alias("in_universe"), in_m.alias("in_master"), "master_active",
                    status.alias("status"))


def active_pool_bars(daily: DataFrame, master: DataFrame, active_only: bool = True) -> DataFrame:
    """Bars joined with the security master's name and board.

    With ``active_only`` (the default) only bars of stocks that are active,
    listed on or before the bar's date and not delisted by then are kept, and
    bars without a master row are dropped; otherwise every bar is kept and
    the master columns are null where no master row exists. The master has
    one row per listed symbol, so Spark broadcasts it when its measured size
    allows.
    """
    m = master.select("symbol", "name", "board", "list_date", "delist_date", "asset_type", "is_active")
    if not active_only:
        j = daily.join(m, "symbol", "left")
        return j.select("symbol", "time", "source", "close", "volume", "name", "board")
    m = m.filter((F.col("asset_type") == "stock") & (F.col("is_active") == F.lit(True)))
    j = daily.join(m, "symbol", "inner")
    listed = F.col("list_date") <= F.col("time")
    not_delisted = F.col("delist_date").isNull() | (F.col("delist_date") > F.col("time"))
    return j.filter(listed & not_delisted).select("symbol", "time", "source", "close", "volume", "name", "board")


def watermark_rows(dataset: str, df: DataFrame, time_text, per_symbol: bool, updated_at) -> DataFrame:
    """Latest bar time held, per dataset or per (dataset, symbol)."""
    keys = ["symbol"] if per_symbol else []
    g = df.groupBy(*keys).agg(F.max("time").alias("_t"))
    sym = F.col("symbol") if per_symbol else F.lit(None).cast("string")
    return g.select(F.lit(dataset).alias("dataset"), sym.alias("symbol"),
                    time_text(F.col("_t")).alias("last_time"), _ts(updated_at).alias("updated_at"))


def _partition_key(key_cols: list[str]):
    return F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in key_cols])


def checked_partition_rows(table_name: str, source: str, bars: DataFrame, problems: DataFrame, key_cols: list[str],
                           ingested_at, max_bad_percent: float) -> DataFrame:
    """One log row per partition of new ``bars``, which fails if too many of them have ``problems``.

    ``problems`` lists ``symbol, time`` of bad bars; a bar with several counts
    once. A partition fails if more than ``max_bad_percent`` percent of its bars are bad. Its
    row then has no bars and no times, but a message.
    """
    bad = problems.select("symbol", "time").distinct().withColumn("_bad", F.lit(True))
    counted = bars.join(bad, ["symbol", "time"], "left").groupBy(*key_cols).agg(
        F.count("*").alias("bars"), F.count("_bad").alias("bad_bars"), F.min("time").alias("min_time"), F.max("time").alias("max_time"))
    passes = 100 * F.col("bad_bars") <= max_bad_percent * F.col("bars")
    message = F.format_string("%d of %d bars contradict themselves or their neighbours", "bad_bars", "bars")
    return counted.select(
        *key_cols, F.lit(table_name).alias("table_name"), _partition_key(key_cols).alias("partition_key"),
        F.lit(source).alias("source"), "bars", "bad_bars", F.when(passes, F.col("bars")).otherwise(0).alias("row_count"),
        F.when(passes, F.col("min_time")).alias("min_time"), F.when(passes, F.col("max_time")).alias("max_time"),
        F.when(passes, F.lit("ok")).otherwise("failed").alias("status"), F.when(~passes, message).alias("error_message"),
        _ts(ingested_at).alias("ingested_at"))


def ingestion_log_rows(table_name: str, source: str, rows: DataFrame, key_cols: list[str],
                       ingested_at, time_col: str = "time") -> DataFrame:
    """One audit row per written partition: count and time range."""
    g = rows.groupBy(_partition_key(key_cols).alias("partition_key")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(time_col).cast("string").alias("min_time"),
        F.max(time_col).cast("string").alias("max_time"))
    return g.select(F.lit(table_name).alias("table_name"), "partition_key", F.lit(source).alias("source"),
                    "row_count", "min_time", "max_time", F.lit("ok").alias("status"),
                    F.lit(None).cast("string").alias("error_message"), _ts(ingested_at).alias("ingested_at"))


def reject_reasons(lines: DataFrame, name_col: str, n_fields: int, time_len: int,
                   exchange_required: bool) -> DataFrame:
    """Classify every CSV record: null reason when accepted, else the first failure.

    Mirrors the parser rules: 'no_exchange' (no '.' or, where required, an
    empty exchange), 'short_time', 'bad_date'; the daily import adds
    'empty_exchange'.
    """
    recs = csv_records(lines, name_col, n_fields)
    symbol = utrim(F.col("_rec.f0"))
    time = utrim(F.col("_rec.f1"))
    exch = utrim(dot_part(symbol, 1)) if exchange_required else dot_part(symbol, 1)
    no_exchange = F.coalesce(F.instr(symbol, ".") == 0, F.lit(True))
    if exchange_required:
        no_exchange = no_exchange | (F.coalesce(F.length(exch), F.lit(0)) == 0)
    short = F.coalesce(F.length(time) < time_len, F.lit(True))
    bad = to_calendar_date(F.substring(time, 1, 10)).isNull()
    reason = (F.when(no_exchange, F.lit("no_exchange")).when(short, F.lit("short_time"))
              .when(bad, F.lit("bad_date")))
    if not exchange_required:
        reason = reason.when(exch == "", F.lit("empty_exchange"))
    return recs.withColumn("reason", reason)
