"""Curated (typed) tables and the query-time operations on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.text import round_half_away, to_calendar_date, to_local_timestamp
from barlake.operators.dedup import last_per_key

CURATED_DAILY_COLUMNS = ["symbol", "exchange", "time", "source", "open", "high", "low", "close",
                         "pre_close", "volume", "amount", "adj_factor", "turnover_rate", "suspended",
                         "ingested_at"]
CURATED_MINUTE_COLUMNS = ["archive_path", "symbol", "exchange", "time", "trade_date", "source", "open",
                          "high", "low", "close", "volume", "amount", "vwap", "trade_count",
                          "bar_minute_key", "adj_factor", "turnover_rate", "suspended", "ingested_at"]
OHLC = ["open", "high", "low", "close"]


def _ts(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def _null(t: str) -> F.Column:
    return F.lit(None).cast(t)


def _flag(c: str) -> F.Column:
    x = F.col(c)
    return F.when(x == 1, F.lit(True)).when(x == 0, F.lit(False))


def curate_zip_daily(rows: DataFrame, ingested_at) -> DataFrame:
    """Daily rows of the 18-column archive layout as curated rows (source 'zip')."""
    return rows.select(
        "symbol", "exchange", to_calendar_date("time").alias("time"), F.lit("zip").alias("source"),
        *OHLC, F.col("prev_close").alias("pre_close"), round_half_away("volume").alias("volume"),
        F.col("turnover").alias("amount"), F.col("factor").alias("adj_factor"), "turnover_rate",
        _flag("is_paused").alias("suspended"), _ts(ingested_at).alias("ingested_at"))


def curate_api_daily(rows: DataFrame, ingested_at) -> DataFrame:
    """Daily rows of the 11-column API layout as curated rows (source 'api')."""
    return rows.select(
        "symbol", "exchange", to_calendar_date("time").alias("time"), F.lit("api").alias("source"),
        *OHLC, _null("double").alias("pre_close"), round_half_away("volume").alias("volume"),
        "amount", _null("double").alias("adj_factor"), _null("double").alias("turnover_rate"),
        _null("boolean").alias("suspended"), _ts(ingested_at).alias("ingested_at"))


def curate_daily(zip_rows: DataFrame | None, api_rows: DataFrame | None, ingested_at) -> DataFrame:
    """Both daily layouts as one typed table; the two sources are not merged."""
    parts = []
    if zip_rows is not None:
        parts.append(curate_zip_daily(zip_rows, ingested_at))
    if api_rows is not None:
        parts.append(curate_api_daily(api_rows, ingested_at))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curate_index(rows: DataFrame, ingested_at) -> DataFrame:
    """Imported index rows as the typed curated index table (source 'csv')."""
    return rows.select(
        "symbol", "exchange", to_calendar_date("time").alias("time"), *OHLC,
        F.col("prev_close").alias("pre_close"), round_half_away("volume").alias("volume"),
        F.col("turnover").alias("amount"), F.lit("csv").alias("source"),
        _ts(ingested_at).alias("ingested_at"))


def curate_minute(rows: DataFrame, ingested_at) -> DataFrame:
    """Imported minute rows as typed curated rows with vwap and minute key.

    Rows whose time is not exactly ``YYYY-MM-DD hh:mm:ss`` naming a real
    time are dropped (they are counted by the quarantine report).
    """
    r = rows.withColumn("_ts", to_local_timestamp("time")).filter(F.col("_ts").isNotNull())
    vol = round_half_away("volume")
    amount = F.col("turnover")
    finite_amount = ~F.isnan(amount) & (F.abs(amount) < float("inf"))
    vwap = F.when(finite_amount & vol.isNotNull() & (vol > 0), amount / vol)
    return r.select(
        "archive_path", "symbol", "exchange", F.col("_ts").alias("time"),
        F.to_date("_ts").alias("trade_date"), "source", *OHLC, vol.alias("volume"),
        amount.alias("amount"), vwap.alias("vwap"), _null("bigint").alias("trade_count"),
        F.date_format("_ts", "yyyyMMddHHmm").alias("bar_minute_key"),
        F.col("factor").alias("adj_factor"), "turnover_rate", _flag("is_paused").alias("suspended"),
        _ts(ingested_at).alias("ingested_at"))


def cross_source_minute_dedup(curated: DataFrame, archives: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (symbol, minute): the latest-modified archive's delivery wins.

    ``archives`` maps ``archive_path`` to ``modified_at`` (one row per
    archive) and goes to the bars, so that no task gets all bars of a large
    archive. Ties go to the greatest path. Idempotent. ``tasks`` is the number of tasks that
    deduplicate (see :func:`barlake.operators.dedup.last_per_key`).
    """
    rows = curated.join(F.broadcast(archives.select("archive_path", "modified_at")), "archive_path", "left")
    cols = ["symbol", "exchange", "time", "trade_date", "archive_path", *OHLC, "volume", "amount"]
    last = last_per_key(rows.select(*cols, "modified_at"), ["symbol", "time"], ["modified_at", "archive_path"], tasks)
    return last.select(*cols)


def bar_aggregates(count: str) -> list[F.Column]:
    """Aggregates that join the one-minute bars of a group into one bar; ``count`` names their number."""
    return [F.min_by("open", "time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.max_by("close", "time").alias("close"), F.sum("volume").cast("bigint").alias("volume"),
            F.sum("amount").alias("amount"), F.count(F.lit(1)).alias(count), F.max("exchange").alias("exchange")]


def resample_minutes(minutes: DataFrame, minutes_per_bar: int) -> DataFrame:
    """End-labelled N-minute bars from one-minute bars.

    A bar at time t belongs to the bucket ending at the first multiple of N
    minutes after midnight at or after t, so 09:31-09:35 gives 09:35 and the
    midday break and day boundaries are never crossed. Aggregated with
    partial (map-side) aggregation.
    """
    secs = F.hour("time") * 3600 + F.minute("time") * 60 + F.second("time")
    size = minutes_per_bar * 60
    end_secs = F.ceil(secs / F.lit(size)) * size
    bucket = F.timestamp_add("SECOND", end_secs.cast("int"), F.to_date("time").cast("timestamp_ntz"))
    m = minutes.withColumn("bucket_end", bucket)
    agg = m.groupBy("symbol", "bucket_end").agg(*bar_aggregates("bar_count"))
    return agg.withColumn("trade_date", F.to_date("bucket_end"))


def fill_factor(daily: DataFrame) -> DataFrame:
    """Each bar's adjustment factor, carried forward from earlier bars when null.

    The window is per symbol; a symbol holds at most one daily bar per trade
    date, so a partition is bounded by the calendar, not by the data size.
    """
    w = Window.partitionBy("symbol").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("factor", F.last("adj_factor", ignorenulls=True).over(w))


def adjust_backward(daily: DataFrame) -> DataFrame:
    """Backward-adjusted prices: unadjusted price times the bar's factor."""
    f = fill_factor(daily)
    return f.select("symbol", "time", "factor", *[(F.col(c) * F.col("factor")).alias(c) for c in OHLC])


def adjust_forward(daily: DataFrame) -> DataFrame:
    """Forward-adjusted prices: scaled so the symbol's latest factor gives 1; null where that factor is 0."""
    f = fill_factor(daily)
    latest = f.filter(F.col("factor").isNotNull()).groupBy("symbol").agg(
        F.max_by("factor", "time").alias("_latest"))
    f = f.join(latest, "symbol", "left")
    return f.select("symbol", "time", "factor",
                    *[F.try_divide(F.col(c) * F.col("factor"), "_latest").alias(c) for c in OHLC])


def with_month_partition(curated_daily: DataFrame) -> DataFrame:
    """Add the ``year``/``month`` partition values of a curated daily table."""
    return curated_daily.withColumn("year", F.date_format("time", "yyyy")) \
        .withColumn("month", F.date_format("time", "MM"))


def daily_returns(daily: DataFrame) -> DataFrame:
    """Close-to-close returns per symbol on backward-adjusted closes.

    The previous bar is the symbol's preceding trade date present in the
    table; a null or zero previous close gives a null return. The window is
    per symbol and bounded by the trading calendar.
    """
    adj = adjust_backward(daily)
    w = Window.partitionBy("symbol").orderBy("time")
    prev = F.lag("close").over(w)
    return adj.select("symbol", "time", F.col("close").alias("adj_close"), prev.alias("prev_adj_close")) \
        .withColumn("daily_return", F.when(F.col("prev_adj_close") != 0,
                                           F.col("adj_close") / F.col("prev_adj_close") - 1))
