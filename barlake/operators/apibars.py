"""Normalized API bars to daily and minute bar records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.text import (compact_or_dashed_timestamp, date_from_raw, dot_part,
                                    to_calendar_date)
from barlake.operators.dedup import last_per_key

API_MEASURES = ["open", "high", "low", "close", "volume", "amount", "settle"]
JSONL_FIELDS = ["symbol", "exchange", "time", "open", "high", "low", "close", "volume", "amount",
                "settle", "open_interest", "source"]


def api_daily_fields(bars: DataFrame) -> DataFrame:
    """All ``1d`` bars in the API's daily layout; ``time`` is null without a derivable date."""
    return bars.filter(F.col("period") == "1d").select(
        "request_no", "bar_order", F.col("stock_code").alias("symbol"), dot_part("stock_code", 1).alias("exchange"),
        date_from_raw("ts_raw").alias("time"), *API_MEASURES, "open_interest")


def api_daily_is_kept():
    """Whether a bar has a '.' in its code and a date, real or not; null-safe."""
    return F.coalesce(F.instr("symbol", ".") > 0, F.lit(False)) & F.col("time").isNotNull()


def api_daily_candidates(bars: DataFrame) -> DataFrame:
    """``1d`` bars with a '.' in the code and a derivable date (before any checks)."""
    return api_daily_fields(bars).filter(api_daily_is_kept())


def api_daily_reject_reason():
    return (F.when(to_calendar_date("time").isNull(), F.lit("bad_date"))
            .when(F.col("exchange") == "", F.lit("empty_exchange")))


def last_api_bars(rows: DataFrame) -> DataFrame:
    """One bar per (symbol, time): the highest request wins, then the later bar within the payload."""
    return last_per_key(rows, ["symbol", "time"], ["request_no", "bar_order"])


def sync_daily_rows(bars: DataFrame) -> DataFrame:
    """Daily API bars, one per (symbol, time): the highest request wins, then the
    later bar within the payload. Epoch-millisecond times, which read as
    impossible dates, and empty exchanges are rejected."""
    cand = api_daily_candidates(bars).filter(api_daily_reject_reason().isNull())
    last = last_api_bars(cand)
    return last.select("symbol", "exchange", "time", *API_MEASURES,
                       F.col("open_interest").alias("openInterest"), "request_no")


def minute_bars_from_payloads(bars: DataFrame) -> DataFrame:
    """``1m`` bars as minute-bar records, keeping the raw time text verbatim."""
    m = bars.filter((F.col("period") == "1m") & (F.instr("stock_code", ".") > 0) & F.col("ts_raw").isNotNull())
    return m.select("request_no", F.col("stock_code").alias("symbol"),
                    dot_part("stock_code", 1).alias("exchange"), F.col("ts_raw").alias("time"),
                    *API_MEASURES, "open_interest", F.lit(None).cast("string").alias("source"),
                    "bar_order")


def intraday_minute_rows(minute_bars: DataFrame) -> DataFrame:
    """Minute API bars with a real timestamp, one per (symbol, time).

    Accepts ``YYYY-MM-DD hh:mm:ss`` or ``YYYYMMDDhhmmss`` (trimmed); the
    highest request wins, then the later bar in the payload.
    """
    m = minute_bars.withColumn("_ts", compact_or_dashed_timestamp("time"))
    m = m.filter((F.col("exchange") != "") & F.col("_ts").isNotNull())
    m = m.select("symbol", "exchange", F.col("_ts").alias("time"),
                 F.to_date("_ts").alias("trade_date"), "open", "high", "low", "close", "volume",
                 "amount", "request_no", "bar_order")
    return last_per_key(m, ["symbol", "time"], ["request_no", "bar_order"]).drop("bar_order")


def _finite(c: str):
    x = F.col(c)
    return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)


def daily_jsonl_rows(bars: DataFrame) -> DataFrame:
    """Daily JSON-lake lines with their folder values (no dedup, no sort)."""
    d = api_daily_candidates(bars)
    short = F.length("time") < 7
    return d.select(
        F.col("exchange").alias("exchange_dir"),
        F.when(short, F.lit("0000")).otherwise(F.substring("time", 1, 4)).alias("year_dir"),
        F.when(short, F.lit("00")).otherwise(F.substring("time", 6, 2)).alias("month_dir"),
        "symbol", "exchange", "time",
        *[_finite(c).alias(c) for c in API_MEASURES + ["open_interest"]],
        F.lit(None).cast("string").alias("source"))


def minute_jsonl_rows(bars: DataFrame) -> DataFrame:
    """Minute JSON-lake lines with their folder values; rows without a date are dropped."""
    m = minute_bars_from_payloads(bars).withColumn("trade_date_dir", date_from_raw("time"))
    return m.filter(F.col("trade_date_dir").isNotNull()).select(
        "trade_date_dir", F.col("exchange").alias("exchange_dir"), "symbol", "exchange", "time",
        *[_finite(c).alias(c) for c in API_MEASURES + ["open_interest"]], "source")
