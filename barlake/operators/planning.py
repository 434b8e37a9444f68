"""Sync planning: resume points, month windows, symbol batches, requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.text import parse_range_date, utrim

SYMBOLS_PER_REQUEST = 200


def _as_date(value) -> F.Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def stored_watermarks(watermarks: DataFrame) -> DataFrame:
    """Per dataset: the dataset-level (null symbol) watermark in force.

    The row with the latest ``updated_at`` wins (ties: greatest
    ``last_time``). Blank text means no watermark; any other text must be
    ``YYYYMMDD`` or ``YYYY-MM-DD`` naming a real date, or the job fails.
    """
    datasets = watermarks.select("dataset").distinct()
    level = watermarks.filter(F.col("symbol").isNull())
    latest = level.groupBy("dataset").agg(
        F.max_by("last_time", F.struct("updated_at", "last_time")).alias("last_time"))
    text = utrim("last_time")
    wm = F.when(F.coalesce(text, F.lit("")) == "", F.lit(None).cast("date")).otherwise(parse_range_date(text))
    return datasets.join(latest, "dataset", "left").select("dataset", wm.alias("watermark"))


def resume_ranges(watermarks: DataFrame, start, end) -> DataFrame:
    """Effective range per dataset: start moves to the day after the watermark."""
    wm = stored_watermarks(watermarks)
    s = F.greatest(_as_date(start), F.coalesce(F.date_add("watermark", 1), _as_date(start)))
    out = wm.select("dataset", "watermark", s.alias("start"), _as_date(end).alias("end"))
    return out.withColumn("done", F.col("start") > F.col("end"))


def month_windows(ranges: DataFrame) -> DataFrame:
    """Split each (start, end) range into calendar months, clipping both ends.

    Ranges that are done (start after end) give no windows.
    """
    live = ranges.filter(F.col("start") <= F.col("end"))
    months = live.withColumn(
        "_m", F.explode(F.sequence(F.trunc("start", "MM"), F.trunc("end", "MM"), F.expr("interval 1 month"))))
    return months.select(
        *[c for c in ranges.columns if c not in ("start", "end", "done")],
        F.greatest("_m", "start").alias("month_start"),
        F.least(F.last_day("_m"), F.col("end")).alias("month_end"))


def batch_symbols(universe: DataFrame, chunk_size: int = SYMBOLS_PER_REQUEST) -> DataFrame:
    """Consecutive batches of the sorted universe, numbered from 1.

    Expects ``symbol`` and its byte-order ``rank``; a universe is bounded by
    the number of listed securities, so one grouping task is enough.
    """
    if chunk_size <= 0:
        raise ValueError("chunk size must be positive")
    b = universe.withColumn("batch_no", (F.floor((F.col("rank") - 1) / chunk_size) + 1).cast("int"))
    return b.groupBy("batch_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "symbol"))), lambda x: x["symbol"])
        .alias("stock_codes"))


def plan_requests(batches: DataFrame, windows: DataFrame, period: str = "1d",
                  adjust_type: str = "none") -> DataFrame:
    """One market-data request per (month, batch), numbered month-major from 1.

    Both sides are small (months of a sync range times symbol batches), so
    their product is planned with a broadcast of the month list.
    """
    req = batches.crossJoin(F.broadcast(windows.select("month_start", "month_end")))
    req = req.withColumn("request_no", F.row_number().over(
        Window.orderBy("month_start", "batch_no")).cast("bigint"))
    return req.select(
        "request_no", "batch_no", "stock_codes",
        F.date_format("month_start", "yyyyMMdd").alias("start_date"),
        F.date_format("month_end", "yyyyMMdd").alias("end_date"),
        F.lit(period).alias("period"), F.lit(adjust_type).alias("adjust_type"),
        F.lit(True).alias("fill_data"), F.lit(True).alias("disable_download"))


def watermark_appends(ranges: DataFrame) -> DataFrame:
    """Watermark values an incremental sync appends: each month's end, then the range end."""
    wins = month_windows(ranges)
    monthly = wins.select("dataset", F.col("month_end").alias("d"), F.lit(0).alias("_k"))
    final = ranges.filter(~F.col("done")).select("dataset", F.col("end").alias("d"), F.lit(1).alias("_k"))
    allv = monthly.unionByName(final)
    w = Window.partitionBy("dataset").orderBy("_k", "d")
    return allv.select(F.row_number().over(w).cast("int").alias("seq"), "dataset",
                       F.date_format("d", "yyyyMMdd").alias("last_time"))
