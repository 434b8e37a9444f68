"""Checks of daily bars against themselves, and the table of adjustment factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHAIN_TOLERANCE = 0.005


def finite(name: str) -> Column:
    """The column's value, or null where it is NaN or infinite."""
    return F.when(~F.isnan(name) & (F.abs(name) < float("inf")), F.col(name))


def daily_bar_problems(bars: DataFrame) -> DataFrame:
    """One row per bar and contradiction: ``symbol, time, problem``.

    A close may only differ from the next trade day's ``prev_close`` where the
    adjustment factor changed. Trade days are the days on which any symbol has
    a bar. Null and non-finite values contradict nothing.
    """
    measures = ["open", "high", "low", "close", "volume", "factor", "prev_close", "high_limit", "low_limit", "is_paused"]
    rows = bars.select("symbol", "time", *[finite(c).alias(c) for c in measures])
    # One row per trade day, so a single task orders the calendar.
    days = rows.select("time").distinct().withColumn("day_before", F.lag("time").over(Window.orderBy("time")))
    before = Window.partitionBy("symbol").orderBy("time")
    rows = rows.withColumns({"last_time": F.lag("time").over(before), "last_close": F.lag("close").over(before),
                             "last_factor": F.lag("factor").over(before)}).join(days, "time")
    problems = {
        "price_order": (F.col("high") < F.greatest("open", "low", "close")) | (F.col("low") > F.least("open", "close")),
        "outside_limit": (F.col("close") > F.col("high_limit")) | (F.col("close") < F.col("low_limit")),
        "traded_while_paused": (F.col("is_paused") == 1) & (F.col("volume") > 0),
        "broken_chain": (F.col("last_time") == F.col("day_before")) & (F.col("last_factor") == F.col("factor"))
        & (F.abs(F.col("prev_close") - F.col("last_close")) > CHAIN_TOLERANCE),
    }
    found = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in problems.items()]))
    return rows.select("symbol", "time", F.explode(found).alias("problem"))


def factor_periods(daily: DataFrame) -> DataFrame:
    """Periods of constant adjustment factor: ``symbol, valid_from, valid_to, factor``.

    ``valid_to`` is the day before the next period, null for the last one.
    Rows without a finite factor are passed over.
    """
    by_symbol = Window.partitionBy("symbol")
    rows = daily.select("symbol", "time", finite("adj_factor").alias("factor")).where("factor is not null")
    begins = rows.withColumn("last", F.lag("factor").over(by_symbol.orderBy("time"))).where("last is null or last <> factor")
    return begins.select("symbol", F.col("time").alias("valid_from"),
                         F.date_sub(F.lead("time").over(by_symbol.orderBy("time")), 1).alias("valid_to"), "factor")
