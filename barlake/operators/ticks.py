"""One-minute bars built from tick snapshots, and their comparison with the vendor's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from barlake.functions.text import compact_or_dashed_timestamp
from barlake.operators.dedup import last_per_key

CLOSE_TOLERANCE = 0.005


def snapshot_time(text: str) -> Column:
    """Exchange-local time of a snapshot.

    13 digits are epoch milliseconds, shown at UTC+8; ``YYYYMMDDhhmmss`` and
    ``YYYY-MM-DD hh:mm:ss`` are local already. Anything else is null.
    """
    epoch = F.expr(f"timestamp_ntz'1970-01-01 08:00:00' + make_dt_interval(0, 0, 0, try_cast({text} as decimal(18, 3)) / 1000)")
    exact = F.col(text).rlike(r"\A[0-9]{14}\z|\A[0-9-]{10} [0-9:]{8}\z")
    return F.when(F.col(text).rlike(r"\A[0-9]{13}\z"), epoch).when(exact, compact_or_dashed_timestamp(text))


def minute_end(time: str) -> Column:
    """End of the minute that a time falls in; a full minute ends itself."""
    return F.expr(f"if(extract(second from {time}) = 0, {time}, "
                  f"{time} + make_dt_interval(0, 0, 0, 60 - extract(second from {time})))")


def snapshots_to_minutes(ticks: DataFrame, counts: Observation | None = None) -> DataFrame:
    """One bar per symbol and minute with a snapshot, labelled by the minute's end.

    ``ticks`` are normalized ticks with ``tick_order``, their place in the
    response. Of snapshots of one symbol and time the one fetched last counts.
    ``pvolume`` and ``amount`` are running totals of the day, so a bar has the
    growth since the last total before its minute. ``counts``, if given,
    receives the numbers of ``snapshots`` and ``rejected``, those without a usable time.
    """
    rows = ticks.select("request_no", "tick_order", "symbol", "exchange", snapshot_time("time").alias("at"),
                        "last_price", "pvolume", "amount")
    if counts is not None:
        rows = rows.observe(counts, F.count("*").alias("snapshots"), F.count_if(F.col("at").isNull()).alias("rejected"))
    rows = last_per_key(rows.where("at is not null"), ["symbol", "at"], ["request_no", "tick_order"])

    def when_known(value: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.col("at"))

    bars = rows.groupBy("symbol", minute_end("at").alias("time")).agg(
        F.max("exchange").alias("exchange"), F.min_by("last_price", when_known("last_price")).alias("open"),
        F.max("last_price").alias("high"), F.min("last_price").alias("low"),
        F.max_by("last_price", when_known("last_price")).alias("close"),
        F.max_by("pvolume", when_known("pvolume")).alias("total_volume"),
        F.max_by("amount", when_known("amount")).alias("total_amount"), F.count("*").alias("snapshots"))
    earlier = (Window.partitionBy("symbol", F.to_date("time")).orderBy("time")
               .rowsBetween(Window.unboundedPreceding, -1))

    def growth(total: str) -> Column:
        return F.col(total) - F.coalesce(F.last(total, ignorenulls=True).over(earlier), F.lit(0.0))

    return bars.select("symbol", "exchange", "time", "open", "high", "low", "close", growth("total_volume").alias("volume"),
                       growth("total_amount").alias("amount"), "snapshots")


def reconcile_minutes(built: DataFrame, vendor: DataFrame) -> DataFrame:
    """Agreement of two sets of minute bars per symbol and day that both have.

    Volumes are only compared in minutes where both are known; ``worst_time``
    is the minute where they are furthest apart.
    """
    b = built.select("symbol", "time", F.struct("close", "volume").alias("b"))
    v = vendor.select("symbol", "time", F.struct("close", "volume").alias("v"))
    # Far fewer days have snapshots than vendor bars.
    days = b.select("symbol", F.to_date("time").alias("day")).distinct()
    v = v.withColumn("day", F.to_date("time")).join(days, ["symbol", "day"], "left_semi").drop("day")
    both = F.expr("b is not null and v is not null")
    known = F.expr("b.volume is not null and v.volume is not null")
    gap = F.abs(F.col("b.volume") - F.col("v.volume"))
    close_differs = (F.col("b.close").isNull() != F.col("v.close").isNull()) | F.coalesce(
        F.abs(F.col("b.close") - F.col("v.close")) > CLOSE_TOLERANCE, F.lit(False))
    return (b.join(v, ["symbol", "time"], "full_outer").groupBy("symbol", F.to_date("time").alias("day"))
            .agg(F.count_if(both).alias("matched"), F.count_if(F.expr("v is null")).alias("only_ticks"),
                 F.count_if(F.expr("b is null")).alias("only_vendor"),
                 F.count_if(both & close_differs).alias("close_differs"),
                 F.count_if(known & (gap != 0)).alias("volume_differs"),
                 F.sum(F.when(known, F.col("b.volume"))).alias("tick_volume"),
                 F.sum(F.when(known, F.col("v.volume"))).alias("vendor_volume"),
                 F.min_by("time", F.when(known & (gap != 0), F.struct(-gap, "time"))).alias("worst_time"))
            .where("matched + only_ticks > 0 and matched + only_vendor > 0"))
