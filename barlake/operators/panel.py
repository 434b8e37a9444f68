"""Daily tables for research that combine all sources: gap-filled bars, a stock panel, index members' returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.checks import finite
from barlake.operators.curate import OHLC, bar_aggregates
from barlake.operators.dedup import last_per_key

UNIFIED_COLUMNS = ["symbol", "exchange", "time", "origin", *OHLC, "pre_close", "volume", "amount", "adj_factor", "minute_bars"]
ORIGINS = ["minute", "api", "zip"]  # the later one wins


def first_source_bars(daily: DataFrame, minutes: DataFrame) -> DataFrame:
    """One bar per symbol and day, whole from the first source that has it.

    Archive bars come before bars of the vendor's API, and these before bars
    built from the day's minutes.
    """
    built = minutes.groupBy("symbol", F.col("trade_date").alias("time")).agg(*bar_aggregates("minute_bars")).select(
        "*", F.lit("minute").alias("origin"))
    rows = daily.withColumnRenamed("source", "origin").unionByName(built, allowMissingColumns=True).select(*UNIFIED_COLUMNS)
    rank = F.array_position(F.array(*map(F.lit, ORIGINS)), F.col("origin"))
    return last_per_key(rows.withColumn("rank", rank), ["symbol", "time"], ["rank"]).drop("rank")


def fill_previous_close(bars: DataFrame) -> DataFrame:
    """Fill a missing ``pre_close`` with the symbol's close on the trade day before.

    Trade days are the days on which any symbol has a bar; a symbol without a
    bar on the day before stays null. ``bars`` is read twice.
    """
    # One row per trade day, so a single task orders the calendar.
    days = bars.select("time").distinct().withColumn("day_before", F.lag("time").over(Window.orderBy("time")))
    before = Window.partitionBy("symbol").orderBy("time")
    rows = bars.withColumns({"last_time": F.lag("time").over(before), "last_close": F.lag("close").over(before)})
    filled = F.coalesce("pre_close", F.when(F.col("last_time") == F.col("day_before"), F.col("last_close")))
    return rows.join(days, "time").withColumn("pre_close", filled).select(*bars.columns)


def stock_days(master: DataFrame, days: DataFrame) -> DataFrame:
    """``symbol, day`` of every stock on every trade day from its listing until before its delisting."""
    first, last = days.agg(F.min("day"), F.max("day")).first()
    begin = F.greatest("list_date", F.lit(first).cast("date"))
    end = F.least(F.date_sub("delist_date", 1), F.lit(last).cast("date"))
    spans = master.where("asset_type = 'stock' and list_date is not null").select("symbol", begin.alias("a"), end.alias("b"))
    return spans.where("a <= b").select("symbol", F.explode(F.sequence("a", "b")).alias("day")).join(days, "day")


def point_in_time_panel(stocks: DataFrame, bars: DataFrame, factors: DataFrame, versions: DataFrame) -> DataFrame:
    """What was known of each stock on each day of ``stocks`` (symbol, day).

    ``close`` is the latest one up to the day, of ``price_date``; ``adj_close``
    uses the factor in force on that date, and ``name`` the security master's
    version at the end of the day. Nothing dated later has an influence. All
    inputs are laid on one time line per symbol, which the calendar bounds.
    """
    named = (versions.groupBy("symbol", F.to_date("updated_at").alias("day"))
             .agg(F.max_by(F.struct("name"), F.struct("updated_at", "name")).alias("version")))
    price = F.when(F.col("close").isNotNull(), F.struct(F.col("time").alias("date"), "close"))
    events = [
        named.withColumn("turn", F.lit(0)),
        factors.select("symbol", F.col("valid_from").alias("day"), "factor", F.lit(0).alias("turn")),
        bars.select("symbol", F.col("time").alias("day"), price.alias("price"),
                    F.when(F.col("volume") > 0, F.col("time")).alias("trade"), F.lit(1).alias("turn")),
        stocks.select("symbol", "day", F.lit(2).alias("turn")),
    ]
    line = events[0]
    for more in events[1:]:
        line = line.unionByName(more, allowMissingColumns=True)
    so_far = Window.partitionBy("symbol").orderBy("day", "turn").rowsBetween(Window.unboundedPreceding, 0)

    def latest(value: str | Column) -> Column:
        return F.last(value, ignorenulls=True).over(so_far)

    line = line.withColumn("factor", latest("factor"))
    priced = F.when(F.col("price").isNotNull(), F.struct("price.date", "price.close", "factor"))
    line = line.withColumns({"priced": latest(priced), "version": latest("version"), "trade": latest("trade")})
    return line.where("turn = 2").select(
        "symbol", "day", F.col("version.name").alias("name"), F.coalesce(F.col("trade") == F.col("day"), F.lit(False)).alias("traded"),
        F.col("priced.date").alias("price_date"), F.col("priced.close").alias("close"),
        (F.col("priced.close") * F.col("priced.factor")).alias("adj_close"))


def simple_return(close: str, previous: str) -> Column:
    """Close over previous close, less 1; null unless both are finite and the previous one is above 0."""
    return F.when(finite(previous) > 0, finite(close) / F.col(previous) - 1)


def index_member_returns(index_bars: DataFrame, index_sectors: DataFrame, members: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return of every index bar beside the average return of the stocks in each of its sectors.

    ``members`` (request_no, sector, symbol) may hold several responses per
    sector; the last one counts. Sectors without members have a row as well.
    """
    sectors = index_sectors.where("sector is not null").select("index_symbol", "sector").distinct()
    last = members.groupBy("sector").agg(F.max("request_no").alias("request_no"))
    current = (members.join(last, ["sector", "request_no"]).join(sectors, "sector", "left_semi")
               .select("sector", "symbol").distinct())
    sizes = current.groupBy("sector").agg(F.count("*").alias("members"))
    returns = stocks.select("symbol", "time", simple_return("close", "pre_close").alias("r")).where("r is not null")
    average = current.join(returns, "symbol").groupBy("sector", "time").agg(
        F.count("*").alias("priced"), F.avg("r").alias("member_return"))
    bars = index_bars.select(F.col("symbol").alias("index_symbol"), F.col("time").cast("date").alias("time"),
                             simple_return("close", "prev_close").alias("index_return"))
    return (bars.join(sectors, "index_symbol").join(sizes, "sector", "left").join(average, ["sector", "time"], "left")
            .select("index_symbol", "sector", "time", "index_return", F.coalesce("members", F.lit(0)).alias("members"),
                    F.coalesce("priced", F.lit(0)).alias("priced"), "member_return"))
