"""The raw zone: every vendor response archived as received, and replay from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import apibars, payloads
from barlake.plans import lake
from barlake.plans.curated import with_partition_keys
from barlake.session import path_exists

API_MINUTE_FIELDS = ["symbol", "exchange", "time", "trade_date", "open", "high", "low", "close", "volume", "amount"]
RAW_KEYS = ["vendor", "type", "trade_date", "batch_no"]
RAW_SCHEMA = T.StructType([
    T.StructField("payload", T.StringType()), T.StructField("vendor", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("trade_date", T.StringType()),
    T.StructField("batch_no", T.LongType()),
])


def raw_rows(bar_payloads: DataFrame, vendor: str) -> DataFrame:
    """Raw-zone rows of non-null responses: vendor, type, trade date, batch, payload.

    ``type`` is 'daily' for ``1d`` requests and 'minute' for ``1m``; the
    trade date is the request's end date; the payload text is unchanged.
    """
    p = bar_payloads.filter(F.col("payload").isNotNull())
    kind = F.when(F.col("period") == "1d", F.lit("daily")).when(F.col("period") == "1m", F.lit("minute"))
    day = F.date_format(F.to_date("end_date", "yyyyMMdd"), "yyyy-MM-dd")
    return p.select(F.lit(vendor).alias("vendor"), kind.alias("type"), day.alias("trade_date"),
                    F.col("request_no").alias("batch_no"), "payload")


def write_raw(rows: DataFrame, root: str) -> None:
    """Land raw rows under ``raw/vendor=V/type=T/trade_date=D/batch_no=N``.

    Each batch has its own folder, so landing a batch again replaces exactly
    that batch (dynamic partition overwrite) and nothing else. Payload text
    is written as plain text lines, byte for byte.
    """
    path = f"{root.rstrip('/')}/raw"
    (rows.repartition(*[F.col(c) for c in RAW_KEYS]).select("payload", *RAW_KEYS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*RAW_KEYS).parquet(path))


def read_raw(spark: SparkSession, root: str, vendor: str | None = None, kind: str | None = None,
             start: str | None = None, end: str | None = None) -> DataFrame:
    """Read the raw zone, pruned to the vendor, type and trade dates asked for."""
    df = spark.read.schema(RAW_SCHEMA).option("basePath", f"{root.rstrip('/')}/raw") \
        .parquet(f"{root.rstrip('/')}/raw")
    if vendor:
        df = df.filter(F.col("vendor") == vendor)
    if kind:
        df = df.filter(F.col("type") == kind)
    if start:
        df = df.filter(F.col("trade_date") >= start)
    if end:
        df = df.filter(F.col("trade_date") <= end)
    return df.select("vendor", "type", "trade_date", "batch_no", "payload")


def last_batch(spark: SparkSession, root: str, vendor: str) -> int:
    """The greatest batch number landed for a vendor; 0 before the first."""
    if not path_exists(spark, f"{root.rstrip('/')}/raw"):
        return 0
    return read_raw(spark, root, vendor=vendor).agg(F.max("batch_no")).first()[0] or 0


def replay_raw(spark: SparkSession, root: str, vendor: str, start: str, end: str) -> DataFrame:
    """Rebuild the daily and minute bars of the chosen trade dates from raw payloads only; other periods are left out.

    The bars are merged into ``api_daily_bars`` and ``api_minute_bars_1m``, where
    only the partitions that they touch are rewritten. Returns the rebuilt rows
    of both tables.
    """
    root = root.rstrip("/")
    raw = read_raw(spark, root, vendor=vendor, start=start, end=end)
    as_payloads = raw.select(
        F.col("batch_no").alias("request_no"),
        F.when(F.col("type") == "daily", F.lit("1d")).when(F.col("type") == "minute", F.lit("1m")).alias("period"),
        "payload").filter(F.col("period").isNotNull())
    run = lake.run_folder(f"{root}/staging/replay")
    payloads.normalize_bars(payloads.locate_bar_objects(as_payloads)).write.parquet(f"{run}/bars")
    bars = spark.read.parquet(f"{run}/bars")
    minutes = apibars.intraday_minute_rows(apibars.minute_bars_from_payloads(bars))
    rebuilt = [
        ("daily", "api_daily_bars", with_partition_keys(apibars.sync_daily_rows(bars), "daily"), lake.DAILY_API_FIELDS, lake.MONTH_KEYS),
        ("minute", "api_minute_bars_1m", minutes.withColumns({
            "time": F.date_format("time", "yyyy-MM-dd HH:mm:ss"), "trade_date": F.col("trade_date").cast("string")}),
         API_MINUTE_FIELDS, ["trade_date", "exchange"])]
    out = []
    for name, table, rows, fields, keys in rebuilt:
        schema = lake.schema_of(fields, keys)
        rows.select(*schema.names).write.parquet(f"{run}/{name}")
        rows = spark.read.schema(schema).parquet(f"{run}/{name}")
        lake.merge_into_partitions(spark, rows, lake.table_path(root, table), schema, ["symbol", "time"], keys, f"{run}/merge")
        out.append(rows.select(F.lit(name).alias("dataset"), "symbol", "exchange", "time", "open", "high", "low", "close",
                               "volume", "amount"))
    return out[0].unionByName(out[1])
