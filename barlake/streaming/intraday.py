"""Intraday minute bars: stage responses as they stream in, write each trade date after its close.

A first query normalizes each micro-batch of ``1m`` responses and stages the
bars by trade date; overwriting a micro-batch's own folders makes a replay
harmless. It also notes which partitions the batch has bars for and when they
were fetched.

A second query follows these notes. It keeps a timer per ``(trade_date,
exchange)`` partition that runs out when the responses have passed the close of
the trade date. Then the partition is written once, from all its staged bars:
the highest request wins, then the later bar. A response that comes after
the close, even days later, rewrites only the partitions it has bars for. Both
queries keep their progress in checkpoints, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.text import compact_or_dashed_timestamp
from barlake.operators import apibars, payloads
from barlake.plans import lake
from barlake.session import path_exists
from barlake.streaming.landing import payload_stream

CLOSE = "15:00:00"
# Responses may be fetched in another order than they arrive by as much as this.
DISORDER = "10 minutes"
PARTITION = ["trade_date", "exchange"]
ARRIVAL_SCHEMA = "trade_date date, exchange string, fetched_at timestamp, closes_at timestamp, batch long"

STAGED_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("exchange", T.StringType()),
    T.StructField("time", T.StringType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.DoubleType()),
    T.StructField("amount", T.DoubleType()), T.StructField("bar_order", T.ArrayType(T.IntegerType())),
    T.StructField("request_no", T.LongType()), T.StructField("trade_date", T.DateType()),
    T.StructField("batch", T.LongType()),
])

FLUSHED_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("time", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("amount", T.DoubleType()),
    T.StructField("request_no", T.LongType()),
    T.StructField("trade_date", T.DateType()), T.StructField("exchange", T.StringType()),
])

OUTPUT_COLUMNS = ["symbol", "exchange", "time", "trade_date", "open", "high", "low", "close", "volume",
                  "amount", "request_no"]


# Responses that one task parses; each holds thousands of bars.
TASK_RESPONSES = 8


def dealt_responses(responses: DataFrame) -> DataFrame:
    """The responses of a micro-batch spread over tasks; a landed file alone would be parsed by one."""
    tasks = max(responses.sparkSession.sparkContext.defaultParallelism, math.ceil(responses.count() / TASK_RESPONSES))
    return responses.repartition(tasks, "request_no")


def stage_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Stage the bars of one micro-batch, then note the partitions they belong to."""
    spark, responses = batch.sparkSession, batch.filter(F.col("period") == "1m")
    bars = payloads.normalize_bars(payloads.locate_bar_objects(dealt_responses(responses)))
    rows = apibars.minute_bars_from_payloads(bars).withColumns({
        "trade_date": F.to_date(compact_or_dashed_timestamp("time")), "batch": F.lit(batch_id).cast("long")})
    (rows.select(*STAGED_SCHEMA.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_date", "batch").parquet(f"{root}/staging"))
    staged = read_staged(spark, root).where((F.col("batch") == batch_id) & F.col("trade_date").isNotNull() & (F.col("exchange") != ""))
    fetched = responses.select("request_no", "fetched_at")
    (staged.select(*PARTITION, "request_no").distinct().join(fetched, "request_no").groupBy(*PARTITION)
     .agg(F.max("fetched_at").cast("timestamp").alias("fetched_at"))
     .withColumn("closes_at", F.concat_ws(" ", "trade_date", F.lit(CLOSE)).cast("timestamp"))
     .withColumn("batch", F.lit(batch_id).cast("long"))
     .coalesce(1).write.mode("append").parquet(f"{root}/arrivals"))


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).option("basePath", f"{root}/staging").parquet(f"{root}/staging")


def _due(key: tuple, arrivals: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Report a partition when its timer runs out, and again for every arrival after that."""
    closed = state.hasTimedOut
    if not closed:
        closes = max(int(pdf["closes_ms"].max()) for pdf in arrivals)
        closed = (state.exists and state.get[0]) or closes <= state.getCurrentWatermarkMs()
        if not closed:
            state.setTimeoutTimestamp(closes)
    state.update((closed,))
    if closed:
        yield pd.DataFrame([key], columns=PARTITION)


def _newest(spark: SparkSession, root: str) -> DataFrame:
    """The last micro-batch that has bars of each partition."""
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{root}/arrivals").groupBy(*PARTITION).agg(F.max("batch").alias("batch"))


def write_partitions(spark: SparkSession, root: str, due: DataFrame) -> None:
    """Write the minute partitions listed in ``due`` from their staged bars, in one write, and log them."""
    # At most one row per exchange and trade date.
    partitions = due.select(*PARTITION).distinct().collect()
    if not partitions:
        return
    listed = spark.createDataFrame(partitions, "trade_date date, exchange string")
    # Noted before the staged bars are read, so that no later batch counts as written.
    listed = spark.createDataFrame(listed.join(_newest(spark, root), PARTITION).collect(), "trade_date date, exchange string, batch long")
    staged = read_staged(spark, root).where(F.col("trade_date").isin([p.trade_date for p in partitions]))
    rows = apibars.intraday_minute_rows(staged.join(listed, PARTITION, "left_semi"))
    lake.write_partitioned(rows.select(*FLUSHED_SCHEMA.names), f"{root}/minute_bars_1m", PARTITION, mode="dynamic")
    listed.withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/writes")


def flush_intraday(spark: SparkSession, source: str, root: str, files_per_batch: int = 1, last: bool = True) -> DataFrame:
    """Process all available responses, then return the flushed minute table.

    With ``last``, no more responses are expected today, so trade dates
    that are still open are written too. Without it they stay staged until
    responses fetched after their close arrive.
    """
    root = root.rstrip("/")

    def run(stream, name: str, process) -> None:
        (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoints/{name}")
         .trigger(availableNow=True).start().awaitTermination())

    run(payload_stream(spark, source, files_per_batch), "intraday", lambda batch, number: stage_batch(batch, number, root))
    if not path_exists(spark, f"{root}/arrivals"):
        return read_flushed(spark, root)
    # All notes at once: they are few rows, and each partition is then written once.
    arrivals = spark.readStream.schema(ARRIVAL_SCHEMA).parquet(f"{root}/arrivals")
    due = (arrivals.withWatermark("fetched_at", DISORDER).withColumn("closes_ms", F.unix_millis("closes_at"))
           .groupBy(*PARTITION)
           .applyInPandasWithState(_due, "trade_date date, exchange string", "closed boolean", "append", "EventTimeTimeout"))
    run(due, "close", lambda batch, _: write_partitions(spark, root, batch))
    if last:
        still_open = _newest(spark, root)
        if path_exists(spark, f"{root}/writes"):
            written = spark.read.parquet(f"{root}/writes").select(*PARTITION, F.col("batch").alias("held"))
            still_open = still_open.join(written, PARTITION, "left").groupBy(*PARTITION, "batch").agg(
                F.max("held").alias("held")).where("held is null or held < batch")
        write_partitions(spark, root, still_open)
    return read_flushed(spark, root)


def read_flushed(spark: SparkSession, root: str) -> DataFrame:
    """The flushed minute table; empty before the first flush."""
    path = f"{root.rstrip('/')}/minute_bars_1m"
    if not path_exists(spark, path):
        return spark.createDataFrame([], FLUSHED_SCHEMA).select(*OUTPUT_COLUMNS)
    return lake.read_partitioned(spark, path, FLUSHED_SCHEMA).select(*OUTPUT_COLUMNS)
