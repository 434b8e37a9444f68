"""Continuous landing of vendor responses into the raw zone.

Responses arrive as Parquet files of ``bar_payloads`` rows in a landing
folder. A Structured Streaming query picks them up (oldest first), and each
micro-batch is written with dynamic partition overwrite keyed by
``(vendor, type, trade_date, batch_no)``. Progress lives in the query's
checkpoint, so a restart resumes after the last committed micro-batch; a
micro-batch replayed after a failure rewrites exactly the same batch folders,
so no payload is lost or landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barlake.plans import raw
from barlake.session import is_folder

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("request_no", T.LongType()), T.StructField("stock_codes", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.StringType()), T.StructField("end_date", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("adjust_type", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("payload", T.StringType()),
])


def payload_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Stream landed response files. ``source`` is a folder of files or one file."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if not is_folder(spark, source):
        folder, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def land_stream(spark: SparkSession, source: str, root: str, vendor: str,
                available_now: bool = True, files_per_batch: int = 1):
    """Run the landing query; with ``available_now`` it stops once caught up."""
    def land(batch: DataFrame, batch_id: int) -> None:
        raw.write_raw(raw.raw_rows(batch, vendor), root)

    writer = (payload_stream(spark, source, files_per_batch).writeStream
              .foreachBatch(land).option("checkpointLocation", f"{root.rstrip('/')}/_checkpoints/landing"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The landed raw zone."""
    return raw.read_raw(spark, root)
