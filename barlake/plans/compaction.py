"""Compaction: merge small files of lake partitions into few large sorted files, planned from the files' real sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.plans import lake

# Target file sizes: 128-512 MB for daily, 256 MB-1 GB for minute partitions.
DAILY_TARGET_BYTES = 256 * 1024 * 1024
MINUTE_TARGET_BYTES = 512 * 1024 * 1024
# Bytes of small partitions that one task rewrites.
TASK_BYTES = 16 * 1024 * 1024
# Files that each partition is cut into to have something to compact.
FRAGMENTS = 4

DAILY_SCHEMA = lake.schema_of(lake.DAILY_ARCHIVE_FIELDS, lake.MONTH_KEYS)
MINUTE_SCHEMA = lake.schema_of(lake.MINUTE_FIELDS + ["source"], lake.MINUTE_KEYS)


def fragmented_partitions(table: DataFrame, partition_cols: list[str], target_bytes: int) -> DataFrame:
    """Partitions with more files than their size calls for, their ``bytes`` and the number of ``files`` they should have."""
    files = (table.select(*partition_cols, "_metadata.file_path", "_metadata.file_size")
             .groupBy(*partition_cols, "file_path").agg(F.max("file_size").alias("bytes")))
    return (files.groupBy(*partition_cols).agg(F.count("*").alias("held"), F.sum("bytes").alias("bytes"))
            .withColumn("files", F.ceil(F.col("bytes") / target_bytes)).where("held > files").select(*partition_cols, "bytes", "files"))


def compact_table(spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str],
                  target_bytes: int, staging: str, sort_cols: tuple[str, ...] = ("symbol", "time")) -> None:
    """Rewrite the fragmented partitions of a table as files of about ``target_bytes``.

    A partition smaller than the target becomes one file sorted by
    ``sort_cols``; a larger one is split by ranges of the first of them over
    several tasks. Other partitions keep their files. The new files are written
    to ``staging`` first and then swapped in with dynamic overwrite, so readers
    see either the old or the new files of a partition; rows and the set of
    partitions never change.
    """
    staging = lake.run_folder(staging)
    table = lake.read_partitioned(spark, path, schema)
    fragmented_partitions(table, partition_cols, target_bytes).write.parquet(f"{staging}/plan")
    plan = spark.read.parquet(f"{staging}/plan")
    small, large = plan.where("files = 1"), plan.where("files > 1")
    held, cuts = small.agg(F.sum("bytes")).first()[0], large.agg(F.sum("files")).first()[0]

    def rewrite(rows: DataFrame, target: str) -> None:
        # Small partitions are many. They are dealt by hash, as ranges would send samples of each to the driver.
        if held:
            tasks = max(spark.sparkContext.defaultParallelism, math.ceil(held / TASK_BYTES))
            write(rows.join(F.broadcast(small), partition_cols).repartition(tasks, *partition_cols), target)
        if cuts:
            write(rows.join(F.broadcast(large), partition_cols).repartitionByRange(int(cuts), *partition_cols, sort_cols[0]), target)

    def write(rows: DataFrame, target: str) -> None:
        lake.write_partitioned(rows.select(*schema.names), target, partition_cols, sort_cols=sort_cols, cluster_cols=[])

    if not (held or cuts):
        return
    rewrite(table, f"{staging}/rows")
    rewrite(lake.read_partitioned(spark, f"{staging}/rows", schema), path)


def compact_lakes(spark: SparkSession, daily_rows: DataFrame, minute_rows: DataFrame, root: str) -> DataFrame:
    """Write both lakes as many small files, compact them, and return their rows."""
    root = root.rstrip("/")
    dpath, mpath = lake.table_path(root, "daily_bars"), lake.table_path(root, "minute_bars_1m")
    dcols = [f.name for f in DAILY_SCHEMA.fields]
    mcols = [f.name for f in MINUTE_SCHEMA.fields]
    # Deliberately fragmented writes: several small files per partition, cut by symbol.
    fragment = F.pmod(F.hash("symbol"), F.lit(FRAGMENTS))
    for rows, cols, keys, path in ((daily_rows, dcols, lake.MONTH_KEYS, dpath),
                                   (minute_rows, mcols, lake.MINUTE_KEYS, mpath)):
        (rows.select(*cols).repartition(*keys, fragment).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*keys).parquet(path))
    compact_table(spark, dpath, DAILY_SCHEMA, lake.MONTH_KEYS, DAILY_TARGET_BYTES, f"{root}/staging/daily")
    compact_table(spark, mpath, MINUTE_SCHEMA, lake.MINUTE_KEYS, MINUTE_TARGET_BYTES, f"{root}/staging/minute")
    d = lake.read_partitioned(spark, dpath, DAILY_SCHEMA).select(
        F.lit("daily").alias("dataset"),
        F.concat(F.lit("exchange="), "exchange", F.lit("/year="), "year", F.lit("/month="), "month")
        .alias("partition_key"), "symbol", "time", "close", "volume")
    m = lake.read_partitioned(spark, mpath, MINUTE_SCHEMA).select(
        F.lit("minute").alias("dataset"),
        F.concat(F.lit("trade_date="), "trade_date", F.lit("/exchange="), "exchange").alias("partition_key"),
        "symbol", "time", "close", "volume")
    return d.unionByName(m)

