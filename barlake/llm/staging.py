"""Cutting lineage with reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.session import work_root


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    The folder is the one the session names in ``spark.checkpoint.dir``; a
    local session without it gets a folder of its own.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or work_root(spark) + "/checkpoints")
    return df.checkpoint()
