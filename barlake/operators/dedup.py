"""Deduplication and write-layout operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Rows that one task sorts or groups; about 100 MB of minute bars.
TASK_ROWS = 250_000


def tasks_for(table: DataFrame) -> int:
    """Number of tasks that keeps each near ``TASK_ROWS`` rows of a stored table, whose files know their row counts."""
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / TASK_ROWS))


def last_per_key(df: DataFrame, keys: list[str], order: list[str], tasks: int | None = None) -> DataFrame:
    """Keep the whole last row per key in input order, nulls included.

    Written as ``max_by`` aggregation rather than a window: Spark aggregates
    partially before the shuffle, so repeated copies of a hot key collapse
    on the map side instead of landing in one task. ``order`` must identify
    rows uniquely within a key (it is the input position).

    With ``tasks`` the rows are dealt by key over that many tasks first, so that
    the memory of a task stays the same however large the input is. That
    is for tables with few rows per key.
    """
    if tasks:
        df = df.repartition(tasks, *keys)
    values = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("_last"))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"_last.{c}") for c in values]).select(*df.columns)


def last_in_slices(df: DataFrame, slices: list[str], key: str, order: list[str], tasks: int | None = None) -> DataFrame:
    """The last row per slice and ``key``, as :func:`last_per_key` keeps it, numbered from 1 by ``key`` in ``rank``.

    The rows of a slice, such as the minutes of one symbol and day, are sorted
    once for both steps. With ``tasks`` the slices are dealt over that many tasks.
    """
    if tasks:
        df = df.repartition(tasks, *slices)
    rows = Window.partitionBy(*slices)
    following = F.lead(key).over(rows.orderBy(key, *order))
    last = df.withColumn("_following", following).where(f"_following is null or _following <> {key}").drop("_following")
    return last.withColumn("rank", F.row_number().over(rows.orderBy(key)))


def slices_past_block(ranked: DataFrame, group: list[str], slice_key: str, block: int) -> DataFrame:
    """Slices of a group that reach beyond its first ``block`` rows, with the number of rows ``before`` them.

    ``ranked`` numbers the rows of every slice from 1 in ``rank``. Groups of at most ``block`` rows have no such slice.
    """
    if block <= 0:
        raise ValueError("block size must be positive")
    sizes = ranked.groupBy(*group, slice_key).agg(F.max("rank").cast("bigint").alias("_size"))
    earlier = Window.partitionBy(*group).orderBy(slice_key).rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    return placed.where(F.col("before") + F.col("_size") > block).drop("_size")


def number_in_blocks(ranked: DataFrame, past: DataFrame, block: int, out: str = "part") -> DataFrame:
    """Number rows in blocks of ``block`` within each group, in the order of slice and ``rank``.

    Equivalent to ``(row_number() over (partition by group order by slice, key) - 1)
    div block`` but without sorting a whole group in one task. ``past`` comes from
    :func:`slices_past_block`; all other rows are in block 0. It is small unless most
    groups are large, and once stored its size is known, so that Spark can send it to the rows.
    """
    keys = [c for c in past.columns if c != "before"]
    number = F.floor((F.col("before") + F.col("rank") - 1) / F.lit(block))
    return ranked.join(past, keys, "left").select(
        *[c for c in ranked.columns if c != "rank"], F.coalesce(number, F.lit(0)).cast("int").alias(out))
