"""The lake: partitioned Parquet tables, their writers and pruned readers.

Layout (Hive-style ``key=value`` folders under one root):

- ``curated/daily_bars/exchange=E/year=YYYY/month=MM`` (archive layout)
- ``curated/api_daily_bars/exchange=E/year=YYYY/month=MM`` (API layout)
- ``curated/index_daily_bars/exchange=E/year=YYYY/month=MM``
- ``curated/minute_bars_1m/trade_date=D/exchange=E/source=ID``
- ``raw/vendor=V/type=T/trade_date=D/batch_no=N``
- ``meta/...`` for manifests, watermarks and the ingestion log

Partition values stay zero-padded strings. Writers cluster rows by
partition and sort by ``(symbol, time)`` so row-group statistics let readers
skip data; readers always pass an explicit schema so that ``month=03`` stays
the string ``'03'`` and mixed layouts read under one superset schema.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators.dedup import last_per_key
from barlake.session import exclusive, path_exists

PARQUET_OPTIONS = {"compression": "snappy", "parquet.block.row.count.limit": "131072"}

DAILY_ARCHIVE_FIELDS = ["symbol", "time", "open", "high", "low", "close", "volume", "turnover", "factor",
                        "prev_close", "avg_price", "high_limit", "low_limit", "turnover_rate", "amp_rate",
                        "quote_rate", "is_paused", "is_st"]
DAILY_API_FIELDS = ["symbol", "exchange", "time", "open", "high", "low", "close", "volume", "amount",
                    "settle", "openInterest"]
INDEX_FIELDS = ["symbol", "exchange", "time", "open", "high", "low", "close", "volume", "turnover",
                "prev_close"]
MINUTE_FIELDS = ["symbol", "exchange", "time", "trade_date", "open", "high", "low", "close", "factor",
                 "volume", "turnover", "turnover_rate", "is_paused"]

MONTH_KEYS = ["exchange", "year", "month"]
MINUTE_KEYS = ["trade_date", "exchange", "source"]

_STRINGS = {"symbol", "exchange", "time", "trade_date", "year", "month", "source"}


def schema_of(fields: list[str], partition_cols: list[str]) -> T.StructType:
    """Explicit schema: strings for keys and times, doubles for measures."""
    cols = [c for c in fields if c not in partition_cols] + partition_cols
    return T.StructType([T.StructField(c, T.StringType() if c in _STRINGS else T.DoubleType())
                         for c in cols])


DAILY_SUPERSET = schema_of(
    DAILY_ARCHIVE_FIELDS + [c for c in DAILY_API_FIELDS if c not in DAILY_ARCHIVE_FIELDS], MONTH_KEYS)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], mode: str = "dynamic",
                      sort_cols: tuple[str, ...] = ("symbol", "time"), max_records: int | None = None,
                      cluster_cols: list[str] | None = None, fmt: str = "parquet", by_symbol: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    ``mode``: ``dynamic`` replaces only the partitions present in ``df``,
    ``overwrite`` replaces the whole table, ``append`` adds files. Rows are
    clustered by ``cluster_cols`` (default: the partition columns) so each
    partition is written by one task, then sorted by partition and
    ``sort_cols``. ``by_symbol`` cuts the rows into tasks by ranges of
    partition and symbol instead: a large partition is written by as many tasks
    as its size calls for, and each symbol of it stands in one file, whose
    statistics let readers of single symbols skip the others.
    """
    cluster = cluster_cols if cluster_cols is not None else partition_cols
    if by_symbol:
        data = df.repartitionByRange(*cluster, "symbol")
    else:
        data = df.repartition(*cluster) if cluster else df
    data = data.sortWithinPartitions(*partition_cols, *sort_cols)
    w = data.write.format(fmt).partitionBy(*partition_cols)
    if fmt == "parquet":
        w = w.options(**PARQUET_OPTIONS)
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    if mode == "dynamic":
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        w = w.mode("overwrite").option("partitionOverwriteMode", "static")
    elif mode == "append":
        w = w.mode("append")
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    w.save(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with an explicit schema (partition columns last)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def run_folder(base: str) -> str:
    """A folder under ``base`` that no earlier run used (for staging)."""
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:16]}"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/curated/{table}"


def month_filter(start: str | None, end: str | None) -> F.Column:
    """Predicate on ``year``/``month`` partition columns covering [start, end].

    ``start``/``end`` are ``YYYY-MM-DD``; expressing the range on the
    partition columns lets Spark prune folders before reading any file.
    """
    ym = F.concat(F.col("year"), F.lit("-"), F.col("month"))
    cond = F.lit(True)
    if start:
        cond = cond & (ym >= start[:7])
    if end:
        cond = cond & (ym <= end[:7])
    return cond


def read_bars(spark: SparkSession, root: str, table: str, schema: T.StructType,
              symbols: DataFrame | None = None, exchange: str | None = None,
              start: str | None = None, end: str | None = None, time_col: str = "time") -> DataFrame:
    """Range read of a month-partitioned bar table (single symbol to whole market).

    The date range is applied both to the partition columns (pruning) and
    to the time column (exactness).
    """
    df = read_partitioned(spark, table_path(root, table), schema)
    df = df.filter(month_filter(start, end))
    if exchange:
        df = df.filter(F.col("exchange") == exchange)
    if start:
        df = df.filter(F.col(time_col) >= F.lit(start).cast(df.schema[time_col].dataType))
    if end:
        df = df.filter(F.col(time_col) <= F.lit(end).cast(df.schema[time_col].dataType))
    if symbols is not None:
        df = df.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return df


def read_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily bars of both layouts under one schema; ``source`` is ``zip`` or ``api``.

    The layouts are kept in tables of their own, so that writing one never
    touches the rows or columns of the other.
    """
    tables = [("zip", "daily_bars", DAILY_ARCHIVE_FIELDS), ("api", "api_daily_bars", DAILY_API_FIELDS)]
    out = spark.createDataFrame([], DAILY_SUPERSET).withColumn("source", F.lit(None).cast("string"))
    for source, table, fields in tables:
        path = table_path(root, table)
        if path_exists(spark, path):
            rows = read_partitioned(spark, path, schema_of(fields, MONTH_KEYS))
            out = out.unionByName(rows.withColumn("source", F.lit(source)), allowMissingColumns=True)
    return out


def lock_path(path: str) -> str:
    """Lock file of the table at ``path``, beside its folder."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name}.lock"


def file_state(stored: DataFrame | None) -> tuple | None:
    """Number and hash of the files that hold ``stored``; every write gives its files new names."""
    if stored is None:
        return None
    files = stored.select("_metadata.file_path").distinct()
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64("file_path").cast("decimal(38,0)"))).first())


def merge_into_partitions(spark: SparkSession, updates: DataFrame, path: str, schema: T.StructType,
                          keys: list[str], partition_cols: list[str], staging: str,
                          order: list[str] | None = None) -> DataFrame:
    """Idempotent merge of ``updates`` into the partitions they touch.

    The updates are staged once as a table (a fresh folder under
    ``staging``); the set of partition values they touch is read from it
    (one row per partition, bounded by the calendar) and turned into a
    partition filter, so only those stored partitions are read. Stored rows
    rank before all new rows, the last row per key is kept, the merged
    partitions are staged again and swapped in with dynamic overwrite;
    untouched partitions keep their files. ``order`` ranks rows within
    ``updates`` (default: as given, which requires unique keys). Returns the
    merged rows as written.

    Merges of several runs into one table are safe: the swap holds the table's lock, and
    when the files of a touched partition are no longer those that were merged, the
    merge starts again from the new ones.
    """
    data_cols = [f.name for f in schema.fields]
    order = order or []
    run = run_folder(staging)
    upd_cols = [F.col(c) for c in data_cols] + [F.col(c).alias(f"_o_{c}") for c in order]
    updates.select(*upd_cols).write.parquet(f"{run}/updates")
    upd = spark.read.parquet(f"{run}/updates").withColumn("_prio", F.lit(1))
    order_cols = ["_prio"] + [f"_o_{c}" for c in order]
    touched = [tuple(r) for r in upd.select(*partition_cols).distinct().collect()]
    key = F.concat_ws("\u0001", *[F.col(c) for c in partition_cols])
    wanted = ["\u0001".join("" if v is None else str(v) for v in t) for t in touched]

    def stored_rows() -> DataFrame | None:
        return read_partitioned(spark, path, schema).filter(key.isin(wanted)) if touched and path_exists(spark, path) else None

    for attempt in itertools.count():
        stored = stored_rows()
        state = file_state(stored)
        both = upd
        if stored is not None:
            both = stored.select(
                *data_cols, *[F.lit(None).cast(upd.schema[f"_o_{c}"].dataType).alias(f"_o_{c}") for c in order],
                F.lit(0).alias("_prio")).unionByName(upd)
        merged = last_per_key(both, keys, order_cols).drop(*order_cols)
        target = f"{run}/merged-{attempt}"
        try:
            write_partitioned(merged, target, partition_cols, mode="overwrite")
        except Exception:
            if file_state(stored_rows()) == state:
                raise
            continue  # files were replaced while they were read
        staged = read_partitioned(spark, target, schema)
        with exclusive(spark, lock_path(path)):
            if file_state(stored_rows()) == state:
                write_partitioned(staged, path, partition_cols, mode="dynamic")
                return staged
