"""The JSON-lines lake of API bars, kept apart from the Parquet lake."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators import apibars

_DAILY_DIRS = {"exchange_dir": "exchange", "year_dir": "year", "month_dir": "month"}
_MINUTE_DIRS = {"trade_date_dir": "trade_date", "exchange_dir": "exchange"}


def _write(rows: DataFrame, dirs: dict[str, str], path: str) -> None:
    """Append JSON lines; every field present, nulls explicit. Appends never
    overwrite earlier files because Spark names each file uniquely."""
    line = F.to_json(F.struct(*apibars.JSONL_FIELDS), {"ignoreNullFields": "false"})
    out = rows.select(*[F.col(k).alias(v) for k, v in dirs.items()], line.alias("value"))
    out.write.mode("append").partitionBy(*dirs.values()).text(path)


def write_daily_jsonl(bars: DataFrame, json_root: str) -> None:
    """Append ``1d`` bars under ``exchange=E/year=YYYY/month=MM``."""
    _write(apibars.daily_jsonl_rows(bars), _DAILY_DIRS, f"{json_root.rstrip('/')}/daily_bars")


def write_minute_jsonl(bars: DataFrame, json_root: str) -> None:
    """Append ``1m`` bars under ``trade_date=D/exchange=E``."""
    _write(apibars.minute_jsonl_rows(bars), _MINUTE_DIRS, f"{json_root.rstrip('/')}/minute_bars_1m")


def routed_rows(bars: DataFrame) -> DataFrame:
    """Mixed-period bars routed by period; other periods are dropped."""
    d = apibars.daily_jsonl_rows(bars).select(
        F.lit("daily").alias("dataset"), "exchange_dir", "year_dir", "month_dir",
        F.lit(None).cast("string").alias("trade_date_dir"), *apibars.JSONL_FIELDS)
    m = apibars.minute_jsonl_rows(bars).select(
        F.lit("minute").alias("dataset"), "exchange_dir", F.lit(None).cast("string").alias("year_dir"),
        F.lit(None).cast("string").alias("month_dir"), "trade_date_dir", *apibars.JSONL_FIELDS)
    return d.unionByName(m)


def write_normalized_bars(bars: DataFrame, json_root: str) -> None:
    """Route normalized bars to both JSON lakes, reading the input once."""
    cached = bars.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_daily_jsonl(cached, json_root)
        write_minute_jsonl(cached, json_root)
    finally:
        cached.unpersist()
