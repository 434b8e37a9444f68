"""Storing jobs return exactly the rows they computed, and lay them out by partition."""

import glob

import pytest

from barlake.plans import jobs, tables
from conftest import data_dir


@pytest.mark.parametrize("name, table, keys", [
    ("import_index_csv", "index_daily_bars", ["exchange", "year", "month"]),
    ("import_daily_archives_replace", "daily_bars", ["exchange", "year", "month"]),
    ("curate_minute_bars", "minute_bars_1m", ["trade_date", "exchange"]),
    ("resample_minute_5m", "minute_bars_5m", ["trade_date", "exchange"]),
])
def test_stored_rows_are_the_computed_rows(spark, scratch, name, table, keys):
    root = spark.conf.get("barlake.work.root")
    spark.conf.set("barlake.work.root", scratch)
    try:
        want = getattr(jobs, name)(spark, data_dir())
        got = getattr(tables, name)(spark, data_dir())
        assert got.dtypes == want.dtypes
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
    finally:
        spark.conf.set("barlake.work.root", root)
    levels = "/".join(f"{k}=*" for k in keys)
    assert glob.glob(f"{scratch}/lakes/run-*/curated/{table}/{levels}/*.parquet")


def test_appended_state_is_returned(spark):
    got = tables.quarantine_rejected_rows(spark, data_dir())
    want = jobs.quarantine_rejected_rows(spark, data_dir())
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
