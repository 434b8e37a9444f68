"""Imports and syncs must never erase what others stored."""

import os
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from barlake.plans import imports, lake, sync
from barlake.sources.files import list_files

# Archive lines and vendor responses made up for these tests.
HEADER = "代码,时间,开,高,低,收,因子,量,额,换手,停牌"


def _zip(folder, name, rows):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with zipfile.ZipFile(f"{folder}/{name}", "w") as archive:
        archive.writestr("x.csv", "\n".join([HEADER, *rows]) + "\n")


def _minute(symbol, close):
    return f"{symbol},2024-01-02 09:31:00,1,1,1,{close},1,100,100,0.1,0"


def _response(number, close, end="20240131"):
    payload = '{"data": {"600123.SH": [{"time": "20240102", "open": 1, "high": 1, "low": 1, "close": %s, "volume": 5}]}}'
    return (number, ["600123.SH"], "20240101", end, "1d", "none", None, payload % close)


def _fetched(spark, *rows):
    return spark.createDataFrame(rows, sync.FETCHED_SCHEMA)


def test_archives_with_colliding_names_keep_their_rows_over_several_imports(spark, scratch):
    root, inbox = scratch + "/lake", scratch + "/in"
    stored = lambda: {(r.symbol, r.close) for r in lake.read_partitioned(
        spark, lake.table_path(root, "minute_bars_1m"), imports.MINUTE_SCHEMA).collect()}
    _zip(inbox, "分钟/一月.zip", [_minute("600001.SH", 1)])
    imports.import_minute_folder(spark, inbox, root)
    _zip(inbox, "分钟/二月.zip", [_minute("600002.SH", 2)])
    imports.import_minute_folder(spark, inbox, root)
    assert stored() == {("600001.SH", 1.0), ("600002.SH", 2.0)}
    _zip(inbox, "分钟/一月.zip", [_minute("600001.SH", 3), _minute("600003.SH", 3)])
    imports.import_minute_folder(spark, inbox, root)
    assert stored() == {("600001.SH", 3.0), ("600003.SH", 3.0), ("600002.SH", 2.0)}


def test_archives_without_lines_are_recorded(spark, scratch):
    _zip(scratch + "/in", "a/full.zip", [_minute("600001.SH", 1)])
    with zipfile.ZipFile(scratch + "/in/a/empty.zip", "w"):
        pass
    imports.import_minute_folder(spark, scratch + "/in", scratch + "/lake")
    recorded = spark.read.text(imports.manifest_path(scratch + "/lake")).collect()
    assert {r.value.split("\t")[0] for r in recorded} == {"a/full.zip", "a/empty.zip"}


def test_both_daily_layouts_survive_each_other(spark, scratch):
    fields = "600123.SH,2024-01-03,1,1,1,9,100,777,2.5,1,1,1,1,0.1,0.1,0.1,0,0"
    lines = spark.createDataFrame([("a.zip", 1, "x.csv", i, line) for i, line in enumerate(["header" + "," * 17, fields])],
                                  "archive_path string, archive_bytes long, entry_name string, line_no int, line string")
    lines = lines.withColumn("modified_at", F.lit("2024-02-01 00:00:00").cast("timestamp_ntz"))
    for _ in range(2):
        imports.import_daily_lines(spark, lines, scratch)
        sync.sync_daily(spark, _fetched(spark, _response(1, 4)), scratch)
    rows = {r.source: r for r in lake.read_daily_bars(spark, scratch).collect()}
    assert (rows["zip"].turnover, rows["zip"].factor, rows["zip"].close) == (777.0, 2.5, 9.0)
    assert rows["api"].close == 4.0 and len(rows) == 2


def test_a_later_sync_wins_also_with_lower_request_numbers(spark, scratch):
    sync.sync_daily(spark, _fetched(spark, _response(24, 1)), scratch)
    sync.sync_daily(spark, _fetched(spark, _response(1, 2)), scratch)
    assert [r.close for r in lake.read_daily_bars(spark, scratch).collect()] == [2.0]


def test_relative_paths_start_after_the_root(spark, scratch):
    _zip(scratch + "/in", "main/in/a.zip", [])
    assert [r.rel_path for r in list_files(spark, scratch + "/in", "zip", recursive=True).collect()] == ["main/in/a.zip"]


def test_a_month_with_bad_bars_is_not_published(spark, scratch):
    def lines(archive, bars):
        header = [(archive, 1, datetime(2024, 3, 1), "x.csv", 0, "header" + "," * 17)]
        return header + [(archive, 1, datetime(2024, 3, 1), "x.csv", n, f"600001.SH,{day},5,{high},4,{close},10,50,1,5,5,9,1,0,0,0,0,0")
                         for n, (day, high, close) in enumerate(bars, 1)]

    def publish(*bars):
        df = spark.createDataFrame(lines("a.zip", bars), "archive_path string, archive_bytes long, modified_at timestamp_ntz, "
                                                         "entry_name string, line_no int, line string")
        log = imports.publish_checked_lines(spark, df, scratch, "2024-03-02 00:00:00").collect()
        held = {r.time: r.close for r in lake.read_daily_bars(spark, scratch).collect()}
        return {r.partition_key[-8:]: (r.bars, r.bad_bars, r.row_count, r.status, r.error_message is None) for r in log}, held

    log, held = publish(("2024-01-02", 6, 5), ("2024-02-01", 6, 5))
    assert log == {"month=01": (1, 0, 1, "ok", True), "month=02": (1, 0, 1, "ok", True)}
    log, held = publish(("2024-01-02", 1, 7), ("2024-01-03", 6, 5), ("2024-02-02", 6, 5))
    # A close above the high, and a previous close that differs from it on the next day.
    assert log == {"month=01": (2, 2, 0, "failed", False), "month=02": (1, 0, 1, "ok", True)}
    assert held == {"2024-01-02": 5.0, "2024-02-01": 5.0, "2024-02-02": 5.0}
    entries = spark.read.parquet(f"{scratch}/meta/ingestion_log").groupBy("status").count().collect()
    assert dict(map(tuple, entries)) == {"ok": 3, "failed": 1}
