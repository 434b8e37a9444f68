import os
import tracemalloc
import time
import zipfile

from pyspark.sql import functions as F

from barlake.operators import imports
from barlake.plans import lake
from barlake.plans import imports as pipelines
from barlake.plans.backfill import backfill_daily
from barlake.plans.compaction import compact_lakes, compact_table
from barlake.sources.files import csv_lines, list_files, text_lines, zip_lines
from barlake.sources.tables import read_table
from conftest import data_dir


def _write_archives(lines_df, folder):
    """Rebuild the ZIP archives described by a line table under ``folder``."""
    archives = {}
    for r in lines_df.orderBy("archive_path", "entry_name", "line_no").collect():
        archives.setdefault(r["archive_path"], {}).setdefault(r["entry_name"], []).append(r["line"])
    for path, entries in archives.items():
        full = os.path.join(folder, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with zipfile.ZipFile(full, "w") as zf:
            for name, lines in entries.items():
                zf.writestr(name, "\n".join(lines) + "\n")
    return sorted(archives)


def test_zip_source_round_trip(spark, scratch):
    lines = read_table(spark, data_dir(), "minute_zip_lines")
    paths = _write_archives(lines, scratch + "/in")
    files = list_files(spark, scratch + "/in", "zip", recursive=True)
    assert sorted(r["rel_path"] for r in files.collect()) == paths
    got = zip_lines(spark, files).select("archive_path", "entry_name", "line_no", "line")
    want = lines.select("archive_path", "entry_name", "line_no", "line")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_zip_source_over_a_chosen_number_of_tasks(spark, scratch):
    lines = read_table(spark, data_dir(), "daily_zip_lines")
    _write_archives(lines, scratch + "/in")
    files = list_files(spark, scratch + "/in", "zip", recursive=True)
    got = zip_lines(spark, files, tasks=5).select("archive_path", "entry_name", "line_no", "line")
    want = lines.select("archive_path", "entry_name", "line_no", "line")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_entries_are_read_as_streams(scratch):
    line = "600001.SH,日期,中\r\n".encode()
    with zipfile.ZipFile(scratch + "/a.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        with archive.open("large.csv", "w") as entry:
            for _ in range(60):
                entry.write(line * 20_000)
    with zipfile.ZipFile(scratch + "/a.zip") as archive, archive.open("large.csv") as entry:
        tracemalloc.start()
        rows = sum(text == "600001.SH,日期,中\r" for _, text in text_lines(entry))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert rows == 1_200_000 and peak < 1_000_000


def test_lines_of_csv_files(spark, scratch):
    texts = {"a.csv": b"x\n\ny", "b.CSV": b"", "c.csv": b"\xff,\xe4\xb8\xad\n", "d.csv": b"\n"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(text)
    rows = csv_lines(spark, list_files(spark, scratch, "csv")).collect()
    assert sorted((r.file_path, r.line_no, r.line) for r in rows) == [
        ("a.csv", 0, "x"), ("a.csv", 1, ""), ("a.csv", 2, "y"), ("c.csv", 0, "\ufffd,中"), ("d.csv", 0, "")]


def test_minute_folder_import_is_resumable(spark, scratch):
    lines = read_table(spark, data_dir(), "minute_zip_lines")
    _write_archives(lines, scratch + "/in")
    root = scratch + "/lake"
    first = pipelines.import_minute_folder(spark, scratch + "/in", root, part_rows=100)
    assert first.filter("skipped").count() == 0
    table = lake.read_partitioned(spark, lake.table_path(root, "minute_bars_1m"), pipelines.MINUTE_SCHEMA)
    n = table.count()
    assert n == first.agg(F.sum("written")).first()[0] > 0
    # Part files hold at most part_rows rows.
    for dirpath, _, names in os.walk(lake.table_path(root, "minute_bars_1m")):
        for name in names:
            if name.endswith(".parquet"):
                assert spark.read.parquet(os.path.join(dirpath, name)).count() <= 100
    # A rerun skips every recorded archive and writes nothing.
    second = pipelines.import_minute_folder(spark, scratch + "/in", root, part_rows=100)
    assert second.filter(~F.col("skipped")).count() == 0
    # A changed archive (new mtime) is imported again; rows stay deduplicated per archive.
    target = sorted(os.listdir(scratch + "/in/minute"))[0]
    some = [os.path.join(dp, f) for dp, _, fs in os.walk(scratch + "/in/minute/" + target) for f in fs][0]
    later = time.time() + 3600
    os.utime(some, (later, later))
    third = pipelines.import_minute_folder(spark, scratch + "/in", root, part_rows=100)
    assert third.filter(~F.col("skipped")).count() == 1
    table = lake.read_partitioned(spark, lake.table_path(root, "minute_bars_1m"), pipelines.MINUTE_SCHEMA)
    assert table.count() == n


def test_daily_merge_write_layout_and_idempotence(spark, scratch):
    lines = read_table(spark, data_dir(), "daily_zip_lines")
    root = scratch + "/lake"
    pipelines.import_daily_lines(spark, lines, root)
    path = lake.table_path(root, "daily_bars")
    dirs = {os.path.relpath(dp, path) for dp, _, fs in os.walk(path) if any(f.endswith(".parquet") for f in fs)}
    assert all(d.count("/") == 2 and d.startswith("exchange=") for d in dirs)
    table = lake.read_partitioned(spark, path, pipelines.DAILY_SCHEMA)
    first = sorted(tuple(r) for r in table.select("symbol", "time", "close").collect())
    pipelines.import_daily_lines(spark, lines, root)
    again = lake.read_partitioned(spark, path, pipelines.DAILY_SCHEMA)
    assert sorted(tuple(r) for r in again.select("symbol", "time", "close").collect()) == first
    assert len(first) == imports.merge_daily_archives(lines).count()
    # Rows within each file are sorted by symbol, then time.
    one = [os.path.join(dp, f) for dp, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")][0]
    keys = [(r[0], r[1]) for r in spark.read.parquet(one).select("symbol", "time").collect()]
    assert keys == sorted(keys)


def test_range_read_prunes_partitions(spark, scratch):
    lines = read_table(spark, data_dir(), "daily_zip_lines")
    root = scratch + "/lake"
    pipelines.import_daily_lines(spark, lines, root)
    df = lake.read_bars(spark, root, "daily_bars", pipelines.DAILY_SCHEMA, start="2024-03-01", end="2024-03-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert all(r["time"].startswith("2024-03") for r in df.collect())


def test_backfill_is_idempotent(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "daily_zip_lines")
    out1 = backfill_daily(spark, lines, scratch + "/bf")
    rows1 = sorted(tuple(r) for r in out1.select("symbol", "time", "close", "from_update").collect())
    out2 = backfill_daily(spark, lines, scratch + "/bf")
    rows2 = sorted(tuple(r) for r in out2.select("symbol", "time", "close", "from_update").collect())
    assert rows1 == rows2 and any(r[3] for r in rows1)


def test_compaction_rewrites_only_fragmented_partitions(spark, scratch):
    # Prices made up for the test; the first exchange is large and cut into small files, the second is one file already.
    schema = lake.schema_of(["symbol", "time", "close"], ["exchange"])
    bars = spark.range(40_000).selectExpr("concat('60', lpad(id % 500, 4, '0')) as symbol", "cast(id as string) as time",
                                          "rand(3) as close", "if(id % 10 = 0, 'SZ', 'SH') as exchange")
    path = scratch + "/bars"
    bars.where("exchange = 'SH'").repartition(12).write.partitionBy("exchange").parquet(path)
    bars.where("exchange = 'SZ'").coalesce(1).write.mode("append").partitionBy("exchange").parquet(path)
    before = sorted(os.listdir(f"{path}/exchange=SZ"))
    rows = lambda: {tuple(r) for r in lake.read_partitioned(spark, path, schema).collect()}
    held = rows()
    compact_table(spark, path, schema, ["exchange"], 150_000, scratch + "/staging")
    assert rows() == held and sorted(os.listdir(f"{path}/exchange=SZ")) == before
    files = (lake.read_partitioned(spark, path, schema).where("exchange = 'SH'")
             .groupBy(F.col("_metadata.file_path")).agg(F.min("symbol").alias("low"), F.max("symbol").alias("high")).orderBy("low").collect())
    assert 1 < len(files) < 12 and all(a.high < b.low for a, b in zip(files, files[1:]))


def test_compaction_keeps_rows(spark, scratch):
    daily = imports.merge_daily_archives(read_table(spark, data_dir(), "daily_zip_lines"))
    minute = imports.import_minute_rows(read_table(spark, data_dir(), "minute_zip_lines"),
                                        read_table(spark, data_dir(), "zip_manifest_lines"))
    out = compact_lakes(spark, daily, minute, scratch + "/c")
    assert out.filter("dataset = 'daily'").count() == daily.count()
    assert out.filter("dataset = 'minute'").count() == minute.count()
    mpath = lake.table_path(scratch + "/c", "minute_bars_1m")
    for dp, _, fs in os.walk(mpath):
        assert len([f for f in fs if f.endswith(".parquet")]) <= 1


def test_small_partitions_are_compacted_without_sampling(spark, scratch, monkeypatch):
    """Ranges over many small partitions would send samples of each to the driver."""
    schema = lake.schema_of(["symbol", "time", "close"], ["exchange"])
    bars = spark.range(4000).selectExpr("cast(id % 50 as string) as symbol", "cast(id as string) as time", "rand(3) as close",
                                        "concat('X', id % 20) as exchange")
    path = f"{scratch}/bars"
    bars.repartition(3).write.partitionBy("exchange").parquet(path)
    held = {tuple(r) for r in lake.read_partitioned(spark, path, schema).collect()}

    def sampled(*_):
        raise AssertionError("rows were sampled")

    monkeypatch.setattr(type(bars), "repartitionByRange", sampled)
    compact_table(spark, path, schema, ["exchange"], 10**6, f"{scratch}/staging")
    after = lake.read_partitioned(spark, path, schema)
    assert {tuple(r) for r in after.collect()} == held
    assert after.select("_metadata.file_path").distinct().count() == 20
