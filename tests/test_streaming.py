import json
import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from barlake.plans.raw import raw_rows
from barlake.sources.tables import read_table
from barlake.streaming.intraday import dealt_responses, flush_intraday
from barlake.streaming.landing import land_stream, read_raw
from barlake.operators import apibars, payloads
from conftest import data_dir


def _land_file(spark, rows, schema, folder, name, scratch):
    """Deliver one Parquet file of payload rows into the landing folder."""
    tmp = f"{scratch}/tmp-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_landing_survives_restart_without_duplicates(spark, scratch):
    table = read_table(spark, data_dir("sf0.01"), "bar_payloads")
    rows = table.orderBy("request_no").collect()
    src, root = scratch + "/incoming", scratch + "/raw"
    _land_file(spark, rows[::2], table.schema, src, "a", scratch)
    land_stream(spark, src, root, "vendor_x")
    first = read_raw(spark, root).count()
    # Restart: the query resumes from its checkpoint; nothing is landed twice.
    land_stream(spark, src, root, "vendor_x")
    assert read_raw(spark, root).count() == first
    _land_file(spark, rows[1::2], table.schema, src, "b", scratch)
    land_stream(spark, src, root, "vendor_x")
    got = read_raw(spark, root)
    want = raw_rows(table, "vendor_x")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_intraday_flush_matches_batch_dedup(spark, scratch):
    table = read_table(spark, data_dir("sf0.01"), "bar_payloads")
    src = scratch + "/incoming"
    _land_file(spark, table.collect(), table.schema, src, "a", scratch)
    got = flush_intraday(spark, src, scratch + "/intraday")
    bars = payloads.normalize_bars(payloads.locate_bar_objects(read_table(spark, data_dir("sf0.01"), "bar_payloads")))
    want = apibars.intraday_minute_rows(apibars.minute_bars_from_payloads(bars)).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_trade_date_is_written_once_after_its_close(spark, scratch):
    """Responses made up for the test: three of one day, one of the next day, then a late one for one exchange."""
    schema = read_table(spark, data_dir("sf0.01"), "bar_payloads").schema
    src, root = scratch + "/incoming", scratch + "/intraday"

    def deliver(number, day, clock, closes, fetched_on=None, last=False):
        bars = {code: [{"time": f"{day} {clock}:00", "close": close}] for code, close in closes.items()}
        fetched = datetime.fromisoformat(f"{fetched_on or day} {clock}:30")
        compact = day.replace("-", "")
        _land_file(spark, [(number, list(closes), compact, compact, "1m", "none", fetched, json.dumps(bars))], schema, src,
                   f"f{number}", scratch)
        rows = flush_intraday(spark, src, root, last=last).collect()
        log = f"{root}/writes"
        writes = spark.read.parquet(log).collect() if os.path.exists(log) else []
        return ({(r.symbol, str(r.time)[:16]): r.close for r in rows},
                sorted((str(w.trade_date), w.exchange) for w in writes))

    both = {"600001.SH": 1.0, "000001.SZ": 2.0}
    for number, clock in enumerate(["10:00", "11:00", "14:55"], 1):
        assert deliver(number, "2024-06-03", clock, both) == ({}, [])
    rows, writes = deliver(4, "2024-06-04", "10:00", both)
    assert len(rows) == 6 and writes == [("2024-06-03", "SH"), ("2024-06-03", "SZ")]
    rows, writes = deliver(5, "2024-06-03", "11:00", {"600001.SH": 9.0}, fetched_on="2024-06-04")
    assert len(rows) == 6 and rows["600001.SH", "2024-06-03 11:00"] == 9.0
    assert writes == [("2024-06-03", "SH"), ("2024-06-03", "SH"), ("2024-06-03", "SZ")]
    # A day that is written before its close is written again for responses that still come.
    assert len(deliver(6, "2024-06-04", "10:05", both, last=True)[0]) == 10
    rows, writes = deliver(7, "2024-06-04", "10:10", both, last=True)
    assert len(rows) == 12 and len(writes) == 7


def test_waiting_responses_write_each_trade_date_once(spark, scratch):
    """Responses made up for the test, all landed before the run: a day, the next day, then a late one of the first."""
    schema = read_table(spark, data_dir("sf0.01"), "bar_payloads").schema
    src, root = scratch + "/incoming", scratch + "/intraday"
    for number, (day, clock, fetched) in enumerate([("2024-06-03", "10:00", 3), ("2024-06-04", "10:00", 4), ("2024-06-03", "11:00", 5)], 1):
        bars, compact = {"600001.SH": [{"time": f"{day} {clock}:00", "close": 1.0}]}, day.replace("-", "")
        _land_file(spark, [(number, ["600001.SH"], compact, compact, "1m", "none", datetime(2024, 6, fetched, 16), json.dumps(bars))],
                   schema, src, f"f{number}", scratch)
    assert flush_intraday(spark, src, root).count() == 3
    assert sorted(str(w.trade_date) for w in spark.read.parquet(f"{root}/writes").collect()) == ["2024-06-03", "2024-06-04"]


def test_responses_of_one_file_are_parsed_by_many_tasks(spark):
    responses = spark.range(40).withColumnRenamed("id", "request_no").coalesce(1)
    tasks = [r["count"] for r in dealt_responses(responses).groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(tasks) == 40 and max(tasks) < 24
