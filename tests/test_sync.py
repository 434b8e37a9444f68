import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barlake.operators import apibars, payloads
from barlake.plans import lake
from barlake.plans.sync import fetch_payloads, sync_daily
from barlake.sources.tables import read_table
from conftest import data_dir


def _landed_transport(spark):
    """An in-process stand-in for the vendor API, answering from landed responses."""
    rows = read_table(spark, data_dir("sf0.01"), "bar_payloads").filter("period = '1d'").collect()
    answers = {(tuple(r["stock_codes"]), r["start_date"], r["end_date"]): r["payload"] or "" for r in rows}

    def transport(method, path, body, timeout_s):
        req = json.loads(body)
        return answers[(tuple(req["stock_codes"]), req["start_date"], req["end_date"])]

    return transport


def test_sync_lands_merges_and_advances(spark, scratch):
    table = read_table(spark, data_dir("sf0.01"), "bar_payloads").filter("period = '1d'")
    requests = table.select("request_no", "stock_codes", "start_date", "end_date", "period", "adjust_type")
    fetched = fetch_payloads(requests, _landed_transport(spark), scratch + "/ledger", concurrency=2)
    # Land the responses once; re-evaluating the fetch would call the vendor again.
    fetched.write.parquet(scratch + "/fetched")
    fetched = spark.read.parquet(scratch + "/fetched")
    root, wm = scratch + "/lake", scratch + "/watermark"
    sync_daily(spark, fetched, root, watermark_path=wm)
    schema = lake.schema_of(lake.DAILY_API_FIELDS, lake.MONTH_KEYS)
    stored = lake.read_partitioned(spark, lake.table_path(root, "api_daily_bars"), schema)
    want = apibars.sync_daily_rows(payloads.normalize_bars(payloads.locate_bar_objects(table)))
    cols = ["symbol", "time", "close", "volume"]
    assert stored.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(stored.select(*cols)).count() == 0
    ends = sorted(r["last_time"] for r in spark.read.parquet(wm).collect())
    assert ends == sorted(r["end_date"] for r in requests.collect())
    # A resumed run that starts mid-range keeps every earlier day in the lake.
    n = stored.count()
    later = fetched.filter(F.col("end_date") == max(ends))
    sync_daily(spark, later, root, start="2024-03-15")
    again = lake.read_partitioned(spark, lake.table_path(root, "api_daily_bars"), schema)
    assert again.count() == n


def test_sector_fetch_feeds_universe(spark):
    from barlake.operators.symbols import discover_universe
    from barlake.plans.sync import fetch_sector_payloads
    landed = {r["sector"]: r["payload"] for r in read_table(spark, data_dir("sf0.01"), "sector_payloads")
              .filter("endpoint = 'sector'").collect()}

    def transport(method, path, body, timeout_s):
        # Stand-in vendor made up for the test: answers from the landed responses.
        return landed[json.loads(body)["sector"]] or ""

    fetched = fetch_sector_payloads(spark, sorted(landed), transport, concurrency=2)
    want = discover_universe(read_table(spark, data_dir("sf0.01"), "sector_payloads"))
    got = discover_universe(fetched)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_replay_from_raw_zone_rebuilds_bars(spark, scratch):
    from barlake.plans.raw import raw_rows, replay_raw, write_raw
    table = read_table(spark, data_dir("sf0.01"), "bar_payloads")
    write_raw(raw_rows(table, "vendor_x"), scratch)
    got = replay_raw(spark, scratch, "vendor_x", "2024-01-01", "2024-12-31")
    in_range = table.filter(F.col("end_date").between("20240101", "20241231"))
    bars = payloads.normalize_bars(payloads.locate_bar_objects(in_range))
    daily = apibars.sync_daily_rows(bars).select("symbol", "time", "close")
    minute = apibars.intraday_minute_rows(apibars.minute_bars_from_payloads(bars)).select(
        "symbol", F.date_format("time", "yyyy-MM-dd HH:mm:ss").alias("time"), "close")
    for name, want in (("daily", daily), ("minute", minute)):
        g = got.filter(F.col("dataset") == name).select("symbol", "time", "close")
        assert g.exceptAll(want).count() == 0 and want.exceptAll(g).count() == 0
    stored = lake.read_daily_bars(spark, scratch).select("symbol", "time", "close")
    assert stored.exceptAll(daily).count() == 0 and daily.exceptAll(stored).count() == 0


def test_one_call_syncs_reports_and_resumes(spark, scratch):
    from barlake.plans.sync import open_ledger, sync_range
    # Responses made up for the test: a repeated bar, one without a date, one with an impossible date.
    first = '{"data": {"600001.SH": [{"time": "20240115", "close": 1}, {"close": 2}, {"time": "20241399", "close": 3}]}}'
    answers = {"20240110": first, "20240201": '{"data": {"600001.SH": [{"time": "20240115", "close": 4}, {"time": "20240202", "close": 5}]}}',
               "20240301": "", "20240306": "{}"}
    asked = []

    def fetch(requests):
        asked.append(sorted((r.start_date, r.end_date) for r in requests.collect()))
        return fetch_payloads(requests, lambda method, path, body, timeout_s: answers[json.loads(body)["start_date"]],
                              open_ledger(spark, scratch), 2)

    universe = spark.createDataFrame([("600001.SH", 1)], "symbol string, rank long")
    report = sync_range(spark, scratch, universe, fetch, "2024-01-10", "2024-03-05")
    assert sorted(map(tuple, report.collect())) == [
        ("20240110", "20240131", 1, 0, 3, 1, 1, 1, 0, 0),
        ("20240201", "20240229", 1, 0, 2, 0, 0, 2, 2, 2),
        ("20240301", "20240305", 1, 1, 0, 0, 0, 0, 0, 0)]
    stored = lake.read_daily_bars(spark, scratch)
    assert sorted((r.time, r.close) for r in stored.collect()) == [("2024-01-15", 4.0), ("2024-02-02", 5.0)]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/meta/rejected_api_bars").collect()] == ["bad_date"]
    assert sync_range(spark, scratch, universe, fetch, "2024-01-10", "2024-03-05").count() == 0
    sync_range(spark, scratch, universe, fetch, "2024-01-10", "2024-03-08")
    assert asked[1:] == [[("20240306", "20240308")]]
    marks = sorted(r.last_time for r in spark.read.parquet(f"{scratch}/meta/sync_watermarks").collect())
    assert marks == ["20240131", "20240229", "20240305", "20240305", "20240308", "20240308"]


def test_a_stopped_fetch_repeats_no_answered_request(spark, scratch):
    from barlake.plans.sync import open_ledger, sync_range
    calls, down = Path(scratch, "calls"), Path(scratch, "down")
    calls.mkdir()
    down.touch()

    def transport(method, path, body, timeout_s):
        # A vendor made up for the test, which fails in the middle of the first run.
        month = json.loads(body)["start_date"]
        if month == "20240301" and down.exists():
            raise ConnectionError("no answer")
        Path(calls, f"{month}-{uuid.uuid4().hex}").touch()
        return '{"600001.SH": [{"time": "%s", "close": 1}]}' % month

    def fetch(requests):
        return fetch_payloads(requests, transport, open_ledger(spark, scratch), 1)

    universe = spark.createDataFrame([("600001.SH", 1)], "symbol string, rank long")
    with pytest.raises(Exception, match="no answer"):
        sync_range(spark, scratch, universe, fetch, "2024-01-01", "2024-04-30")
    before = len(list(calls.iterdir()))
    down.unlink()
    assert sync_range(spark, scratch, universe, fetch, "2024-01-01", "2024-04-30").count() == 4
    asked = sorted(f.name[:8] for f in calls.iterdir())
    assert before > 0 and asked == ["20240101", "20240201", "20240301", "20240401"]
    assert sorted(r.time for r in lake.read_daily_bars(spark, scratch).collect()) == [
        "2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]
    # A finished run closes its ledger, so the same request is asked anew later.
    fetch(spark.createDataFrame([(1, ["600001.SH"], "20240101", "20240131", "1d", "none")],
                                "request_no long, stock_codes array<string>, start_date string, end_date string, "
                                "period string, adjust_type string")).collect()
    assert len(list(calls.iterdir())) == 5


def test_report_adds_up_to_the_rows_of_the_run(spark):
    from barlake.plans import jobs
    rows = jobs.sync_run_report(spark, data_dir()).collect()
    table = read_table(spark, data_dir(), "sync_run_payloads").where("period = '1d'")
    bars = payloads.normalize_bars(payloads.locate_bar_objects(table))
    assert sum(r.bars for r in rows) == bars.count() and sum(r.written for r in rows) == apibars.sync_daily_rows(bars).count()
    assert all(r.bars == r.dropped + r.rejected + r.accepted for r in rows)
