import datetime as dt

import pytest

from barlake.operators import planning
from barlake.operators.symbols import (discover_universe, latest_instruments, read_symbol_file,
                                       resolve_pool_symbols)

D = dt.date


def _wm(spark, rows):
    return spark.createDataFrame(
        [(d, s, t, dt.datetime.fromisoformat(u)) for d, s, t, u in rows],
        "dataset string, symbol string, last_time string, updated_at timestamp_ntz")


def test_resume_ranges(spark):
    wm = _wm(spark, [
        ("a", None, "20200214", "2020-02-15 00:00:00"),
        ("b", None, "20191201", "2020-01-01 00:00:00"),
        ("c", None, "2020-03-27", "2020-03-28 00:00:00"),
        ("d", None, " ", "2020-03-28 00:00:00"),
        ("e", "600000.SH", "20200301", "2020-03-28 00:00:00"),
        ("f", None, "20200301", "2020-03-01 00:00:00"), ("f", None, "", "2020-03-02 00:00:00"),
        ("g", None, "20200105", "2020-03-01 00:00:00"), ("g", None, "20200110", "2020-03-01 00:00:00"),
    ])
    got = {r["dataset"]: (r["start"], r["done"]) for r in
           planning.resume_ranges(wm, "2020-01-01", "2020-03-27").collect()}
    assert got == {"a": (D(2020, 2, 15), False), "b": (D(2020, 1, 1), False), "c": (D(2020, 3, 28), True),
                   "d": (D(2020, 1, 1), False), "e": (D(2020, 1, 1), False), "f": (D(2020, 1, 1), False),
                   "g": (D(2020, 1, 11), False)}


def test_malformed_watermark_fails(spark):
    wm = _wm(spark, [("a", None, "2020/02/14", "2020-02-15 00:00:00")])
    with pytest.raises(Exception):
        planning.resume_ranges(wm, "2020-01-01", "2020-03-27").collect()


def test_month_windows_tile_the_range(spark):
    r = spark.createDataFrame([("x", D(2020, 1, 15), D(2020, 3, 27), False), ("y", D(2020, 5, 2), D(2020, 5, 1), True)],
                              "dataset string, start date, end date, done boolean")
    got = [(w["month_start"], w["month_end"]) for w in planning.month_windows(r).orderBy("month_start").collect()]
    assert got == [(D(2020, 1, 15), D(2020, 1, 31)), (D(2020, 2, 1), D(2020, 2, 29)), (D(2020, 3, 1), D(2020, 3, 27))]
    appends = [x["last_time"] for x in planning.watermark_appends(r).orderBy("seq").collect()]
    assert appends == ["20200131", "20200229", "20200327", "20200327"]


def test_batches_and_requests(spark):
    # Pool lines made up for the test, with comments, padding and a repeat.
    lines = spark.createDataFrame([(1, "# pool"), (2, "600000.SH"), (3, ""), (4, " 000001.SZ\r"), (5, "600000.SH"),
                                   (6, "000002.SZ"), (7, "\t300001.SZ"), (8, "600001.SH")],
                                  "line_no long, line string")
    pool = read_symbol_file(lines)
    assert [r["symbol"] for r in pool.orderBy("rank").collect()] == \
        ["000001.SZ", "000002.SZ", "300001.SZ", "600000.SH", "600001.SH"]
    batches = planning.batch_symbols(pool, chunk_size=2)
    assert [len(r["stock_codes"]) for r in batches.orderBy("batch_no").collect()] == [2, 2, 1]
    windows = spark.createDataFrame([(D(2020, 1, 15), D(2020, 1, 31)), (D(2020, 2, 1), D(2020, 2, 10))],
                                    "month_start date, month_end date")
    req = planning.plan_requests(batches, windows).orderBy("request_no").collect()
    assert [(r["request_no"], r["batch_no"], r["start_date"]) for r in req][:4] == \
        [(1, 1, "20200115"), (2, 2, "20200115"), (3, 3, "20200115"), (4, 1, "20200201")]
    assert req[0]["stock_codes"] == ["000001.SZ", "000002.SZ"] and req[0]["fill_data"]


def test_empty_pool_is_an_error(spark):
    lines = spark.createDataFrame([(1, "# only a comment"), (2, "  ")], "line_no long, line string")
    with pytest.raises(ValueError):
        read_symbol_file(lines)


def test_universe_uses_latest_response_and_a_share_rule(spark):
    rows = [(1, "sector", "沪深A股", dt.datetime(2024, 1, 1), '{"data":[{"stock_list":["600000.SH","510300.SH"]}]}'),
            (2, "sector", "沪深A股", dt.datetime(2024, 1, 2),
             '{"data":[{"stock_list":["000001.SZ","600123.sh","600123.SH","000001.SZ","bad"]}]}')]
    df = spark.createDataFrame(rows, "request_no long, endpoint string, sector string, fetched_at timestamp_ntz, "
                                     "payload string")
    got = [(r["symbol"], r["rank"]) for r in discover_universe(df).orderBy("rank").collect()]
    assert got == [("000001.SZ", 1), ("600123.SH", 2), ("600123.sh", 3)]


def test_latest_instruments_and_pool_resolution(spark):
    t = dt.datetime
    master = spark.createDataFrame([
        ("600000.SH", "SH", "A", t(2024, 1, 1)), ("600000.SH", "SH", "ST A", t(2024, 2, 1)),
        ("600000.SH", "SH", None, t(2024, 2, 1)), ("000001.SZ", "SZ", "B", t(2024, 1, 1)),
        ("000001.SZ", "SZ", "B", t(2024, 1, 1)), ("600001.SH", "SH", "C", t(2024, 1, 1)),
        ("600001.SZ", "SZ", "D", t(2024, 1, 1)),
    ], "symbol string, exchange string, name string, updated_at timestamp_ntz")
    latest = {r["symbol"]: r["name"] for r in latest_instruments(master).collect()}
    assert latest == {"600000.SH": "ST A", "000001.SZ": "B", "600001.SH": "C", "600001.SZ": "D"}
    pool = spark.createDataFrame([(v,) for v in ["sh600000", "000001", "600001", "000001.XSHE", "999999.SH"]],
                                 "symbol string")
    got = {r["pool_value"]: (r["symbol"], r["exchange"])
           for r in resolve_pool_symbols(pool, latest_instruments(master)).collect()}
    assert got == {"sh600000": ("600000.SH", "SH"), "000001": ("000001.SZ", "SZ"), "600001": (None, None),
                   "000001.XSHE": ("000001.SZ", "SZ"), "999999.SH": (None, None)}
