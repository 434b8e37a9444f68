import datetime as dt

from barlake.operators import audits, curate

T = dt.datetime
D = dt.date


def _minutes(spark, rows):
    return spark.createDataFrame(rows, "symbol string, exchange string, time timestamp_ntz, open double, "
                                       "high double, low double, close double, volume bigint, amount double")


def test_resample_is_end_labelled_and_never_crosses_the_break(spark):
    rows = [("A.SZ", "SZ", T(2024, 1, 2, 9, 31), 1.0, 2.0, 0.5, 1.5, 10, 100.0),
            ("A.SZ", "SZ", T(2024, 1, 2, 9, 35), None, 3.0, 1.0, 2.5, 20, 200.0),
            ("A.SZ", "SZ", T(2024, 1, 2, 9, 36), 2.0, 2.0, 2.0, None, None, None),
            ("A.SZ", "SZ", T(2024, 1, 2, 11, 30), 5.0, 5.0, 5.0, 5.0, 1, 5.0),
            ("A.SZ", "SZ", T(2024, 1, 2, 13, 1), 6.0, 6.0, 6.0, 6.0, 1, 6.0)]
    got = {r["bucket_end"]: r for r in curate.resample_minutes(_minutes(spark, rows), 5).collect()}
    assert sorted(got) == [T(2024, 1, 2, 9, 35), T(2024, 1, 2, 9, 40), T(2024, 1, 2, 11, 30), T(2024, 1, 2, 13, 5)]
    first = got[T(2024, 1, 2, 9, 35)]
    assert (first["open"], first["high"], first["low"], first["close"], first["volume"], first["bar_count"]) == \
        (1.0, 3.0, 0.5, 2.5, 30, 2)
    second = got[T(2024, 1, 2, 9, 40)]
    assert second["close"] is None and second["volume"] is None
    fifteen = {r["bucket_end"] for r in curate.resample_minutes(_minutes(spark, rows), 15).collect()}
    assert T(2024, 1, 2, 11, 30) in fifteen and T(2024, 1, 2, 13, 15) in fifteen


def test_price_adjustment(spark):
    daily = spark.createDataFrame([("A", D(2024, 1, 1), 10.0, 2.0), ("A", D(2024, 1, 2), 11.0, None),
                                   ("A", D(2024, 1, 3), 12.0, 4.0), ("A", D(2024, 1, 4), 13.0, None),
                                   ("B", D(2024, 1, 1), 5.0, None)],
                                  "symbol string, time date, close double, adj_factor double")
    for c in ("open", "high", "low"):
        daily = daily.withColumn(c, daily["close"])
    back = {(r["symbol"], r["time"]): (r["factor"], r["close"]) for r in curate.adjust_backward(daily).collect()}
    assert back[("A", D(2024, 1, 2))] == (2.0, 22.0) and back[("B", D(2024, 1, 1))] == (None, None)
    fwd = {(r["symbol"], r["time"]): r["close"] for r in curate.adjust_forward(daily).collect()}
    assert fwd[("A", D(2024, 1, 4))] == 13.0 and fwd[("A", D(2024, 1, 1))] == 5.0


def test_coverage_gaps(spark):
    daily = spark.createDataFrame([("A", D(2024, 1, 2)), ("A", D(2024, 1, 5)), ("B", D(2024, 1, 3)),
                                   ("B", D(2024, 1, 4)), ("B", D(2024, 1, 5))], "symbol string, time date")
    got = sorted(tuple(r) for r in audits.daily_coverage_gaps(daily).collect())
    assert got == [("A", D(2024, 1, 3)), ("A", D(2024, 1, 4))]


def test_cross_source_dedup_is_idempotent(spark):
    cur = spark.createDataFrame([
        ("x.zip", "A.SZ", "SZ", T(2024, 1, 2, 9, 31), D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, 1.0),
        ("y.zip", "A.SZ", "SZ", T(2024, 1, 2, 9, 31), D(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 2, 2.0),
        ("z.zip", "A.SZ", "SZ", T(2024, 1, 2, 9, 31), D(2024, 1, 2), 3.0, 3.0, 3.0, 3.0, 3, 3.0),
    ], "archive_path string, symbol string, exchange string, time timestamp_ntz, trade_date date, open double, "
       "high double, low double, close double, volume bigint, amount double")
    arch = spark.createDataFrame([("x.zip", T(2025, 1, 2)), ("y.zip", T(2025, 1, 3)), ("z.zip", T(2025, 1, 3))],
                                 "archive_path string, modified_at timestamp_ntz")
    once = curate.cross_source_minute_dedup(cur, arch)
    assert [r["archive_path"] for r in once.collect()] == ["z.zip"]
    twice = curate.cross_source_minute_dedup(once, arch)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    audit = audits.duplicate_delivery_audit(cur).collect()
    assert [(r["archives"], r["differing"]) for r in audit] == [(3, True)]
