from pyspark.sql import functions as F

from barlake.functions.text import (canonical_symbol, csv_double, date_from_raw, exchange_of,
                                    file_fingerprint, is_a_share, source_id, to_calendar_date,
                                    to_local_timestamp, round_half_away, utrim)


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_csv_double(spark):
    vals = [" 1.5 ", "1e3", ".5", "", "1,000", "1d", "0x1p3", "-2.", "+3E-1", "--", "N/A", "inf", "-Infinity",
            "nan", " 7\t", None, "1.2.3"]
    got = _one(spark, csv_double("v"), vals)
    assert got[:4] == [1.5, 1000.0, 0.5, None]
    assert got[4:7] == [None, None, None]
    assert got[7:10] == [-2.0, 0.3, None]
    assert got[10] is None
    assert got[11] == float("inf") and got[12] == float("-inf")
    assert got[13] != got[13]  # NaN
    assert got[14:] == [7.0, None, None]


def test_utrim_unicode_space(spark):
    assert _one(spark, utrim("v"), ["　 600000.SH\r\t", "a b"]) == ["600000.SH", "a b"]


def test_exchange_of(spark):
    assert _one(spark, exchange_of("v"), ["000001.SZ", "000001", "A.B.C", "000001."]) == ["SZ", None, "B", ""]


def test_date_from_raw(spark):
    vals = ["2024-01-02 09:31:00", "20240102093100", "1704153600000", "2024/01/02", " 2024-01-02 "]
    assert _one(spark, date_from_raw("v"), vals) == ["2024-01-02", "2024-01-02", "1704-15-36", None, "2024-01-02"]


def test_calendar_checks(spark):
    got = _one(spark, to_calendar_date("v").isNotNull(), ["2024-02-29", "2023-02-29", "1704-15-36", "20240102"])
    assert got == [True, False, False, False]
    ts = _one(spark, to_local_timestamp("v").isNotNull(),
              ["2024-01-02 09:31:00", "2024-01-02　09:31:00", "2024-01-02 25:00:00", "2024-01-02T09:31:00"])
    assert ts == [True, False, False, False]


def test_round_half_away(spark):
    got = _one(spark, round_half_away("v"), [2.5, -2.5, 1.4, None, float("nan"), float("inf")], "v double")
    assert got == [3, -3, 1, None, None, None]


def test_source_id(spark):
    vals = ["2024/01.zip", "2024/01月 数据.zip", "分钟/一月.zip", "minute/2024/03/batch_7_0.ZIP", "__a__b__"]
    assert _one(spark, source_id("v"), vals) == ["2024_01.zip", "2024_01_.zip", ".zip",
                                                  "minute_2024_03_batch_7_0.ZIP", "a_b"]


def test_fingerprint(spark):
    df = spark.createDataFrame([("2024/01.zip", 1024, "2024-01-02 00:00:00")], "p string, s long, m string")
    fp = df.select(file_fingerprint("p", "s", F.col("m").cast("timestamp_ntz"))).first()[0]
    assert fp == "2024/01.zip\t1024\t1704153600"


def test_a_share_rule(spark):
    kept = ["600000.SH", "688001.sh", "430001.BJ", "920001.BJ", "600000", "sz000001", "6000001.SH",
            " 300001.SZ ", "000001.sz"]
    dropped = ["000001.SH", "900901.SH", "510300.SH", "889001.BJ", "000001.XSHE", "SH.600000", "600000.",
               "60000.SH", "", None]
    assert all(_one(spark, is_a_share("v"), kept))
    assert not any(_one(spark, is_a_share("v"), dropped))


def test_canonical_symbol(spark):
    vals = ["sz000001", "SH600000", "000001.XSHE", "600000.xshg", "600000.sh", "600000", "600000.", "BJ830001",
            "600000.SH"]
    want = ["000001.SZ", "600000.SH", "000001.SZ", "600000.SH", "600000.SH", None, None, "830001.BJ",
            "600000.SH"]
    assert _one(spark, canonical_symbol("v"), vals) == want
    again = _one(spark, canonical_symbol("v"), [w for w in want if w])
    assert again == [w for w in want if w]


def test_local_times_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:  # clocks there skipped this half hour when summer time began
        assert _one(spark, to_local_timestamp("v").cast("string"), ["1991-04-14 02:30:00"]) == ["1991-04-14 02:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
