"""Minute bars from tick snapshots, and their comparison, on snapshots made up for the test."""

import datetime as dt

from pyspark.sql import Observation

from barlake.operators import ticks

TICKS = "request_no long, tick_order array<int>, symbol string, exchange string, time string, last_price double, pvolume double, amount double"


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-06-03 {clock}")


def tick(no, time, price, volume, amount=None, order=0, symbol="600001.SH"):
    return (no, [order], symbol, "SH", time, price, volume, amount)


def test_snapshots_become_end_labelled_bars(spark):
    rows = [tick(1, "2024-06-03 09:30:00", 5.0, 100.0),        # a full minute ends itself
            tick(2, "1717378200500", 6.0, 150.0),              # 09:30:00.500 at UTC+8
            tick(3, "20240603093030", None, None),
            tick(4, "20240603093100", 4.0, 140.0),
            tick(5, "20240603093300", 7.0, None),
            tick(6, "20240603093400", 8.0, 200.0, order=0),
            tick(6, "20240603093400", 9.0, 210.0, order=1),    # the later one of a response wins
            tick(5, "20240603093400", 1.0, 999.0, order=5),
            tick(7, "09:35:00", 1.0, 1.0), tick(8, None, 1.0, 1.0), tick(9, " 20240603093500", 1.0, 1.0),
            tick(10, "20240604093100", 3.0, 30.0)]             # totals begin anew each day
    counts = Observation()
    bars = ticks.snapshots_to_minutes(spark.createDataFrame(rows, TICKS), counts).orderBy("time").collect()
    assert counts.get == {"snapshots": 12, "rejected": 3}
    assert [(r.time, r.open, r.high, r.low, r.close, r.volume, r.amount, r.snapshots) for r in bars] == [
        (at("09:30:00"), 5.0, 5.0, 5.0, 5.0, 100.0, None, 1),
        (at("09:31:00"), 6.0, 6.0, 4.0, 4.0, 40.0, None, 3),
        (at("09:33:00"), 7.0, 7.0, 7.0, 7.0, None, None, 1),
        (at("09:34:00"), 9.0, 9.0, 9.0, 9.0, 70.0, None, 1),
        (at("09:31:00") + dt.timedelta(1), 3.0, 3.0, 3.0, 3.0, 30.0, None, 1)]


def test_reconciliation_compares_matching_minutes_only(spark):
    built = [("a", at("09:31:00"), 5.0, 10.0), ("a", at("09:32:00"), 5.0, 20.0), ("a", at("09:33:00"), None, 30.0),
             ("a", at("09:34:00"), 5.0, None), ("a", at("09:35:00"), 5.0, 1.0), ("b", at("09:31:00"), 5.0, 1.0)]
    vendor = [("a", at("09:31:00"), 5.1, 15), ("a", at("09:32:00"), 5.004, 25), ("a", at("09:33:00"), 5.0, 30),
              ("a", at("09:34:00"), 5.0, 7), ("a", at("09:36:00"), 5.0, 7), ("c", at("09:31:00"), 5.0, 1),
              ("a", at("09:31:00") + dt.timedelta(1), 5.0, 1)]
    schema = "symbol string, time timestamp_ntz, close double, volume "
    found = ticks.reconcile_minutes(spark.createDataFrame(built, schema + "double"), spark.createDataFrame(vendor, schema + "long"))
    assert list(map(tuple, found.collect())) == [("a", at("09:31:00").date(), 4, 1, 1, 2, 2, 60.0, 70, at("09:31:00"))]
