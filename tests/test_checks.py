"""Bar checks, factor periods and merged sync partitions on hand-written rows and whole tables."""

import datetime as dt

from barlake.operators import checks
from barlake.plans import jobs
from barlake.sources.tables import read_table
from conftest import data_dir

FIELDS = "symbol time open high low close volume factor prev_close high_limit low_limit is_paused".split()


def test_each_contradiction_is_reported_once(spark):
    nan = float("nan")
    rows = [("a", "2024-01-02", 5., 6., 4., 5., 10., 1., 5., 7., 3., 0.),
            ("a", "2024-01-03", 5., 4.5, 4., 5., 10., 1., 5., 7., 3., 0.),          # high below open
            ("a", "2024-01-04", 8., 8., 8., 8., 10., 1., 4., 7., 3., 1.),           # limit, paused, chain
            ("b", "2024-01-02", 5., 6., 4., 5., 0., 1., 5., 7., 3., 1.),
            ("b", "2024-01-04", 5., 6., 4., 5., 0., 1., 9., 7., 3., 1.),            # no bar on the day before
            ("c", "2024-01-03", 5., 6., 4., 5., 1., 1., 5., 7., 3., 0.),
            ("c", "2024-01-04", nan, 6., 4., 5., None, 2., 9., nan, 3., 1.)]        # factor changed, values missing
    found = checks.daily_bar_problems(spark.createDataFrame(rows, FIELDS))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "2024-01-03", "price_order"), ("a", "2024-01-04", "broken_chain"),
        ("a", "2024-01-04", "outside_limit"), ("a", "2024-01-04", "traded_while_paused")]


def test_factor_periods_join_up(spark):
    day = lambda d: dt.date(2024, 1, d)
    rows = [("a", day(2), 1.0), ("a", day(3), 1.0), ("a", day(5), 2.0), ("a", day(6), None), ("a", day(8), 1.0), ("b", day(4), float("inf"))]
    found = checks.factor_periods(spark.createDataFrame(rows, "symbol string, time date, adj_factor double"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
        ("a", day(2), day(4), 1.0), ("a", day(5), day(7), 2.0), ("a", day(8), None, 1.0)]


def test_merged_partitions_keep_the_stored_rows(spark):
    folder = data_dir()
    rows = jobs.sync_daily_bars_written_rows(spark, folder).collect()
    keys = {(r.exchange, r.symbol, r.time): r for r in rows}
    months = {(r.exchange, r.year, r.month) for r in rows if r.change != "kept"}
    stored = {(r.exchange, r.symbol, r.time): r for r in read_table(spark, folder, "stored_daily_bars").collect()
              if (r.exchange, r.time[:4], r.time[5:7]) in months}
    assert len(keys) == len(rows) and stored.keys() <= keys.keys()
    assert {k for k, r in keys.items() if r.change == "added"} == keys.keys() - stored.keys()
    kept = [k for k, r in keys.items() if r.change == "kept"]
    assert kept and all(keys[k].close == stored[k].close for k in kept)


def test_a_latest_factor_of_zero_gives_no_forward_prices(spark):
    from barlake.operators.curate import adjust_forward
    rows = [("a", dt.date(2024, 1, 2), 1., 1., 1., 1., 2.), ("a", dt.date(2024, 1, 3), 1., 1., 1., 1., 0.)]
    daily = spark.createDataFrame(rows, "symbol string, time date, open double, high double, low double, close double, adj_factor double")
    assert [r.close for r in adjust_forward(daily).collect()] == [None, None]


def test_streams_read_tables_stored_as_folders(spark, scratch):
    from barlake.streaming.landing import land_stream, read_raw
    table = read_table(spark, data_dir("sf0.01"), "bar_payloads")
    table.repartition(2).write.parquet(f"{scratch}/bar_payloads.parquet")
    land_stream(spark, f"{scratch}/bar_payloads.parquet", f"{scratch}/lake", "v")
    assert read_raw(spark, f"{scratch}/lake").count() == table.where("payload is not null").count()


def test_deliveries_differ_by_value_or_by_its_absence(spark):
    from barlake.operators.audits import duplicate_delivery_audit
    minute = lambda m: dt.datetime(2024, 1, 2, 10, m)
    rows = [("a", minute(m), 1., 1., 1., close, volume, None) for m, close, volume in [
        (1, 1., 5), (1, 1., 5), (2, 1., 5), (2, 2., 5), (3, 1., 5), (3, 1., None), (4, 1., 5), (5, None, 5), (5, None, 5), (5, None, 5)]]
    bars = spark.createDataFrame(rows, "symbol string, time timestamp_ntz, open double, high double, low double, close double, volume long, amount double")
    found = {r.time.minute: (r.archives, r.differing) for r in duplicate_delivery_audit(bars).collect()}
    assert found == {1: (2, False), 2: (2, True), 3: (2, True), 5: (3, False)}
