"""Gap-filled daily bars, the stock panel and index members' returns on hand-written rows."""

import datetime as dt

from barlake.operators import panel


def day(d: int) -> dt.date:
    return dt.date(2024, 1, d)


def test_each_day_comes_whole_from_its_first_source(spark):
    daily = spark.createDataFrame(
        [("a", "SH", day(2), "api", 1., 1., 1., 1., 9., 1, 1., None), ("a", "SH", day(2), "zip", None, 2., 2., 2., None, 2, 2., 3.),
         ("a", "SH", day(3), "api", 3., 3., 3., 3., None, 3, 3., None), ("b", "SZ", day(2), "zip", 4., 4., 4., 4., None, 4, 4., 1.)],
        "symbol string, exchange string, time date, source string, open double, high double, low double, close double, "
        "pre_close double, volume long, amount double, adj_factor double")
    minute = lambda s, d, m, price, volume: (s, "SH", dt.datetime(2024, 1, d, 10, m), day(d), price, price, price, price, volume, 1.)
    minutes = spark.createDataFrame(
        [minute("a", 3, 1, 8., 1), minute("a", 4, 2, 6., None), minute("a", 4, 1, 5., 7), minute("b", 4, 1, 5., 1)],
        "symbol string, exchange string, time timestamp_ntz, trade_date date, open double, high double, low double, "
        "close double, volume long, amount double")
    bars = panel.fill_previous_close(panel.first_source_bars(daily, minutes))
    got = {(r.symbol, r.time.day): (r.origin, r.open, r.close, r.pre_close, r.volume, r.minute_bars) for r in bars.collect()}
    assert got == {("a", 2): ("zip", None, 2., None, 2, None), ("a", 3): ("api", 3., 3., 2., 3, None),
                   ("a", 4): ("minute", 5., 6., 3., 7, 2), ("b", 2): ("zip", 4., 4., None, 4, None),
                   ("b", 4): ("minute", 5., 5., None, 1, 1)}  # b has no bar on the trade day before


def _panel(spark, last):
    """The panel of one stock when nothing after day ``last`` is known yet."""
    bars = [("a", day(2), 10., 5), ("a", day(3), None, 5), ("a", day(4), 12., 0), ("a", day(8), 20., 5), ("z", day(5), 1., 1)]
    factors = [("a", day(3), 2.), ("a", day(5), 3.)]
    versions = [("a", dt.datetime(2024, 1, 3, 9), "old"), ("a", dt.datetime(2024, 1, 3, 23, 59), None),
                ("a", dt.datetime(2024, 1, 5), "new"), ("a", dt.datetime(2024, 1, 5), "alt")]
    master = [("a", "stock", day(2), day(8)), ("f", "fund", day(2), None), ("n", "stock", None, None)]
    frame = lambda rows, schema: spark.createDataFrame([r for r in rows if r[1] <= last] if last else rows, schema)
    bars = frame(bars, "symbol string, time date, close double, volume long")
    factors = frame(factors, "symbol string, valid_from date, factor double")
    versions = spark.createDataFrame([v for v in versions if not last or v[1].date() <= last],
                                     "symbol string, updated_at timestamp_ntz, name string")
    days = bars.selectExpr("time as day").distinct()
    stocks = panel.stock_days(spark.createDataFrame(master, "symbol string, asset_type string, list_date date, delist_date date"), days)
    rows = panel.point_in_time_panel(stocks, bars, factors, versions).orderBy("day").collect()
    return [(r.symbol, r.day.day, r.name, r.traded, r.price_date.day, r.close, r.adj_close) for r in rows]


def test_panel_knows_only_the_past(spark):
    whole = _panel(spark, None)
    assert whole == [("a", 2, None, True, 2, 10., None), ("a", 3, None, True, 2, 10., None),
                     ("a", 4, None, False, 4, 12., 24.), ("a", 5, "new", False, 4, 12., 24.)]
    assert _panel(spark, day(4)) == whole[:3]


def test_index_returns_use_the_last_member_list(spark):
    index = spark.createDataFrame([("i", "2024-01-02", 11., 10.), ("i", "2024-01-03", 11., 0.)],
                                  "symbol string, time string, close double, prev_close double")
    sectors = spark.createDataFrame([("i", "s"), ("i", "s"), ("i", None), ("i", "none")], "index_symbol string, sector string")
    members = spark.createDataFrame([(1, "s", "old"), (2, "s", "a"), (2, "s", "b"), (2, "s", "c")],
                                    "request_no long, sector string, symbol string")
    stocks = spark.createDataFrame([("a", day(2), 12., 10.), ("b", day(2), 10., 10.), ("c", day(2), 10., float("nan")), ("old", day(2), 9., 1.)],
                                   "symbol string, time date, close double, pre_close double")
    found = {(r.sector, r.time.day): (r.index_return and round(r.index_return, 9), r.members, r.priced,
                                      r.member_return and round(r.member_return, 9))
             for r in panel.index_member_returns(index, sectors, members, stocks).collect()}
    assert found == {("s", 2): (0.1, 3, 2, 0.1), ("s", 3): (None, 3, 0, None), ("none", 2): (0.1, 0, 0, None), ("none", 3): (None, 0, 0, None)}
