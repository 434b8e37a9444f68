"""Payloads nested far deeper than usual, next to ordinary ones. All payloads are made up."""

from barlake.operators import payloads

DEPTH = 20


def _nested(inner, key="data"):
    return ('{"%s": [' % key) * DEPTH + inner + "]}" * DEPTH


def test_bars_are_found_at_any_depth(spark):
    bar = '{"time": "20240102", "open": 1, "close": %d}'
    rows = [(1, "1d", _nested('{"600123.SH": [%s]}' % (bar % 1))),
            (2, "1d", '{"data": {"600124.SH": [%s]}}' % (bar % 2)),
            (3, "1d", '{"600125.SH": %s}' % (('{"bars": ' * DEPTH) + "[" + bar % 3 + "]" + "}" * DEPTH))]
    found = payloads.normalize_bars(payloads.locate_bar_objects(
        spark.createDataFrame(rows, "request_no long, period string, payload string")))
    assert sorted((r.request_no, r.stock_code, r.close) for r in found.collect()) == [
        (1, "600123.SH", 1.0), (2, "600124.SH", 2.0), (3, "600125.SH", 3.0)]


def test_ticks_and_members_are_found_at_any_depth(spark):
    ticks = spark.createDataFrame([(1, _nested('{"600123.SH": {"time": 1, "lastPrice": 5}}'))], "request_no long, payload string")
    assert [r.last_price for r in payloads.normalize_ticks(payloads.locate_tick_objects(ticks)).collect()] == [5.0]
    deep = '{"data": ' * DEPTH + '["600123.SH", "600124.SH"]' + "}" * DEPTH
    sectors = spark.createDataFrame([(1, "s", deep)], "request_no long, sector string, payload string")
    assert sorted(r.symbol for r in payloads.payload_members(sectors).collect()) == ["600123.SH", "600124.SH"]
