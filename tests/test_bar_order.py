"""Which of several bars of one symbol and day comes later in a response. All payloads are made up."""

import pytest

from barlake.operators import payloads

BARS = '"600000.SH": [{"time": "20240102", "close": %d}]'


@pytest.mark.parametrize("payload", [
    '{"result": {%s}, "data": {%s}}',
    '{"data": {%s}, "result": {%s}}',
    '{"items": [{"result": {%s}, "data": {%s}}]}',
    '{"data": {%s}, %s}',
    '{%s, "data": {%s}}',
    '{"status": 1, "data": {"result": {%s}, "items": {%s}}}',
    '[{"result": {%s}}, {"data": {%s}}]',
    '{"data": {"x": 1}, "result": {%s}, "data": {%s}}',
    '{"data": ' * 11 + '{"result": {%s}, "data": {%s}}' + "}" * 11,
])
def test_the_later_bar_in_the_text_wins(spark, payload):
    text = payload % (BARS % 1, BARS % 2)
    df = spark.createDataFrame([(1, "1d", text)], "request_no long, period string, payload string")
    bars = payloads.normalize_bars(payloads.locate_bar_objects(df)).orderBy("bar_order").collect()
    assert [r.close for r in bars] == [1.0, 2.0]


def test_the_later_tick_in_the_text_comes_last(spark):
    tick = '"600000.SH": {"time": 1, "lastPrice": %d}'
    text = '{"result": {%s}, "data": {%s}}' % (tick % 1, tick % 2)
    df = spark.createDataFrame([(1, text)], "request_no long, payload string")
    ticks = payloads.normalize_ticks(payloads.locate_tick_objects(df)).orderBy("tick_order").collect()
    assert [r.last_price for r in ticks] == [1.0, 2.0]
