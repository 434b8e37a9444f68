import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.operators import payloads as P
from barlake.operators.symbols import list_sectors, sector_members


def _bars(spark, payload_texts, period="1d"):
    df = spark.createDataFrame([(i, period, p) for i, p in enumerate(payload_texts)],
                               "request_no long, period string, payload string")
    return P.normalize_bars(P.locate_bar_objects(df))


def _norm_one(spark, payload):
    return [r.asDict() for r in _bars(spark, [payload]).orderBy("stock_code", "bar_order").collect()]


def test_keyed_records(spark):
    rows = _norm_one(spark, '{"000001.SZ":[{"time":"20240102","open":1,"close":"2.5"}]}')
    assert len(rows) == 1 and rows[0]["open"] == 1.0 and rows[0]["close"] == 2.5
    assert rows[0]["ts_raw"] == "20240102" and rows[0]["extra_json"] is None


def test_coded_items_and_extras(spark):
    rows = _norm_one(spark, '{"data":[{"stock_code":"600000.SH","data":[{"t":"2024-01-02","o":1,"vol":5,"x":7}]}]}')
    assert len(rows) == 1 and rows[0]["volume"] == 5.0 and json.loads(rows[0]["extra_json"]) == {"x": 7}


def test_single_bar_keeps_code_as_extra(spark):
    rows = _norm_one(spark, '[{"code":"600000.SH","date":"20240102","close":3}]')
    assert len(rows) == 1 and json.loads(rows[0]["extra_json"]) == {"code": "600000.SH"}


def test_ragged_columns(spark):
    rows = _norm_one(spark, '{"000001.SZ":{"time":["20240102","20240103"],"close":[1],"settle":[9,9]}}')
    assert [r["close"] for r in rows] == [1.0, None]
    assert [r["settle"] for r in rows] == [None, None]
    assert [r["ts_raw"] for r in rows] == ["20240102", "20240103"]


def test_envelopes_add_up(spark):
    rows = _norm_one(spark, '{"data":{"A.SZ":[{"c":1}]},"result":{"B.SH":[{"c":2}]}}')
    assert sorted((r["stock_code"], r["close"]) for r in rows) == [("A.SZ", 1.0), ("B.SH", 2.0)]


def test_first_non_empty_wrapper(spark):
    rows = _norm_one(spark, '{"A.SZ":{"kline":[],"bars":[{"c":1}],"data":[{"c":2}]}}')
    assert [r["close"] for r in rows] == [1.0]


def test_nested_wrapper_beats_later_wrapper(spark):
    rows = _norm_one(spark, '{"A.SZ":{"kline":{"data":[{"c":5}]},"bars":[{"c":1}]}}')
    assert [r["close"] for r in rows] == [5.0]


def test_empty_object_is_a_bar(spark):
    rows = _norm_one(spark, '{"A.SZ":{"kline":[{}],"bars":[{"c":1}]}}')
    assert len(rows) == 1 and all(rows[0][k] is None for k in ["open", "high", "low", "close"])


def test_null_alias_wins(spark):
    rows = _norm_one(spark, '{"A.SZ":[{"open":null,"o":1}]}')
    assert rows[0]["open"] is None and rows[0]["extra_json"] is None


def test_unusable_values(spark):
    rows = _norm_one(spark, '{"A.SZ":[{"open":true,"high":" 2 ","low":"","close":[1]}]}')
    assert all(rows[0][k] is None for k in ["open", "high", "low", "close"])


def test_shapes_without_bars(spark):
    for p in ['{"A.SZ":{"o":1,"c":2}}', '{"stock_code":"A.SZ","data":[{"open":1}]}',
              '[[{"stock_code":"A.SZ","open":1}]]', '{"A":[{"c":1}]}', 'null', '7']:
        assert _norm_one(spark, p) == [], p


def test_duplicate_keys_keep_last_and_epoch_text(spark):
    rows = _norm_one(spark, '{"A.SZ":[{"t":1704153600000,"c":1,"c":2}]}')
    assert rows[0]["close"] == 2.0 and rows[0]["ts_raw"] == "1704153600000"


def test_null_payload_skipped(spark):
    df = spark.createDataFrame([(1, "1d", None)], "request_no long, period string, payload string")
    assert P.locate_bar_objects(df).count() == 0


# Generated bars rendered in several vendor shapes must normalize alike.
_bar = st.fixed_dictionaries({"t": st.sampled_from(["20240102", "20240103", "2024-01-04"]),
                              "o": st.integers(1, 99), "c": st.integers(1, 99)})


@settings(max_examples=5, deadline=None)
@given(st.lists(_bar, min_size=1, max_size=4))
def test_shapes_normalize_alike(spark, bars):
    keyed = json.dumps({"000001.SZ": bars})
    coded = json.dumps({"data": [{"stock_code": "000001.SZ", "data": bars}]})
    wrapped = json.dumps({"result": {"000001.SZ": {"kline": bars}}})
    cols = ["stock_code", "ts_raw", "open", "close"]
    results = []
    for p in (keyed, coded, wrapped):
        rows = _bars(spark, [p]).orderBy("bar_order").select(*cols).collect()
        results.append([tuple(r) for r in rows])
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == len(bars)


def _ticks(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_no long, payload string")
    return P.normalize_ticks(P.locate_tick_objects(df)).orderBy("request_no").collect()


def test_tick_cases(spark):
    rows = _ticks(spark, [
        '{"data":{"000001.SZ":{"time":1704153600000,"lastPrice":9.2,"stockStatus":3,"askPrice1":9.21}}}',
        '{"A.SZ":{"tick":[{"lastPrice":1}],"ticks":[{"time":"x","lastPrice":2}]}}',
        '[[{"A.SZ":{"time":"x","askPrice":[1,2]}}]]',
        '{"A.SZ":{"time":null,"timestamp":1}}',
    ])
    assert len(rows) == 3
    assert (rows[0]["time"], rows[0]["stock_status"], rows[0]["exchange"]) == ("1704153600000", "3", "SZ")
    assert rows[0]["ask_price_1"] == 9.21
    assert rows[1]["last_price"] == 2.0
    assert rows[2]["ask_price_1"] is None


def _sectors(spark, rows):
    return spark.createDataFrame(rows, "request_no long, endpoint string, sector string, "
                                       "fetched_at timestamp_ntz, payload string")


def test_sector_member_rules(spark):
    df = _sectors(spark, [
        (1, "sector", "a", None, '["A.SZ",{"stock_code":"B.SH"},{"stock_list":["C.BJ",1]},7,"A.SZ"]'),
        (2, "sector", "b", None, '{"data":[],"result":{"stock_list":["A.SZ"]},"items":["B.SH"]}'),
        (3, "sector", "c", None, '{"stock_list":[],"data":["A.SZ"]}'),
        (4, "sector", "d", None, None),
        (5, "sectors", None, None, '{"data":["x","y","x"]}'),
    ])
    got = sorted((r.request_no, r.symbol) for r in sector_members(df).collect())
    assert got == [(1, "A.SZ"), (1, "B.SH"), (1, "C.BJ"), (2, "A.SZ")]
    assert [(r.sector, r.rank) for r in list_sectors(df).orderBy("rank").collect()] == [("x", 1), ("y", 2)]


def test_bar_json_column(spark):
    df = spark.createDataFrame([(1, "1d", '{"A.SZ":[{"c":1,"x":[1,2]}]}')],
                               "request_no long, period string, payload string")
    out = P.locate_bar_objects(df).select(P.bar_json(F.col("bar"))).first()[0]
    assert json.loads(out) == {"c": 1, "x": [1, 2]}
