import json
from collections import Counter

import pytest

import brute
from barlake.plans import jobs
from barlake.sources.tables import read_table
from conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _payloads(spark, scale, name):
    return [r.asDict() for r in read_table(spark, data_dir(scale), name).collect() if r["payload"] is not None]


@pytest.mark.parametrize("scale", SCALES)
def test_bar_location_matches_brute_force(spark, scale):
    want = Counter()
    for p in _payloads(spark, scale, "bar_payloads"):
        for sym, node in brute.bar_nodes(json.loads(p["payload"])):
            for bar in brute.node_bars(node):
                want[(p["request_no"], sym, brute.canonical(bar))] += 1
    got = Counter((r["request_no"], r["symbol"], brute.canonical(json.loads(r["bar"])))
                  for r in jobs.payload_bar_objects(spark, data_dir(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_bar_normalization_matches_brute_force(spark, scale):
    want = Counter()
    for p in _payloads(spark, scale, "bar_payloads"):
        for sym, node in brute.bar_nodes(json.loads(p["payload"])):
            for bar in brute.node_bars(node):
                n = brute.normalize_bar(bar)
                n["extra"] = brute.canonical(n["extra"]) if n["extra"] else None
                want[(p["request_no"], sym, tuple(sorted(n.items())))] += 1
    got = Counter()
    for r in jobs.normalize_bar_payloads(spark, data_dir(scale)).collect():
        d = r.asDict()
        extra = json.loads(d.pop("extra_json")) if d["extra_json"] else None
        n = {k: d[k] for k in brute.ALIASES}
        n["extra"] = brute.canonical(extra) if extra else None
        got[(d["request_no"], d["stock_code"], tuple(sorted(n.items())))] += 1
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_tick_location_matches_brute_force(spark, scale):
    want = Counter()
    for p in _payloads(spark, scale, "tick_payloads"):
        for sym, node in brute.tick_nodes(json.loads(p["payload"])):
            for tick in brute.node_ticks(node):
                want[(p["request_no"], sym, brute.canonical(tick))] += 1
    got = Counter((r["request_no"], r["symbol"], brute.canonical(json.loads(r["tick"])))
                  for r in jobs.payload_tick_objects(spark, data_dir(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_sector_members_match_brute_force(spark, scale):
    want = set()
    for p in _payloads(spark, scale, "sector_payloads"):
        if p["endpoint"] == "sector":
            want |= {(p["request_no"], s) for s in brute.members(json.loads(p["payload"]))}
    got = {(r["request_no"], r["symbol"]) for r in jobs.sector_members(spark, data_dir(scale)).collect()}
    assert got == want


def _date_of(ts):
    if ts is None:
        return None
    t = ts.strip()
    if len(t) >= 10 and t[4] == "-" and t[7] == "-":
        return t[:10]
    if len(t) >= 8 and t[:8].isdigit():
        return f"{t[:4]}-{t[4:6]}-{t[6:8]}"
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_sync_daily_rows_match_brute_force(spark, scale):
    best = {}
    for p in _payloads(spark, scale, "bar_payloads"):
        if p["period"] != "1d":
            continue
        pos = 0
        for sym, node in brute.bar_nodes(json.loads(p["payload"])):
            for bar in brute.node_bars(node):
                pos += 1
                n = brute.normalize_bar(bar)
                day = _date_of(n["ts_raw"])
                if "." not in sym or day is None or not brute.real_date(day):
                    continue
                if sym.split(".")[1] == "":
                    continue
                key = (sym, day)
                order = (p["request_no"], pos)
                if key not in best or order > best[key][0]:
                    best[key] = (order, n["close"], n["volume"])
    got = {(r["symbol"], r["time"]): (r["close"], r["volume"])
           for r in jobs.sync_daily_bars(spark, data_dir(scale)).collect()}
    assert got == {k: (v[1], v[2]) for k, v in best.items()}
