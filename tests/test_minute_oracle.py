import datetime as dt
import math
import re
from collections import defaultdict

import brute
from barlake.plans import jobs
from barlake.sources.tables import read_table
from conftest import data_dir

SCALE = "sf0.01"
EXACT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _round_half_away(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1)


def _curated_expectation(rows):
    out = {}
    for r in rows:
        if not EXACT.fullmatch(r["time"]):
            continue
        try:
            ts = dt.datetime.strptime(r["time"], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        vol = _round_half_away(r["volume"])
        amt = r["turnover"]
        vwap = amt / vol if (amt is not None and not math.isnan(amt) and not math.isinf(amt)
                             and vol is not None and vol > 0) else None
        susp = {1.0: True, 0.0: False}.get(r["is_paused"])
        out[(r["archive_path"], r["symbol"], ts)] = (vol, vwap, susp, ts.strftime("%Y%m%d%H%M"), ts.date())
    return out


def test_curated_minutes_match_brute_force(spark):
    imported = [r.asDict() for r in jobs.import_minute_archives(spark, data_dir(SCALE)).collect()]
    want = _curated_expectation(imported)
    got = {(r["archive_path"], r["symbol"], r["time"]):
           (r["volume"], r["vwap"], r["suspended"], r["bar_minute_key"], r["trade_date"])
           for r in jobs.curate_minute_bars(spark, data_dir(SCALE)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g[0], g[2], g[3], g[4]) == (w[0], w[2], w[3], w[4]), k
        assert (g[1] is None and w[1] is None) or math.isclose(g[1], w[1], rel_tol=1e-12), k


def test_dedup_and_resample_match_brute_force(spark):
    curated = [r.asDict() for r in jobs.curate_minute_bars(spark, data_dir(SCALE)).collect()]
    mtime = {r["archive_path"]: r["modified_at"] for r in
             read_table(spark, data_dir(SCALE), "minute_zip_lines").select("archive_path", "modified_at")
             .distinct().collect()}
    best = {}
    for r in curated:
        k = (r["symbol"], r["time"])
        order = (mtime[r["archive_path"]], r["archive_path"].encode())
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    deduped = {k: v[1]["archive_path"] for k, v in best.items()}
    got = {(r["symbol"], r["time"]): r["archive_path"]
           for r in jobs.cross_source_minute_dedup(spark, data_dir(SCALE)).collect()}
    assert got == deduped

    buckets = defaultdict(list)
    for (sym, ts), (_, r) in best.items():
        secs = ts.hour * 3600 + ts.minute * 60 + ts.second
        end = -(-secs // 300) * 300
        buckets[(sym, dt.datetime.combine(ts.date(), dt.time()) + dt.timedelta(seconds=end))].append(r)
    want = {}
    for k, rs in buckets.items():
        rs.sort(key=lambda r: r["time"])
        vols = [r["volume"] for r in rs if r["volume"] is not None]
        highs = [r["high"] for r in rs if r["high"] is not None]
        want[k] = (rs[0]["open"], rs[-1]["close"], max(highs) if highs else None,
                   sum(vols) if vols else None, len(rs))
    got5 = {(r["symbol"], r["bucket_end"]): (r["open"], r["close"], r["high"], r["volume"], r["bar_count"])
            for r in jobs.resample_minute_5m(spark, data_dir(SCALE)).collect()}
    assert got5.keys() == want.keys()
    for k, w in want.items():
        assert all(brute.same(a, b) for a, b in zip(got5[k], w)), k
