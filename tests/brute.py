"""Plain-Python restatements of the import rules, used as test oracles."""

from __future__ import annotations

import csv
import json
import datetime as dt
import math
import re

DECIMAL = re.compile(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
SPECIAL = re.compile(r"\A[+-]?(inf|infinity|nan)\Z", re.I)


def num(text):
    if text is None:
        return None
    t = text.strip()
    if DECIMAL.match(t):
        return float(t)
    if SPECIAL.match(t):
        return float(t.lower().replace("infinity", "inf"))
    return None


def fields(line):
    return next(csv.reader([line], quotechar='"', doublequote=True))


def real_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def part(symbol, i):
    parts = symbol.split(".")
    return parts[i] if len(parts) > i else None


def same(a, b):
    """Equality for floats that treats NaN as equal to NaN."""
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def parse_daily(rows):
    out = []
    for r in rows:
        if not r["entry_name"].lower().endswith(".csv") or r["line_no"] == 0:
            continue
        f = fields(r["line"]) + [None] * 18
        symbol = (f[0] or "").strip()
        time = (f[1] or "").strip()
        if "." not in symbol or len(time) < 10:
            continue
        time = time[:10]
        out.append(dict(archive_path=r["archive_path"], entry_name=r["entry_name"], line_no=r["line_no"],
                        exchange=part(symbol, 1), year=time[:4], month=time[5:7], symbol=symbol, time=time,
                        vals=tuple(num(x) for x in f[2:18])))
    return out


def parse_minute(rows):
    out = []
    for r in rows:
        if not r["entry_name"].lower().endswith(".csv") or r["line_no"] == 0:
            continue
        f = fields(r["line"]) + [None] * 11
        symbol = (f[0] or "").strip()
        time = (f[1] or "").strip()
        exch = (part(symbol, 1) or "").strip()
        if not exch or len(time) < 19:
            continue
        time = time[:19]
        out.append(dict(archive_path=r["archive_path"], entry_name=r["entry_name"], line_no=r["line_no"],
                        symbol=symbol, exchange=exch, time=time, trade_date=time[:10],
                        vals=tuple(num(x) for x in f[2:11])))
    return out


def last_by(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return list(best.values())


# ------------------------------------------------------------- JSON payloads

SYMBOL_KEY = re.compile(r"[A-Za-z0-9_]+\.[A-Za-z0-9_]+")
ENVELOPE = ("data", "result", "items")
BAR_WRAPPERS = ("kline", "klines", "bars", "data", "items", "result")
COLUMNAR = ("time", "timestamp", "datetime", "date", "open", "high", "low", "close", "volume", "amount",
            "turnover", "adj_factor")
TICK_WRAPPERS = ("tick", "ticks", "data", "items", "result")


def bar_nodes(v):
    if isinstance(v, list):
        for e in v:
            if isinstance(e, dict):
                code = e["stock_code"] if "stock_code" in e else e.get("code")
                if isinstance(code, str):
                    yield code, e
                else:
                    yield from bar_nodes(e)
    elif isinstance(v, dict):
        for k in ENVELOPE:
            if k in v:
                yield from bar_nodes(v[k])
        for k, val in v.items():
            if k not in ENVELOPE and SYMBOL_KEY.fullmatch(k):
                yield k, val


def node_bars(v):
    if isinstance(v, list):
        return [e for e in v if isinstance(e, dict)]
    if isinstance(v, dict):
        for w in BAR_WRAPPERS:
            if w in v:
                found = node_bars(v[w])
                if found:
                    return found
        if any(isinstance(v.get(k), list) for k in ("open", "close", "time", "date")):
            arrays = {k: v[k] for k in COLUMNAR if isinstance(v.get(k), list)}
            n = max(len(a) for a in arrays.values())
            rows = [{k: a[i] for k, a in arrays.items() if i < len(a)} for i in range(n)]
            if rows:
                return rows
        if any(k in v for k in ("open", "high", "low", "close")):
            return [v]
    return []


def _is_tick(o):
    if not isinstance(o, dict):
        return False
    for k in ("time", "timestamp", "datetime"):
        if k in o:
            return o[k] is not None
    return False


def tick_nodes(v):
    if isinstance(v, list):
        for e in v:
            yield from tick_nodes(e)
    elif isinstance(v, dict):
        for k in ENVELOPE:
            if k in v:
                yield from tick_nodes(v[k])
        for k, val in v.items():
            if k not in ENVELOPE and SYMBOL_KEY.fullmatch(k):
                yield k, val


def node_ticks(v):
    if isinstance(v, list):
        return [e for e in v if _is_tick(e)]
    if isinstance(v, dict):
        for w in TICK_WRAPPERS:
            if w in v:
                found = node_ticks(v[w])
                if found:
                    return found
        if _is_tick(v):
            return [v]
    return []


def members(v):
    if isinstance(v, list):
        out = []
        for e in v:
            if isinstance(e, str):
                out.append(e)
            elif isinstance(e, dict):
                if isinstance(e.get("stock_list"), list):
                    out += [x for x in e["stock_list"] if isinstance(x, str)]
                elif isinstance(e.get("stock_code"), str):
                    out.append(e["stock_code"])
        return out
    if isinstance(v, dict):
        if isinstance(v.get("stock_list"), list):
            return [x for x in v["stock_list"] if isinstance(x, str)]
        for w in ENVELOPE:
            if w in v:
                found = members(v[w])
                if found:
                    return found
    return []


ALIASES = {
    "ts_raw": ["time", "timestamp", "trade_time", "datetime", "date", "t"],
    "open": ["open", "o"], "high": ["high", "h"], "low": ["low", "l"], "close": ["close", "c"],
    "volume": ["volume", "vol", "v"], "amount": ["amount", "amt", "turnover", "value"],
    "turnover_rate": ["turnover_rate", "turnrate"],
    "open_interest": ["open_interest", "openInterest", "openInt", "oi"],
    "settle": ["settle", "settlement", "settle_price", "lastSettlementPrice"],
    "adj_factor": ["adj_factor", "factor"],
}
KNOWN = {k for keys in ALIASES.values() for k in keys}
_MISSING = object()


def first_present(obj, keys):
    for k in keys:
        if k in obj:
            return obj[k]
    return _MISSING


def json_number_text(v):
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def text_of(v):
    if v is _MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json_number_text(v)
    return None


def double_of(v):
    if v is _MISSING or v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v)
    return None


def normalize_bar(bar):
    out = {"ts_raw": text_of(first_present(bar, ALIASES["ts_raw"]))}
    for f in [k for k in ALIASES if k != "ts_raw"]:
        out[f] = double_of(first_present(bar, ALIASES[f]))
    extra = {k: v for k, v in bar.items() if k not in KNOWN}
    out["extra"] = extra or None
    return out


def canonical(v):
    """A hashable canonical form of a JSON value (integral floats as ints)."""
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(canonical(x) for x in v)
    return v


def parse_index(rows):
    out = []
    for r in rows:
        if not r["file_path"].lower().endswith(".csv") or r["line_no"] == 0:
            continue
        f = fields(r["line"]) + [None] * 10
        symbol = (f[0] or "").strip()
        time = (f[1] or "").strip()
        exch = (part(symbol, 1) or "").strip()
        if not exch or len(time) < 10:
            continue
        out.append(dict(file_path=r["file_path"], line_no=r["line_no"], symbol=symbol, exchange=exch,
                        time=time[:10], vals=tuple(num(x) for x in f[2:8]) + (num(f[9]),)))
    return out
