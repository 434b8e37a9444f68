"""Vendor JSON responses to rows: bar objects, ticks, sector members.

The responses have no fixed shape. Bars may sit under symbol keys, inside
``stock_code`` items, in column arrays or in ``kline``/``bars`` wrappers, at
any depth. Rather than parsing in Python, each payload is parsed once into a
Spark ``VARIANT`` and searched level by level with higher-order functions
(``transform``/``filter``/``flatten``) inside the row. Nothing is shuffled:
every payload is searched where it is read, and the work grows linearly with
the payload bytes.

"First non-empty representation wins" rules are restated without
backtracking: every candidate carries a *choice path*, a string of single
digits naming the alternative taken at each level (wrapper index, column
arrays, the object itself). The winning candidates of a node are those with
the smallest path, because a non-empty earlier alternative always sorts
before any later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.variant import as_array, as_object, first_present, json_double, json_text

# Nesting levels searched for every payload; the few with more go on level by level inside the row.
COMMON_DEPTH = 8

ENVELOPE_KEYS = ["data", "result", "items"]
# Wrappers holding a symbol's bars, in priority order.
BAR_WRAPPERS = ["kline", "klines", "bars", "data", "items", "result"]
# Keys carried when column arrays are turned into rows.
COLUMNAR_KEYS = ["time", "timestamp", "datetime", "date", "open", "high", "low", "close",
                 "volume", "amount", "turnover", "adj_factor"]
# Wrappers holding a symbol's ticks, in priority order.
TICK_WRAPPERS = ["tick", "ticks", "data", "items", "result"]
TICK_TIME_KEYS = ["time", "timestamp", "datetime"]

# Vendor keys of each normalized bar field, in priority order.
BAR_ALIASES = {
    "ts_raw": ["time", "timestamp", "trade_time", "datetime", "date", "t"],
    "open": ["open", "o"],
    "high": ["high", "h"],
    "low": ["low", "l"],
    "close": ["close", "c"],
    "volume": ["volume", "vol", "v"],
    "amount": ["amount", "amt", "turnover", "value"],
    "turnover_rate": ["turnover_rate", "turnrate"],
    "open_interest": ["open_interest", "openInterest", "openInt", "oi"],
    "settle": ["settle", "settlement", "settle_price", "lastSettlementPrice"],
    "adj_factor": ["adj_factor", "factor"],
}
KNOWN_BAR_KEYS = [k for keys in BAR_ALIASES.values() for k in keys]

_SYMBOL_KEY = r"\A[A-Za-z0-9_]+\.[A-Za-z0-9_]+\z"


def _empty_ints() -> Column:
    return F.array().cast("array<int>")


def enable_duplicate_keys(spark) -> None:
    """Vendor JSON may repeat a key; the last value wins, as in common parsers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _arr(v) -> Column:
    return F.coalesce(as_array(v), F.array().cast("array<variant>"))


def _entries(m) -> Column:
    """Entries of a ``map<string,variant>`` (or none) as structs with their index."""
    entries = F.coalesce(F.map_entries(m), F.array().cast("array<struct<key:string,value:variant>>"))
    return F.transform(entries, lambda kv, j: F.struct(j.alias("j"), kv["key"].alias("k"), kv["value"].alias("v")))


def _string(v) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _get(m, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def _append(path, i) -> Column:
    return F.concat(path, F.array(i.cast("int")))


def _digit(path, d) -> Column:
    return F.concat(path, d.cast("string") if isinstance(d, Column) else F.lit(str(d)))


def _wrapper_index(key, wrappers) -> Column:
    return (F.array_position(F.array(*[F.lit(w) for w in wrappers]), key) - 1).cast("int")


def _expanded(items, extra=None) -> Column:
    """Per frontier item: its array elements and object entries, cast once.

    ``extra(item, m)`` may add fields computed from the item and its object, so
    that they too are evaluated once per item rather than once per use.
    """
    def expand(it):
        m = as_object(it["v"])
        fields = [it["c"].alias("c"), it["o"].alias("o"), it["v"].alias("v"),
                  F.transform(_arr(it["v"]), lambda e, i: F.struct(
                      i.alias("i"), e.alias("e"), as_object(e).alias("m"))).alias("a"),
                  m.alias("m")]
        if extra is not None:
            fields += extra(it, m)
        return F.struct(*fields)

    return F.transform(items, expand)


def _flat(items, fn) -> Column:
    return F.flatten(F.transform(items, fn))


def _deeper(found: Column, frontier: Column, step, extra) -> Column:
    """Search on from ``frontier`` until nothing is left, and return all that was found.

    A value has at most as many levels as opening brackets, and a level
    without anything left to search costs next to nothing.
    """
    def levels(it):
        text = F.to_json(it["v"])
        return F.coalesce(F.length(text) - F.length(F.translate(text, "[{", "")), F.lit(0)) + 1

    def descend(state, _):
        # The one-element array binds the expanded level, so that it is computed once.
        return F.element_at(F.transform(F.array(_expanded(state["frontier"], extra)), lambda fx: F.struct(
            F.concat(state["found"], step(fx)[0]).alias("found"), step(fx)[1].alias("frontier"))), 1)

    start = F.struct(found.alias("found"), frontier.alias("frontier"))
    return F.when(F.size(frontier) > 0, F.aggregate(
        F.sequence(F.lit(1), F.array_max(F.transform(frontier, levels))), start, descend,
        lambda state: state["found"])).otherwise(found)


def _search(df: DataFrame, start: Column, step, emit_col: str, extra=None) -> DataFrame:
    """Breadth-first search inside each row, whatever its depth.

    ``step(expanded_frontier)`` returns ``(emitted, next_frontier)`` arrays.
    """
    expand, emitted, nxt, more, rest = _level_columns(step, extra, emit_col)
    df = df.withColumn("_fr", start)
    for level in range(COMMON_DEPTH):
        # A one-element explode is a barrier Catalyst does not inline through,
        # so every level is evaluated once instead of once per reference.
        df = df.select("*", F.explode(F.array(expand)).alias("_fx"))
        df = df.select(*[c for c in df.columns if c not in ("_fx", "_fr", emit_col)],
                       (emitted if level == 0 else more).alias(emit_col), nxt.alias("_fr"))
    return df.withColumn(emit_col, rest).drop("_fr")


_LEVEL_CACHE: dict = {}


def _level_columns(step, extra, emit_col: str):
    """The per-level expressions of a search, built once per Spark context.

    Every level applies the same expressions to the ``_fr``/``_fx``
    columns, so they are constructed a single time; building large
    expression trees from Python is the dominant planning cost otherwise.
    """
    from pyspark import SparkContext
    key = (step.__name__, getattr(extra, "__name__", None), emit_col, id(SparkContext._active_spark_context))
    if key not in _LEVEL_CACHE:
        emitted, nxt = step(F.col("_fx"))
        _LEVEL_CACHE[key] = (_expanded(F.col("_fr"), extra), emitted, nxt,
                             F.concat(F.col(emit_col), emitted),
                             _deeper(F.col(emit_col), F.col("_fr"), step, extra))
    return _LEVEL_CACHE[key]


def _winners(found) -> Column:
    """Candidates whose choice path is the smallest: the first non-empty alternative."""
    best = F.array_min(F.transform(found, lambda b: b["c"]))
    return F.filter(found, lambda b: b["c"] == best)


def _start(v) -> Column:
    return F.array(F.struct(F.lit("").alias("c"), _empty_ints().alias("o"), v.alias("v")))


def _parse(df: DataFrame) -> DataFrame:
    enable_duplicate_keys(df.sparkSession)
    return df.filter(F.col("payload").isNotNull()).withColumn("_root", F.parse_json("payload"))


# --------------------------------------------------------------------------- bars


def _is_envelope(key) -> Column:
    return key.isin(*ENVELOPE_KEYS)


def _is_symbol(key) -> Column:
    return ~_is_envelope(key) & key.rlike(_SYMBOL_KEY)


def _key_places(it, m) -> list[Column]:
    """Keys of an object in the order of the text, where that decides which bar comes later.

    A parsed object has its keys sorted. Their order matters only where one
    symbol can be reached over several keys, so only then is the text read again.
    In a search for symbols ``c`` holds the path to the object.
    """
    keys = F.map_keys(m)
    several = F.exists(keys, _is_envelope) & (F.size(F.filter(keys, lambda k: _is_envelope(k) | _is_symbol(k))) > 1)
    text = F.call_function("get_json_object", F.col("payload"), F.concat(F.lit("$"), it["c"]))
    return [F.when(several, F.reverse(F.json_object_keys(text))).alias("last_keys")]


def _place(it, kv) -> Column:
    """Place of an entry in its object; of a repeated key the last one counts."""
    return F.coalesce(-F.array_position(it["last_keys"], kv["k"]), kv["j"].cast("long"))


def _symbol_entries(it) -> Column:
    return F.transform(F.filter(_entries(it["m"]), lambda kv: _is_symbol(kv["k"])), lambda kv: F.struct(
        kv["k"].alias("sym"), _append(it["o"], _place(it, kv)).alias("o"), kv["v"].alias("v")))


def _envelope_entries(it) -> Column:
    return F.transform(F.filter(_entries(it["m"]), lambda kv: _is_envelope(kv["k"])), lambda kv: F.struct(
        F.concat(it["c"], F.lit("."), kv["k"]).alias("c"), _append(it["o"], _place(it, kv)).alias("o"), kv["v"].alias("v")))


def _element(it, x) -> Column:
    """An array element to search on."""
    return F.struct(F.concat(it["c"], F.lit("["), x["i"].cast("string"), F.lit("]")).alias("c"),
                    _append(it["o"], x["i"]).alias("o"), x["e"].alias("v"))


def _bar_envelope_step(fx):
    def code(m):
        return F.when(_get(m, "stock_code").isNotNull(), _string(_get(m, "stock_code"))) \
                .otherwise(_string(_get(m, "code")))

    nodes_a = _flat(fx, lambda it: F.transform(
        F.filter(it["a"], lambda x: x["m"].isNotNull() & code(x["m"]).isNotNull()),
        lambda x: F.struct(code(x["m"]).alias("sym"), _append(it["o"], x["i"]).alias("o"), x["e"].alias("v"))))
    next_a = _flat(fx, lambda it: F.transform(
        F.filter(it["a"], lambda x: x["m"].isNotNull() & code(x["m"]).isNull()), lambda x: _element(it, x)))
    return F.concat(nodes_a, _flat(fx, _symbol_entries)), F.concat(next_a, _flat(fx, _envelope_entries))


def _column_arrays(_, m) -> list[Column]:
    """The carried keys of an object as arrays (null when absent or not an array), with sizes."""
    arrays = [as_array(_get(m, k)).alias(f"col_{k}") for k in COLUMNAR_KEYS]
    return [F.struct(*arrays).alias("cols")]


def _columnar_rows(it) -> Column:
    m = it["m"]
    arrays = {k: it["cols"][f"col_{k}"] for k in COLUMNAR_KEYS}
    sizes = {k: F.coalesce(F.size(a), F.lit(0)) for k, a in arrays.items()}
    trigger = F.lit(False)
    for k in ["open", "close", "time", "date"]:
        trigger = trigger | arrays[k].isNotNull()
    n = F.greatest(*sizes.values())
    positions = F.when(m.isNotNull() & trigger & (n > 0), F.sequence(F.lit(0), n - 1)).otherwise(_empty_ints())

    def row(i):
        entries = F.array(*[F.struct(F.lit(k).alias("key"), F.try_element_at(a, i + 1).alias("value"),
                                     (i < sizes[k]).alias("keep"))
                            for k, a in arrays.items()])
        kept = F.transform(F.filter(entries, lambda e: e["keep"]),
                           lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
        return F.struct(_digit(it["c"], 6).alias("c"), _append(it["o"], i).alias("o"),
                        F.map_from_entries(kept).alias("m"))

    return F.transform(positions, row)


def _bar_node_step(fx):
    bars_a = _flat(fx, lambda it: F.transform(
        F.filter(it["a"], lambda x: x["m"].isNotNull()),
        lambda x: F.struct(it["c"].alias("c"), _append(it["o"], x["i"]).alias("o"), x["m"].alias("m"))))
    bars_cols = _flat(fx, _columnar_rows)
    bars_self = F.transform(
        F.filter(fx, lambda it: it["m"].isNotNull() & F.exists(
            F.map_keys(it["m"]), lambda k: k.isin("open", "high", "low", "close"))),
        lambda it: F.struct(_digit(it["c"], 7).alias("c"), it["o"].alias("o"), it["m"].alias("m")))
    children = _flat(fx, lambda it: F.transform(
        F.filter(_entries(it["m"]), lambda kv: kv["k"].isin(*BAR_WRAPPERS)),
        lambda kv: F.struct(_digit(it["c"], _wrapper_index(kv["k"], BAR_WRAPPERS)).alias("c"),
                            _append(it["o"], kv["j"]).alias("o"), kv["v"].alias("v"))))
    return F.concat(bars_a, bars_cols, bars_self), children


def locate_bar_objects(payloads: DataFrame) -> DataFrame:
    """Every bar object, with its symbol, inside bar responses of unknown shape.

    Input columns: ``request_no``, ``period``, ``payload`` (JSON text; null
    payloads are skipped). Output: ``request_no, period, symbol, bar`` where
    ``bar`` is a ``map<string,variant>``, plus ``bar_order`` (the bar's
    position in the payload, for "later bar wins" rules).
    """
    df = _parse(payloads.select("request_no", "period", "payload"))
    df = _search(df, _start(F.col("_root")), _bar_envelope_step, "_nodes", extra=_key_places)
    df = df.select("request_no", "period", F.explode("_nodes").alias("n"))
    df = df.select("request_no", "period", F.col("n.sym").alias("symbol"),
                   F.array(F.struct(F.lit("").alias("c"), F.col("n.o").alias("o"),
                                    F.col("n.v").alias("v"))).alias("_start"))
    df = _search(df, F.col("_start"), _bar_node_step, "_bars", extra=_column_arrays).drop("_start")
    df = df.select("request_no", "period", "symbol", F.explode(_winners(F.col("_bars"))).alias("b"))
    return df.select("request_no", "period", "symbol",
                     F.col("b.m").alias("bar"), F.col("b.o").alias("bar_order"))


def bar_json(bar) -> Column:
    """A located bar as JSON text."""
    return F.to_json(bar)


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Resolve vendor key aliases, lenient numbers and leftover keys of bars.

    Input: :func:`locate_bar_objects` output. Each field takes the first alias
    present, even when its value is null or unusable; keys outside all
    aliases are kept as ``extra_json``. No row is dropped.
    """
    bar = F.col("bar")
    fields = {name: first_present(bar, keys) for name, keys in BAR_ALIASES.items()}
    extras = F.map_filter(bar, lambda k, v: ~k.isin(*KNOWN_BAR_KEYS))
    cols = [F.col("request_no"), F.col("period"), F.col("symbol").alias("stock_code"),
            json_text(fields["ts_raw"]).alias("ts_raw")]
    cols += [json_double(fields[n]).alias(n) for n in
             ["open", "high", "low", "close", "volume", "amount", "turnover_rate",
              "open_interest", "settle", "adj_factor"]]
    cols.append(F.when(F.size(extras) > 0, F.to_json(extras)).alias("extra_json"))
    cols.append(F.col("bar_order"))
    return bars.select(*cols)


# -------------------------------------------------------------------------- ticks


def _is_tick(m) -> Column:
    t = first_present(m, TICK_TIME_KEYS)
    return m.isNotNull() & t.isNotNull() & ~F.is_variant_null(t)


def _tick_envelope_step(fx):
    next_a = _flat(fx, lambda it: F.transform(
        F.filter(it["a"], lambda x: x["m"].isNotNull() | as_array(x["e"]).isNotNull()), lambda x: _element(it, x)))
    return _flat(fx, _symbol_entries), F.concat(next_a, _flat(fx, _envelope_entries))


def _tick_node_step(fx):
    ticks_a = _flat(fx, lambda it: F.transform(
        F.filter(it["a"], lambda x: _is_tick(x["m"])),
        lambda x: F.struct(it["c"].alias("c"), _append(it["o"], x["i"]).alias("o"), x["m"].alias("m"))))
    ticks_self = F.transform(
        F.filter(fx, lambda it: _is_tick(it["m"])),
        lambda it: F.struct(_digit(it["c"], 5).alias("c"), it["o"].alias("o"), it["m"].alias("m")))
    children = _flat(fx, lambda it: F.transform(
        F.filter(_entries(it["m"]), lambda kv: kv["k"].isin(*TICK_WRAPPERS)),
        lambda kv: F.struct(_digit(it["c"], _wrapper_index(kv["k"], TICK_WRAPPERS)).alias("c"),
                            _append(it["o"], kv["j"]).alias("o"), kv["v"].alias("v"))))
    return F.concat(ticks_a, ticks_self), children


def locate_tick_objects(payloads: DataFrame) -> DataFrame:
    """Every tick snapshot object, with its symbol, inside tick responses.

    Output: ``request_no, symbol, tick`` (``map<string,variant>``), plus
    ``tick_order``, the tick's position in its payload.
    """
    df = _parse(payloads.select("request_no", "payload"))
    df = _search(df, _start(F.col("_root")), _tick_envelope_step, "_nodes", extra=_key_places)
    df = df.select("request_no", F.explode("_nodes").alias("n"))
    df = df.select("request_no", F.col("n.sym").alias("symbol"),
                   F.array(F.struct(F.lit("").alias("c"), F.col("n.o").alias("o"),
                                    F.col("n.v").alias("v"))).alias("_start"))
    df = _search(df, F.col("_start"), _tick_node_step, "_ticks").drop("_start")
    df = df.select("request_no", "symbol", F.explode(_winners(F.col("_ticks"))).alias("t"))
    return df.select("request_no", "symbol", F.col("t.m").alias("tick"), F.col("t.o").alias("tick_order"))


TICK_FIELDS = (
    [("last_price", "lastPrice"), ("open", "open"), ("high", "high"), ("low", "low"),
     ("last_close", "lastClose"), ("amount", "amount"), ("volume", "volume"), ("pvolume", "pvolume")]
)


def normalize_ticks(ticks: DataFrame) -> DataFrame:
    """Flat tick snapshots with a five-level order book.

    Array-valued book fields (``askPrice: [...]``) are not numbers and give
    null, as only the scalar ``askPrice1..5`` keys are read. ``tick_order`` is
    kept last, for "later snapshot wins" rules.
    """
    t = F.col("tick")
    cols = [F.col("request_no"), F.col("symbol"),
            F.get(F.split(F.col("symbol"), r"\."), F.lit(1)).alias("exchange"),
            json_text(first_present(t, TICK_TIME_KEYS)).alias("time")]
    cols += [json_double(_get(t, key)).alias(name) for name, key in TICK_FIELDS]
    cols.append(json_text(_get(t, "stockStatus")).alias("stock_status"))
    cols.append(json_double(first_present(t, ["openInt", "openInterest"])).alias("open_interest"))
    cols.append(json_double(_get(t, "lastSettlementPrice")).alias("last_settlement_price"))
    for side, key in [("ask_price", "askPrice"), ("bid_price", "bidPrice"),
                      ("ask_vol", "askVol"), ("bid_vol", "bidVol")]:
        cols += [json_double(_get(t, f"{key}{n}")).alias(f"{side}_{n}") for n in range(1, 6)]
    return ticks.select(*cols, "tick_order")


# ------------------------------------------------------------------------ sectors


def _strings(arr) -> Column:
    return F.filter(F.transform(arr, _string), lambda s: s.isNotNull())


def _members_of_array(it) -> Column:
    """Members of an array value: strings, and the codes of object elements."""
    def element(x):
        sl = as_array(_get(x["m"], "stock_list"))
        from_obj = F.when(sl.isNotNull(), _strings(sl)).otherwise(
            F.filter(F.array(_string(_get(x["m"], "stock_code"))), lambda s: s.isNotNull()))
        return F.when(x["m"].isNotNull(), from_obj).otherwise(
            F.filter(F.array(_string(x["e"])), lambda s: s.isNotNull()))

    return F.transform(F.flatten(F.transform(it["a"], element)),
                       lambda s: F.struct(it["c"].alias("c"), s.alias("s")))


def _member_step(fx):
    from_arrays = _flat(fx, _members_of_array)
    final_lists = _flat(fx, lambda it: F.transform(
        _strings(F.coalesce(as_array(_get(it["m"], "stock_list")), F.array().cast("array<variant>"))),
        lambda s: F.struct(it["c"].alias("c"), s.alias("s"))))
    children = _flat(fx, lambda it: F.transform(
        F.filter(_entries(it["m"]),
                 lambda kv: kv["k"].isin(*ENVELOPE_KEYS) & as_array(_get(it["m"], "stock_list")).isNull()),
        lambda kv: F.struct(_digit(it["c"], _wrapper_index(kv["k"], ENVELOPE_KEYS)).alias("c"),
                            it["o"].alias("o"), kv["v"].alias("v"))))
    return F.concat(from_arrays, final_lists), children


def payload_members(payloads: DataFrame) -> DataFrame:
    """Distinct member codes of each sector response, as written.

    Input columns ``request_no``, ``sector``, ``payload``. Duplicates are
    removed inside each row, so no shuffle is needed.
    """
    df = _parse(payloads.select("request_no", "sector", "payload"))
    df = _search(df, _start(F.col("_root")), _member_step, "_m")
    codes = F.array_distinct(F.transform(_winners(F.col("_m")), lambda x: x["s"]))
    return df.select("request_no", "sector", F.explode(codes).alias("symbol"))
