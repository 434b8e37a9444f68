import pytest
from pyspark.sql import functions as F

import brute
from barlake.operators import imports
from barlake.operators.lines import DAILY_MEASURES, MINUTE_MEASURES, parse_daily_lines, parse_minute_lines
from barlake.sources.tables import read_table
from conftest import data_dir

SCALES = ["sf0.001", "sf0.01"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _tables(spark, scale, name):
    return read_table(spark, data_dir(scale) if scale != "odd" else data_dir("odd"), name)


@pytest.mark.parametrize("scale", SCALES + ["odd"])
def test_parse_daily_matches_brute_force(spark, scale):
    lines = _tables(spark, scale, "daily_zip_lines")
    got = {(r["archive_path"], r["entry_name"], r["line_no"]): r for r in _rows(parse_daily_lines(lines))}
    want = {(r["archive_path"], r["entry_name"], r["line_no"]): r for r in brute.parse_daily(_rows(lines))}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g["symbol"], g["time"], g["exchange"], g["year"], g["month"]) == \
            (w["symbol"], w["time"], w["exchange"], w["year"], w["month"])
        assert all(brute.same(a, b) for a, b in zip([g[m] for m in DAILY_MEASURES], w["vals"])), k


@pytest.mark.parametrize("scale", SCALES)
def test_parse_minute_matches_brute_force(spark, scale):
    lines = _tables(spark, scale, "minute_zip_lines")
    got = {(r["archive_path"], r["entry_name"], r["line_no"]): r for r in _rows(parse_minute_lines(lines))}
    want = {(r["archive_path"], r["entry_name"], r["line_no"]): r for r in brute.parse_minute(_rows(lines))}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g["symbol"], g["exchange"], g["time"], g["trade_date"]) == \
            (w["symbol"], w["exchange"], w["time"], w["trade_date"])
        assert all(brute.same(a, b) for a, b in zip([g[m] for m in MINUTE_MEASURES], w["vals"])), k


@pytest.mark.parametrize("scale", SCALES + ["odd"])
def test_daily_merge_last_delivery_wins(spark, scale):
    lines = _tables(spark, scale, "daily_zip_lines")
    got = {(r["symbol"], r["time"]): r for r in _rows(imports.merge_daily_archives(lines))}
    parsed = [r for r in brute.parse_daily(_rows(lines))
              if "/" not in r["archive_path"] and r["archive_path"].lower().endswith(".zip")
              and brute.real_date(r["time"]) and r["exchange"] != ""]
    want = brute.last_by(parsed, lambda r: (r["symbol"], r["time"]),
                         lambda r: (r["archive_path"].encode(), r["entry_name"].encode(), r["line_no"]))
    assert got.keys() == {(r["symbol"], r["time"]) for r in want}
    for w in want:
        g = got[(w["symbol"], w["time"])]
        assert (g["archive_path"], g["entry_name"], g["line_no"]) == (w["archive_path"], w["entry_name"],
                                                                       w["line_no"])


@pytest.mark.parametrize("scale", SCALES)
def test_daily_replace_keeps_last_archive_per_month(spark, scale):
    lines = _tables(spark, scale, "daily_zip_lines")
    got = sorted((r["archive_path"], r["symbol"], r["time"]) for r in _rows(imports.replace_daily_archives(lines)))
    parsed = [r for r in brute.parse_daily(_rows(lines))
              if "/" not in r["archive_path"] and r["archive_path"].lower().endswith(".zip")
              and brute.real_date(r["time"]) and r["exchange"] != ""]
    last = {}
    for r in parsed:
        k = (r["exchange"], r["year"], r["month"])
        last[k] = max(last.get(k, ""), r["archive_path"])
    want = sorted((r["archive_path"], r["symbol"], r["time"]) for r in parsed
                  if r["archive_path"] == last[(r["exchange"], r["year"], r["month"])])
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_minute_import_dedups_within_archive_and_numbers_parts(spark, scale):
    lines = _tables(spark, scale, "minute_zip_lines")
    manifest = _tables(spark, scale, "zip_manifest_lines")
    out = imports.import_minute_rows(lines, manifest, part_rows=50)
    got = {(r["archive_path"], r["symbol"], r["time"]): r for r in _rows(out)}
    pending = {r["archive_path"] for r in _rows(imports.pending_archives(lines, manifest))}
    parsed = [r for r in brute.parse_minute(_rows(lines))
              if r["archive_path"] in pending and brute.real_date(r["trade_date"])]
    want = brute.last_by(parsed, lambda r: (r["archive_path"], r["symbol"], r["time"]),
                         lambda r: (r["entry_name"].encode(), r["line_no"]))
    assert got.keys() == {(r["archive_path"], r["symbol"], r["time"]) for r in want}
    for w in want:
        assert brute.same(got[(w["archive_path"], w["symbol"], w["time"])]["close"], w["vals"][3])
    groups = {}
    for r in got.values():
        groups.setdefault((r["trade_date"], r["exchange"], r["source"]), []).append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: (r["symbol"].encode(), r["time"].encode()))
        assert [r["part"] for r in rows] == [i // 50 for i in range(len(rows))]


def test_pending_and_changed_archives(spark):
    lines = spark.createDataFrame([
        ("a/1.zip", 10, "2024-01-02 00:00:00", "x.csv", 0, "h"),
        ("a/2.ZIP", 20, "2024-01-02 00:00:01", "x.csv", 0, "h"),
        ("a/3.zip", 30, "2024-01-02 00:00:02", "x.csv", 0, "h"),
        ("b.txt", 5, "2024-01-02 00:00:02", "x.csv", 0, "h"),
    ], "archive_path string, archive_bytes long, modified_at string, entry_name string, line_no int, line string"
    ).withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))
    # Manifest lines made up for the test: one exact, one stale size, padding and blanks.
    manifest = spark.createDataFrame([("  a/1.zip\t10\t1704153600 \r",), ("a/2.ZIP\t21\t1704153601",), ("",),
                                      ("a/2.ZIP\t22\t1704153601",)], "line string")
    pend = sorted(r["archive_path"] for r in imports.pending_archives(lines, manifest).collect())
    assert pend == ["a/2.ZIP", "a/3.zip"]
    changed = [(r["archive_path"], r["recorded_lines"]) for r in imports.changed_archives(lines, manifest).collect()]
    assert changed == [("a/2.ZIP", 2)]


def test_source_ids_collide_and_get_suffixes(spark):
    paths = spark.createDataFrame([("分钟/一月.zip",), ("分钟/二月.zip",), ("m/2024/01.zip",)], "archive_path string")
    ids = {r["archive_path"]: r for r in imports.archive_source_ids(paths).collect()}
    assert ids["分钟/一月.zip"]["source_id"] == ".zip" and ids["分钟/一月.zip"]["collides"]
    assert not ids["m/2024/01.zip"]["collides"]
    src = {r["archive_path"]: r["source"] for r in imports.unique_sources(paths).collect()}
    assert len(set(src.values())) == 3 and src["m/2024/01.zip"] == "m_2024_01.zip"


@pytest.mark.parametrize("scale", SCALES + ["odd"])
def test_index_import_matches_brute_force(spark, scale):
    from barlake.operators.lines import INDEX_MEASURES, parse_index_lines
    lines = _tables(spark, scale, "index_csv_lines")
    got = {(r["file_path"], r["line_no"]): r for r in _rows(parse_index_lines(lines))}
    parsed = brute.parse_index(_rows(lines))
    assert got.keys() == {(r["file_path"], r["line_no"]) for r in parsed}
    for w in parsed:
        g = got[(w["file_path"], w["line_no"])]
        assert (g["symbol"], g["exchange"], g["time"]) == (w["symbol"], w["exchange"], w["time"])
        assert all(brute.same(a, b) for a, b in zip([g[m] for m in INDEX_MEASURES], w["vals"]))
    ok = [r for r in parsed if "/" not in r["file_path"] and brute.real_date(r["time"])]
    want = brute.last_by(ok, lambda r: (r["symbol"], r["time"]), lambda r: (r["file_path"].encode(), r["line_no"]))
    merged = {(r["symbol"], r["time"]): r for r in _rows(imports.merge_index_files(lines))}
    assert merged.keys() == {(r["symbol"], r["time"]) for r in want}
    for w in want:
        assert merged[(w["symbol"], w["time"])]["file_path"] == w["file_path"]


def _reason(symbol, time, time_len, exchange_required, daily):
    exch = brute.part(symbol, 1)
    if "." not in symbol or (exchange_required and not (exch or "").strip()):
        return "no_exchange"
    if len(time) < time_len:
        return "short_time"
    if not brute.real_date(time[:10]):
        return "bad_date"
    if daily and exch == "":
        return "empty_exchange"
    return None


@pytest.mark.parametrize("scale", SCALES + ["odd"])
def test_quarantine_reasons_match_brute_force(spark, scale):
    from barlake.plans import jobs
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    got = {(r["dataset"], r["path"], r["entry_name"], r["line_no"]): r["reason"]
           for r in jobs.quarantine_rejected_rows(spark, folder).collect()}
    want = {}
    pending = {r["archive_path"] for r in _rows(imports.pending_archives(
        _tables(spark, scale, "minute_zip_lines"), _tables(spark, scale, "zip_manifest_lines")))}
    specs = [("daily", "daily_zip_lines", "archive_path", 10, False),
             ("index", "index_csv_lines", "file_path", 10, True),
             ("minute", "minute_zip_lines", "archive_path", 19, True)]
    for dataset, table, path_col, time_len, required in specs:
        for r in _rows(_tables(spark, scale, table)):
            path = r[path_col]
            entry = r.get("entry_name", "")
            name = entry if dataset != "index" else path
            if r["line_no"] == 0 or not name.lower().endswith(".csv"):
                continue
            if dataset == "daily" and ("/" in path or not path.lower().endswith(".zip")):
                continue
            if dataset == "index" and "/" in path:
                continue
            if dataset == "minute" and path not in pending:
                continue
            f = brute.fields(r["line"]) + [None, None]
            reason = _reason((f[0] or "").strip(), (f[1] or "").strip(), time_len, required, dataset == "daily")
            if reason:
                want[(dataset, path, entry if dataset != "index" else "", r["line_no"])] = reason
    assert got == want
