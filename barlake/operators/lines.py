"""CSV records inside delivered files, parsed into typed bar rows.

Input is a *line table*: one row per text line of a delivered file, with the
file's identity (``archive_path``/``entry_name`` or ``file_path``) and the
0-based ``line_no``; line 0 is the header. :mod:`barlake.sources.files`
produces this table from real ZIP archives and CSV folders, so the parsers
below run unchanged on files or on landed line tables.

Records bind by position: vendor header names carry no meaning. Numbers are
parsed strictly (see :func:`barlake.functions.text.csv_double`); a bad number
becomes null and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.text import csv_double, dot_part, utrim

DAILY_MEASURES = ["open", "high", "low", "close", "volume", "turnover", "factor", "prev_close",
                  "avg_price", "high_limit", "low_limit", "turnover_rate", "amp_rate", "quote_rate",
                  "is_paused", "is_st"]
INDEX_MEASURES = ["open", "high", "low", "close", "volume", "turnover", "prev_close"]
MINUTE_MEASURES = ["open", "high", "low", "close", "factor", "volume", "turnover", "turnover_rate",
                   "is_paused"]

_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# A symbol, a date or time and plain decimals, without quotes or white space around a field.
_PLAIN_RECORD = r"\A[0-9A-Za-z_.]++,[-0-9]++(?: [:0-9]++)?+,[-+.0-9eE,]*+\z"


def csv_record(line, n_fields: int) -> Column:
    """Split one CSV line into a struct of ``n_fields`` strings ``f0..fN``.

    Commas separate, double quotes enclose a field. A short record leaves the
    missing fields null; extra fields are ignored.
    """
    schema = ", ".join(f"f{i} STRING" for i in range(n_fields))
    return F.from_csv(F.col(line) if isinstance(line, str) else line, schema, _CSV_OPTIONS)


def bar_fields(line, n_fields: int) -> Column:
    """One CSV line of bars as an array of texts: trimmed symbol and time, then numbers.

    Numbers that are blank or malformed are null or blank, so that casting the others gives
    what :func:`barlake.functions.text.csv_double` gives. Most records are plain and only
    have to be cut at the commas, which may give more than ``n_fields``; the CSV and number
    rules take many times as long and run for the others.
    """
    text = F.col(line) if isinstance(line, str) else line
    checked = F.transform(F.array(csv_record(text, n_fields)), lambda r: F.array(*[
        utrim(r[f"f{i}"]) if i < 2 else csv_double(r[f"f{i}"]).cast("string") for i in range(n_fields)]))
    return F.when(text.rlike(_PLAIN_RECORD), F.split(text, ",")).otherwise(checked[0])


def is_csv_name(c) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c).endswith(".csv")


def csv_records(lines: DataFrame, name_col: str, n_fields: int) -> DataFrame:
    """Data lines (not headers) of ``*.csv`` entries, split into fields ``f0..`` (see :func:`bar_fields`).

    The split goes through a one-row ``explode`` generator: filters on the
    parsed fields are then evaluated above it instead of being pushed below
    with the CSV split copied into them, so each line is split once.
    """
    recs = lines.filter(is_csv_name(name_col) & (F.col("line_no") > 0))
    fields = recs.select("*", F.explode(F.array(bar_fields("line", n_fields))).alias("_fields"))
    return fields.withColumn("_rec", F.struct(*[F.get("_fields", F.lit(i)).alias(f"f{i}") for i in range(n_fields)])).drop("_fields")


def _field(i: int) -> Column:
    return F.col(f"_rec.f{i}")


def _number(i: int) -> Column:
    return _field(i).try_cast("double")


def parse_daily_lines(lines: DataFrame) -> DataFrame:
    """Daily archive lines to the 18-field daily layout with partition values.

    Keeps records whose trimmed symbol contains '.' and whose trimmed time
    has at least 10 characters (cut to 10, not validated). ``exchange`` may be
    empty (``000001.``); imports reject such rows later.
    """
    recs = csv_records(lines, "entry_name", 18)
    symbol = _field(0)
    time = _field(1)
    out = recs.select(
        "archive_path", "entry_name", "line_no",
        symbol.alias("symbol"), time.alias("_time"),
        *[_number(i + 2).alias(m) for i, m in enumerate(DAILY_MEASURES)],
    ).filter((F.instr("symbol", ".") > 0) & (F.length("_time") >= 10))
    out = out.withColumn("time", F.substring("_time", 1, 10))
    return out.select(
        "archive_path", "entry_name", "line_no",
        dot_part("symbol", 1).alias("exchange"),
        F.substring("time", 1, 4).alias("year"), F.substring("time", 6, 2).alias("month"),
        "symbol", "time", *DAILY_MEASURES,
    )


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """Index CSV lines to the index layout, tolerating ragged records.

    Needs a non-empty trimmed exchange and 10 characters of time. Field 8
    (change percent) is skipped; field 9 is ``prev_close``.
    """
    recs = csv_records(lines, "file_path", 10)
    symbol = _field(0)
    out = recs.select(
        "file_path", "line_no", symbol.alias("symbol"), _field(1).alias("_time"),
        *[_number(i + 2).alias(m) for i, m in enumerate(INDEX_MEASURES[:6])],
        _number(9).alias("prev_close"),
    ).withColumn("exchange", utrim(dot_part("symbol", 1)))
    out = out.filter((F.coalesce(F.length("exchange"), F.lit(0)) > 0) & (F.length("_time") >= 10))
    return out.select("file_path", "line_no", "symbol", "exchange",
                      F.substring("_time", 1, 10).alias("time"), *INDEX_MEASURES)


def parse_minute_lines(lines: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Minute archive lines to typed minute rows.

    Needs a non-empty trimmed exchange and a 19-character time (cut to 19);
    ``trade_date`` is its first 10 characters, not validated here. Columns
    named in ``carry`` pass through unchanged.
    """
    recs = csv_records(lines, "entry_name", 11)
    symbol = _field(0)
    out = recs.select(
        "archive_path", "entry_name", "line_no", *carry, symbol.alias("symbol"),
        _field(1).alias("_time"),
        *[_number(i + 2).alias(m) for i, m in enumerate(MINUTE_MEASURES)],
    ).withColumn("exchange", utrim(dot_part("symbol", 1)))
    out = out.filter((F.coalesce(F.length("exchange"), F.lit(0)) > 0) & (F.length("_time") >= 19))
    out = out.withColumn("time", F.substring("_time", 1, 19))
    return out.select("archive_path", "entry_name", "line_no", *carry, "symbol", "exchange", "time",
                      F.substring("time", 1, 10).alias("trade_date"), *MINUTE_MEASURES)
