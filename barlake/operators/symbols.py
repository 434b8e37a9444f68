"""Symbol universes: stock-pool files, sector responses, the security master."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.text import canonical_symbol, is_a_share, utrim
from barlake.operators.dedup import last_per_key
from barlake.operators.payloads import payload_members

A_SHARE_SECTOR = "沪深A股"  # the vendor's "Shanghai and Shenzhen A-shares" sector


def ranked(df: DataFrame, col: str) -> DataFrame:
    """Distinct values with ``rank`` = position in byte order from 1.

    A global ordering runs in one task; it is used only for symbol and
    sector lists, whose size is bounded by the number of listed securities.
    """
    return df.select(col).distinct().withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(col))).cast("bigint"))


def fail_if_empty(df: DataFrame, what: str) -> DataFrame:
    """Raise when ``df`` has no rows, without collecting it to the driver."""
    if df.isEmpty():
        raise ValueError(f"{what}: no symbols")
    return df


def symbol_file_values(lines: DataFrame) -> DataFrame:
    """Lines of a hand-kept stock-pool file, trimmed; blanks and '#' comments dropped."""
    v = utrim("line")
    return lines.select(v.alias("symbol")).filter((F.col("symbol") != "") & ~F.col("symbol").startswith("#"))


def read_symbol_file(lines: DataFrame) -> DataFrame:
    """Sorted, distinct pool symbols (no rewriting: case and bare codes stay)."""
    return fail_if_empty(ranked(symbol_file_values(lines), "symbol"), "stock-pool file")


def filter_a_shares(df: DataFrame, col: str = "symbol") -> DataFrame:
    """Rows whose symbol is a Shanghai, Shenzhen or Beijing A-share code."""
    return df.filter(is_a_share(col))


def sector_members(sector_payloads: DataFrame) -> DataFrame:
    """Distinct member codes of every ``sector`` response."""
    rows = sector_payloads.filter((F.col("endpoint") == "sector") & F.col("payload").isNotNull())
    return payload_members(rows).select("request_no", "sector", "symbol")


def list_sectors(sector_payloads: DataFrame) -> DataFrame:
    """Sector names offered by the vendor, from ``sectors`` responses."""
    rows = sector_payloads.filter((F.col("endpoint") == "sectors") & F.col("payload").isNotNull())
    names = payload_members(rows.withColumn("sector", F.lit(None).cast("string")))
    return ranked(names.select(F.col("symbol").alias("sector")), "sector")


def discover_universe(sector_payloads: DataFrame, sector: str = A_SHARE_SECTOR) -> DataFrame:
    """The A-share universe from the latest response of the A-share sector."""
    rows = sector_payloads.filter((F.col("endpoint") == "sector") & (F.col("sector") == sector))
    latest = rows.groupBy().agg(F.max_by("request_no", F.struct("fetched_at", "request_no")).alias("request_no"))
    chosen = rows.join(latest, "request_no", "left_semi")
    members = filter_a_shares(sector_members(chosen))
    return fail_if_empty(ranked(members.select("symbol"), "symbol"), f"sector {sector}")


def latest_instruments(instruments: DataFrame) -> DataFrame:
    """Current version per symbol: greatest ``updated_at``, then greatest name."""
    cols = instruments.columns
    order = ["updated_at", "name"] + [c for c in cols if c not in ("symbol", "updated_at", "name")]
    return last_per_key(instruments.distinct(), ["symbol"], order).select(*cols)


def canonicalize_symbols(raw_values: DataFrame) -> DataFrame:
    """Distinct raw spellings with their canonical ``digits.EXCHANGE`` form."""
    return raw_values.select(F.col("raw")).distinct().withColumn("canonical", canonical_symbol("raw"))


def resolve_pool_symbols(pool: DataFrame, master: DataFrame) -> DataFrame:
    """Resolve pool values against the master, filling in missing exchanges.

    A spelling with a canonical form is looked up as that symbol; a bare
    six-digit code resolves only when exactly one master symbol has it.
    """
    codes = (master.select("symbol", F.substring_index("symbol", ".", 1).alias("_code"))
             .groupBy("_code").agg(F.count(F.lit(1)).alias("_n"), F.min("symbol").alias("_only")))
    unique_codes = codes.filter(F.col("_n") == 1).select("_code", "_only")
    p = pool.select(F.col("symbol").alias("pool_value"))
    p = p.join(unique_codes, p.pool_value == unique_codes._code, "left")
    cand = F.coalesce(canonical_symbol("pool_value"),
                      F.when(F.col("pool_value").rlike(r"\A[0-9]{6}\z"), F.col("_only")))
    p = p.select("pool_value", cand.alias("_cand"))
    m = master.select(F.col("symbol").alias("_sym"), F.col("exchange").alias("_exch"))
    out = p.join(m, p._cand == m._sym, "left")
    return out.select("pool_value", F.col("_sym").alias("symbol"), F.col("_exch").alias("exchange"))


# Reference SQL (DuckDB, tables registered as views under their names) used to
# test the operators above on whole tables.
LATEST_INSTRUMENTS_SQL = """
SELECT symbol, exchange, name, list_date, delist_date, asset_type, board, is_active, updated_at
FROM (SELECT DISTINCT * FROM instruments)
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY updated_at DESC, name DESC NULLS LAST, exchange DESC NULLS LAST, list_date DESC NULLS LAST,
             delist_date DESC NULLS LAST, asset_type DESC NULLS LAST, board DESC NULLS LAST,
             is_active DESC NULLS LAST) = 1
"""

SYMBOL_FILE_SQL = """
WITH v AS (SELECT DISTINCT trim(line, '{ws}') AS symbol FROM symbol_file_lines)
SELECT symbol, row_number() OVER (ORDER BY symbol) AS rank
FROM v WHERE symbol <> '' AND NOT starts_with(symbol, '#')
"""


def symbol_file_sql() -> str:
    from barlake.functions.text import UNICODE_WHITE_SPACE
    return SYMBOL_FILE_SQL.format(ws=UNICODE_WHITE_SPACE)
