"""Column expressions for the text found in vendor files and payloads.

Every function here returns a native Spark ``Column``: nothing leaves the JVM,
so the expressions stay inside whole-stage code generation and are pushed
through projections by Catalyst like any built-in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions import col_of

# The Unicode White_Space characters: TAB, LF, VT, FF, CR, space, NEL, NBSP,
# OGHAM SPACE MARK, U+2000-U+200A, LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE (U+3000).
UNICODE_WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                       "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                       "\u2028\u2029\u202f\u205f\u3000")

# Characters of a plain decimal: digits, sign, point and exponent mark.
_DECIMAL_CHARS = "0123456789+-.eE"
# The IEEE specials accepted in any case, with an optional sign.
_SPECIALS = [sign + word for sign in ("", "+", "-") for word in ("inf", "infinity", "nan")]


def utrim(c) -> Column:
    """Trim Unicode white space from both ends (a character-set trim, no regex)."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITE_SPACE))


def number_text_to_double(c) -> Column:
    """Strict text-to-double: a plain decimal or inf/infinity/nan, else null.

    ``try_cast`` alone is too lenient (it accepts ``1d``, hex floats and
    padding) and rejects a signed ``nan``: text made only of decimal
    characters is cast, the IEEE spellings are matched exactly, and anything
    else is null. No regular expression runs per value.
    """
    s = col_of(c)
    low = F.lower(s)
    plain = F.translate(s, _DECIMAL_CHARS, "") == ""
    return (
        F.when(plain, s.try_cast("double"))
        .when(low.isin(*_SPECIALS), F.when(low.endswith("nan"), F.lit(float("nan")))
              .otherwise(low.try_cast("double")))
    )


def csv_double(c) -> Column:
    """A CSV number: trimmed, then parsed strictly; blank or malformed is null."""
    return number_text_to_double(utrim(c))


def dot_part(c, n: int) -> Column:
    """The n-th (0-based) '.'-separated part of a string, or null if absent."""
    return F.get(F.split(col_of(c), r"\."), F.lit(n))


def exchange_of(c) -> Column:
    """Exchange of a ``code.exchange`` symbol: its second '.'-separated part."""
    return dot_part(c, 1)


def date_from_raw(c) -> Column:
    """Date text ``YYYY-MM-DD`` from a raw time, without calendar checks.

    Ten or more characters with '-' at positions 5 and 8 give the first ten;
    eight leading digits give ``YYYY-MM-DD`` built from them; else null.
    Epoch milliseconds therefore give nonsense such as ``1704-15-36``, which
    :func:`is_calendar_date` rejects later.
    """
    s = utrim(c)
    return (
        F.when(
            (F.length(s) >= 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-"),
            F.substring(s, 1, 10),
        )
        .when(
            s.rlike(r"\A[0-9]{8}"),
            F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2)),
        )
        .otherwise(F.lit(None).cast("string"))
    )


def to_calendar_date(c) -> Column:
    """``YYYY-MM-DD`` text naming a real calendar date, as a DATE; else null."""
    s = col_of(c)
    return F.when(
        s.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), s.try_cast("date")
    ).otherwise(F.lit(None).cast("date"))


def is_calendar_date(c) -> Column:
    """True when the text is ``YYYY-MM-DD`` and names a real date."""
    return to_calendar_date(c).isNotNull()


def parse_range_date(c) -> Column:
    """A sync range bound: exactly ``YYYYMMDD`` or ``YYYY-MM-DD`` (trimmed) naming
    a real date, as a DATE; any other text fails the job."""
    s = utrim(c)
    parsed = (F.when(s.rlike(r"\A[0-9]{8}\z"), F.try_to_date(s, "yyyyMMdd"))
              .when(s.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd")))
    return F.coalesce(parsed, F.raise_error(F.concat(F.lit("not a date: "), F.coalesce(s, F.lit("null"))))
                      .cast("date"))


def to_local_timestamp(c) -> Column:
    """Exact ``YYYY-MM-DD hh:mm:ss`` text naming a real time, as TIMESTAMP_NTZ."""
    s = col_of(c)
    return F.when(
        s.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        s.try_cast("timestamp_ntz"),
    ).otherwise(F.lit(None).cast("timestamp_ntz"))


def compact_or_dashed_timestamp(c) -> Column:
    """``YYYY-MM-DD hh:mm:ss`` or ``YYYYMMDDhhmmss`` (trimmed) as TIMESTAMP_NTZ."""
    s = utrim(c)
    dashed = s.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    compact = s.rlike(r"\A[0-9]{14}\z")
    return (
        F.when(dashed, F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(compact, F.try_to_timestamp(s, F.lit("yyyyMMddHHmmss")))
        .cast("timestamp_ntz")
    )


def round_half_away(c) -> Column:
    """Nearest BIGINT, halves away from zero; null when null or not finite."""
    x = col_of(c)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(finite, F.round(x, 0).try_cast("bigint"))


def is_symbol_key(c) -> Column:
    """Exactly two non-empty parts of ASCII letters, digits or '_' around one '.'."""
    return col_of(c).rlike(r"\A[A-Za-z0-9_]+\.[A-Za-z0-9_]+\z")


def source_id(c) -> Column:
    """Lineage id of an archive path.

    Characters other than ASCII letters, digits, '.', '-' and '_' become '_',
    runs of '_' collapse and '_' is trimmed from both ends; case and the
    extension are kept.
    """
    s = F.regexp_replace(col_of(c), r"[^A-Za-z0-9._-]", "_")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"\A_+|_+\z", "")


def epoch_seconds(c) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time read as UTC."""
    ts = col_of(c).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def file_fingerprint(path, size, modified_at) -> Column:
    """Manifest fingerprint: path, TAB, size in bytes, TAB, mtime in epoch seconds."""
    return F.concat_ws(
        "\t", col_of(path), col_of(size).cast("string"), epoch_seconds(modified_at).cast("string")
    )


def canonical_symbol(c) -> Column:
    """The canonical ``digits.EXCHANGE`` form of a symbol spelling, or null.

    ``sh600000`` / ``SZ000001`` style prefixes and ``.SH .SZ .BJ .XSHG .XSHE``
    suffixes (any case) resolve; bare codes, trailing dots and anything else
    give null. Canonical values map to themselves.
    """
    s = col_of(c)
    prefixed = r"(?i)\A(sh|sz|bj)([0-9]{6})\z"
    suffixed = r"(?i)\A([0-9]{6})\.(SH|SZ|BJ|XSHG|XSHE)\z"
    suffix = F.upper(F.regexp_extract(s, suffixed, 2))
    exchange = (
        F.when(suffix == "XSHG", F.lit("SH")).when(suffix == "XSHE", F.lit("SZ")).otherwise(suffix)
    )
    return (
        F.when(
            s.rlike(prefixed),
            F.concat(F.regexp_extract(s, prefixed, 2), F.lit("."),
                     F.upper(F.regexp_extract(s, prefixed, 1))),
        )
        .when(s.rlike(suffixed), F.concat(F.regexp_extract(s, suffixed, 1), F.lit("."), exchange))
        .otherwise(F.lit(None).cast("string"))
    )


# Three-digit code prefixes of A-shares per exchange:
# Shanghai 600, 601, 603, 605, 688, 689; Shenzhen 000-003, 300, 301;
# Beijing 430, 440, 830-839, 870-888, 920.
_A_SHARE_PREFIX = {
    "SH": r"\A(60[0135]|68[89])",
    "SZ": r"\A(00[0-3]|30[01])",
    "BJ": r"\A(430|440|83[0-9]|87[0-9]|88[0-8]|920)",
}


def is_a_share(c) -> Column:
    """True for Shanghai, Shenzhen or Beijing A-share codes.

    The symbol is trimmed and split at its last '.'; the right side, trimmed
    and upper-cased, is the exchange. The ASCII digits of the left side must
    number at least six and the first six must carry an A-share prefix of that
    exchange. Without a '.', any exchange's list may match; any other suffix,
    an empty one included, fails.
    """
    s = utrim(c)
    has_dot = F.instr(s, ".") > 0
    right = F.substring_index(s, ".", -1)
    left = F.when(has_dot, F.substring(s, F.lit(1), F.length(s) - F.length(right) - 1)).otherwise(s)
    digits = F.regexp_replace(left, r"[^0-9]", "")
    head = F.substring(digits, 1, 6)
    exch = F.upper(utrim(right))
    enough = F.length(digits) >= 6
    any_list = None
    for pattern in _A_SHARE_PREFIX.values():
        m = head.rlike(pattern)
        any_list = m if any_list is None else (any_list | m)
    by_exchange = F.lit(False)
    for name, pattern in _A_SHARE_PREFIX.items():
        by_exchange = F.when(exch == name, head.rlike(pattern)).otherwise(by_exchange)
    return F.coalesce(enough & F.when(has_dot, by_exchange).otherwise(any_list), F.lit(False))
