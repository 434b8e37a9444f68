"""Column expressions over parsed JSON (Spark ``VARIANT`` values).

Vendor responses arrive as JSON text of unknown shape. They are parsed once
with ``parse_json`` and then inspected with variant casts, which return null
instead of failing when a value has another type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions import col_of

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_object(v) -> Column:
    """The value as ``map<string,variant>`` when it is a JSON object, else null."""
    return F.try_variant_get(col_of(v), "$", "map<string,variant>")


def as_array(v) -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(col_of(v), "$", "array<variant>")


def json_double(v) -> Column:
    """A JSON number, or a string that is wholly a plain decimal, as a double.

    Strings are not trimmed. Booleans, arrays, objects, JSON null and SQL
    null give null.
    """
    v = col_of(v)
    t = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))
        .when((t == "STRING") & text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def json_text(v) -> Column:
    """A JSON string as is; JSON null or a missing value as null; else JSON text."""
    v = col_of(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def first_present(obj, keys) -> Column:
    """Value of the first key present in a ``map<string,variant>``.

    A key holding JSON null is present: its variant null wins over later
    keys, exactly like the vendor key-alias rule requires.
    """
    m = col_of(obj)
    return F.coalesce(*[F.try_element_at(m, F.lit(k)) for k in keys])
