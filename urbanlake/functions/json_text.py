"""Strict JSON checks on text columns.

Spark's JSON reader is lenient: it accepts single quotes and ``NaN`` unless told not to,
and it ignores text after the first value.  A body counts as a JSON object here only when
all of these hold: its first non-blank character is ``{``; wrapped in ``[`` and ``]`` it
is an array of exactly one element (so no trailing text or second value); and the strict
reader (no single quotes, no ``NaN``/``Infinity`` tokens) parses it without a corrupt
record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse ``text`` into a struct of ``schema_ddl`` plus a ``_corrupt`` text field."""
    return F.from_json(text, f"{schema_ddl}, {CORRUPT} string", STRICT_JSON_OPTIONS)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one well-formed JSON object (``parsed`` from
    :func:`parse_object` of the same text)."""
    starts = text.rlike(r"^[ \t\n\r]*\{")
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == F.lit(1)
    # The list parser stops at the list's end and the object parser at the object's: text after either
    # gets past one of them only.
    alone = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == F.lit(1)
    return F.coalesce(starts & single & alone & parsed[CORRUPT].isNull(), F.lit(False))


def variant_type(v: Column) -> Column:
    """Upper-case type name of a variant value (``STRING``, ``BIGINT``, ``DECIMAL(4,1)``, ...)."""
    return F.schema_of_variant(v)


def variant_is_number(v: Column) -> Column:
    t = variant_type(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def variant_is_integer(v: Column) -> Column:
    return variant_type(v).isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def variant_is_missing(v: Column) -> Column:
    """Absent field or JSON ``null``."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))
