"""Numeric coercions with the rules of Python's ``float()`` and ``int`` text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanlake.functions.json_text import variant_is_integer, variant_is_number, variant_type

# Python float() text grammar: optional sign, digits with single underscores between
# them, optional fraction and exponent; or inf / infinity / nan in any case.
_FLOAT_TEXT = (
    r"^[+-]?(?:(?:[0-9](?:_?[0-9])*)?\.[0-9](?:_?[0-9])*|[0-9](?:_?[0-9])*\.?)"
    r"(?:[eE][+-]?[0-9](?:_?[0-9])*)?$"
)
_NAN_TEXT = r"(?i)^[+-]?nan$"
_POS_INF_TEXT = r"(?i)^\+?inf(inity)?$"
_NEG_INF_TEXT = r"(?i)^-inf(inity)?$"
_INT_TEXT = r"^[+-]?[0-9]+$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def float_from_text(text: Column) -> Column:
    """``float(text)`` as Python computes it, or null where Python raises."""
    t = F.regexp_replace(text, _EDGE_SPACE, "")
    return (
        F.when(t.rlike(_FLOAT_TEXT), F.regexp_replace(t, "_", "").try_cast("double"))
        .when(t.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(t.rlike(_POS_INF_TEXT), F.lit(float("inf")))
        .when(t.rlike(_NEG_INF_TEXT), F.lit(float("-inf")))
    )


def float_from_variant(v: Column) -> Column:
    """A JSON number, boolean (1.0 / 0.0) or numeric string as a double, else null."""
    t = variant_type(v)
    return (
        F.when(variant_is_number(v), F.try_variant_get(v, "$", "double"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), 1.0).otherwise(0.0))
        .when(t == "STRING", float_from_text(F.try_variant_get(v, "$", "string")))
    )


def whole_from_variant(v: Column) -> Column:
    """A JSON integer, or a string of digits with optional sign (trimmed), as a long."""
    t = variant_type(v)
    s = F.regexp_replace(F.try_variant_get(v, "$", "string"), _EDGE_SPACE, "")
    return (
        F.when(variant_is_integer(v), F.try_variant_get(v, "$", "long"))
        .when((t == "STRING") & s.rlike(_INT_TEXT), s.try_cast("long"))
    )
