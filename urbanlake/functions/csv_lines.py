"""Lines of small CSV files held as bytes in a column, such as objects or their versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def whole_lines(content: Column) -> Column:
    """The lines that end in a line feed; text after the last one belongs to an unfinished upload and is left out.

    Bytes that are no UTF-8 become replacement characters.
    """
    lines = F.split(F.make_valid_utf8(content.cast("string")), "\n")
    return F.slice(lines, F.lit(1), F.greatest(F.size(lines) - 1, F.lit(0)))


def has_header(lines: Column, header: str | Column) -> Column:
    """True when there is a first line and it is exactly ``header``."""
    return F.coalesce(F.get(lines, 0) == header, F.lit(False))


def after_header(lines: Column) -> Column:
    """All lines but the first."""
    return F.slice(lines, F.lit(2), F.size(lines))


def number_from_text(text: Column) -> Column:
    """A decimal number, or null if the text is none."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))
