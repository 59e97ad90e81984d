"""Time parsing that does not depend on the session time zone.

Feeds carry reading times either as text (``time_date``) or as epoch nanoseconds written
as text (``time_nano``).  Dates are always UTC dates; they are computed with integer
arithmetic on microseconds so that the result is the same whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# White space characters trimmed from both ends of text fields.
_SPACE_CHARS = " \t\n\r\f\u000b"
# A text date: year-month-day with 1 or 2 digit month and day, then the end of the
# text or a space or 'T' (whatever follows is ignored).
_TEXT_DATE = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T]|$)"
# A whole, optionally signed decimal number.
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks, form feeds)."""
    return F.btrim(_col(c), F.lit(_SPACE_CHARS))


def date_from_text(c: str | Column) -> Column:
    """Date of a text reading time, or null.

    The trimmed text must start with a real calendar date written ``yyyy-M-d`` and then
    end or continue after a space or ``T``; the rest (a clock time, an offset, words) is
    ignored, so ``2022-04-01T23:30:00-05:00`` is 1 April.  Impossible dates such as
    ``2022-02-30`` and other layouts such as ``01-04-2022`` give null.
    """
    head = F.regexp_extract(strip_space(_col(c).cast("string")), _TEXT_DATE, 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-M-d"))


def nanos_from_text(c: str | Column) -> Column:
    """Epoch nanoseconds from text: the trimmed text must be a whole 64-bit number."""
    s = strip_space(_col(c).cast("string"))
    return F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("long"))


def floor_div(n: Column, d: int) -> Column:
    """Integer division of a long rounding toward minus infinity, exact for any long."""
    d_lit = F.lit(d).cast("long")
    behind = F.when((n % d_lit) < 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return F.call_function("div", n, d_lit) - behind


def micros_from_nanos(nanos: Column, exact: bool = True) -> Column:
    """Microseconds since the epoch from nanoseconds.

    ``exact`` floors with integer arithmetic; ``exact=False`` goes through a double
    (``nanos / 1e9`` seconds), which rounds some values to a neighbouring microsecond.
    """
    if exact:
        return floor_div(nanos, 1000)
    return F.floor(nanos.cast("double") / F.lit(1e3)).cast("long")


def date_from_micros(micros: Column) -> Column:
    """UTC calendar date of an epoch-microsecond value."""
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return date_from_micros(F.unix_micros(_col(ts)))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def with_text_date(df, column: str = "time_date", out: str = "date"):
    """Add ``date`` derived from a text reading time (see :func:`date_from_text`)."""
    return df.withColumn(out, date_from_text(column))


def with_nanos_time(df, column: str = "time_nano", exact: bool = True):
    """Add ``timestamp`` and ``date`` from epoch nanoseconds written as text.

    The trimmed text must be a whole 64-bit number; the timestamp is that many
    nanoseconds after 1970-01-01 UTC floored to the microsecond, and ``date`` its UTC
    date.  Anything else leaves both null.  An existing ``timestamp`` or ``date``
    column is replaced.
    """
    micros = micros_from_nanos(nanos_from_text(column), exact)
    return df.withColumn("timestamp", F.timestamp_micros(micros)).withColumn(
        "date", date_from_micros(micros)
    )


_TEXT_HOUR = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([0-9]{1,2}):[0-9]{2}"


def hour_from_text(c: str | Column) -> Column:
    """Start of the clock hour of a text reading time (as written, offset ignored), or null."""
    s = strip_space(_col(c).cast("string"))
    d = date_from_text(c)
    h = F.regexp_extract(s, _TEXT_HOUR, 1)
    hour = F.when(h != "", h.cast("int"))
    micros = F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY) + hour.cast("long") * F.lit(MICROS_PER_HOUR)
    return F.when(hour.between(0, 23), F.timestamp_micros(micros))


# A full text time: yyyy-MM-dd HH:mm:ss, then the end of the text or a space.
_TEXT_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?: |$)"


def micros_from_text(c: str | Column) -> Column:
    """Epoch microseconds of a text reading time written ``yyyy-MM-dd HH:mm:ss`` in UTC, or null.

    The trimmed text may go on after a space. Other layouts and impossible dates or times give null.
    """
    s = strip_space(_col(c).cast("string"))
    part = lambda i: F.regexp_extract(s, _TEXT_TIME, i)
    day = F.unix_date(F.try_to_date(F.nullif(part(1), F.lit("")), "yyyy-MM-dd")).cast("long")
    seconds = part(2).try_cast("long") * 3600 + part(3).try_cast("long") * 60 + part(4).try_cast("long")
    return day * F.lit(MICROS_PER_DAY) + seconds * F.lit(1_000_000)
