"""DuckDB spellings of the parsing rules, used to state query results as SQL.

Each helper returns a SQL expression text equivalent to the Spark column function of
the same name in :mod:`urbanlake.functions.time`.
"""

from __future__ import annotations


def strip_space_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def text_date_sql(expr: str) -> str:
    s = strip_space_sql(f"CAST({expr} AS VARCHAR)")
    return (
        f"CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T].*)?$', 's') "
        f"THEN CAST(try_strptime(regexp_extract({s}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), "
        f"'%Y-%m-%d') AS DATE) END"
    )


def nanos_sql(expr: str) -> str:
    s = strip_space_sql(expr)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS BIGINT) END)"


def floor_div_sql(expr: str, d: int) -> str:
    return f"(({expr}) // {d} - CASE WHEN ({expr}) % {d} < 0 THEN 1 ELSE 0 END)"


def nanos_micros_sql(expr: str) -> str:
    return floor_div_sql(nanos_sql(expr), 1000)


def micros_timestamp_sql(micros: str) -> str:
    return f"make_timestamp({micros})"


def micros_date_sql(micros: str) -> str:
    return f"(DATE '1970-01-01' + CAST({floor_div_sql(micros, 86400000000)} AS INTEGER))"


def utc_date_sql(ts: str) -> str:
    return micros_date_sql(f"epoch_us({ts})")


def text_micros_sql(expr: str) -> str:
    s = strip_space_sql(f"CAST({expr} AS VARCHAR)")
    full = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return (
        f"CASE WHEN regexp_matches({s}, '{full}( .*)?$', 's') "
        f"THEN epoch_us(try_strptime(regexp_extract({s}, '{full}'), '%Y-%m-%d %H:%M:%S')) END"
    )
