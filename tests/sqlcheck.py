"""Compare a Spark query with a DuckDB statement over the same landed tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["weather_readings", "pollution_readings", "sensor_readings", "store_objects",
          "notification_messages", "order_requests", "relay_events", "estimate_responses",
          "file_registry", "object_versions"]


def connect(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else (v if math.isinf(v) else float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(df, con, sql):
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert list(df.columns) == cols
    assert len(got) == len(want)
    assert got == want
