"""Feed-level operators: dating rows, sentinel handling, per-feed projections.

A feed is a table of CSV lines: the weather and pollution feeds carry their reading time
as text in ``time_date``; the sensor feed carries epoch nanoseconds as text in
``time_nano``.  Measurements may hold the sentinel ``-999`` for a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.time import date_from_text, nanos_from_text, with_nanos_time
from urbanlake.sources.tables import read_table

# Missing-value sentinel used by the measurement columns of all three feeds.
SENTINEL = -999.0

# Feed name -> landed table name.
FEED_TABLES = {
    "weather": "weather_readings",
    "pollution": "pollution_readings",
    "sensor": "sensor_readings",
}

# Measurement columns (doubles) of each feed, in table order.
FEED_MEASURES = {
    "weather": ["temperature_c", "humidity_pct", "wind_speed_ms", "pressure_hpa"],
    "pollution": ["pm10", "pm25", "no2", "o3", "co"],
    "sensor": ["value"],
}


def measure(c: str | Column) -> Column:
    """A measurement with the ``-999`` sentinel turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != F.lit(SENTINEL), col)


def dated(df: DataFrame, feed: str) -> DataFrame:
    """Add ``date`` (and ``timestamp`` for the sensor feed) to a feed's rows."""
    if feed == "sensor":
        return with_nanos_time(df, "time_nano")
    return df.withColumn("date", date_from_text("time_date"))


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The landed rows of a feed with their derived date; undated rows are kept."""
    return dated(read_table(spark, tables_dir, FEED_TABLES[feed]), feed)


def read_dated_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The landed rows of a feed that have a usable date.

    The sensor feed is filtered on the parsed nanoseconds before the time columns are
    derived, so the filter evaluates the cheap parse only once per row.
    """
    if feed == "sensor":
        rows = read_table(spark, tables_dir, FEED_TABLES[feed])
        return dated(rows.where(nanos_from_text("time_nano").isNotNull()), feed)
    return read_feed(spark, tables_dir, feed).where(F.col("date").isNotNull())


def metric_key(c: str = "metric") -> Column:
    """Metric name folded for grouping: trimmed and lower-cased (``Noise_dB`` is ``noise_db``)."""
    return F.lower(F.trim(F.col(c)))


def city_key(c: str | Column) -> Column:
    """City name folded for joining sources: white space trimmed, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
