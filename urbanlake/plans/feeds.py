"""Raw feed CSV trees to date-partitioned Parquet.

One action per run: the tree is scanned once (with a declared schema), the date is
derived with built-in expressions, rows are counted before and after dropping undated
ones with ``observe`` during the write itself, and the output is rebalanced by date
(see :func:`urbanlake.sinks.parquet.write_by_date`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.time import with_nanos_time, with_text_date
from urbanlake.sinks.parquet import write_by_date
from urbanlake.sources.csv_tree import SENSOR_SCHEMA, read_csv_tree


@dataclass(frozen=True)
class FeedRun:
    """Row audit of one partitioning run."""

    rows_in: int
    rows_dated: int

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_dated


def audited(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row audit (all rows, rows with a date) that is filled by the next action."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows_in"), F.count("date").alias("rows_dated")), obs


def drop_undated(df: DataFrame) -> DataFrame:
    return df.where(F.col("date").isNotNull())


def _run(df: DataFrame, target: str, mode: str, name: str, rebalance: bool = True) -> FeedRun:
    checked, obs = audited(df, name)
    write_by_date(drop_undated(checked), target, mode, rebalance=rebalance)
    m = obs.get
    return FeedRun(int(m.get("rows_in", 0)), int(m.get("rows_dated", 0)))


def partition_text_feed(
    spark: SparkSession,
    source: str,
    target: str,
    schema: str | None = None,
    mode: str = "append",
    time_column: str = "time_date",
    rebalance: bool = True,
) -> FeedRun:
    """Weather or pollution CSV tree to Parquet partitioned by the reading's date.

    The date comes from the row's text time, never from the folder name; rows without a
    usable date are dropped and counted.
    """
    df = read_csv_tree(spark, source, schema)
    return _run(with_text_date(df, time_column), target, mode, "text_feed", rebalance)


def partition_sensor_feed(
    spark: SparkSession,
    source: str,
    target: str,
    schema: str | None = SENSOR_SCHEMA,
    mode: str = "append",
    exact: bool = True,
    rebalance: bool = True,
) -> FeedRun:
    """Sensor CSV tree to Parquet partitioned by date, with ``timestamp`` from nanoseconds."""
    df = read_csv_tree(spark, source, schema)
    return _run(with_nanos_time(df, "time_nano", exact), target, mode, "sensor_feed", rebalance)


def read_curated(spark: SparkSession, target: str) -> DataFrame:
    """A curated dataset read back; filters on ``date`` prune whole partitions."""
    return spark.read.parquet(target.strip())
