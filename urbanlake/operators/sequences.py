"""Ordered-sequence operators that stay balanced when one key is very hot.

Looking at consecutive events of a key normally means a window partitioned by the key,
which puts every event of a hot key (a sensor with a third of all rows) into one task.
Here each key's timeline is cut into fixed time buckets.  The distinct times are
shuffled once by (key, bucket); on that partitioning, consecutive pairs inside a bucket
come from a window, and a per-bucket first/last summary (one small row per key and
bucket) comes from an aggregation, both without another shuffle.  The pair that crosses
from one non-empty bucket to the next comes from a window over the summaries.  The union
of both is exactly the set of consecutive pairs of the key's distinct times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlake.functions.time import MICROS_PER_HOUR, floor_div


@dataclass(frozen=True)
class Timeline:
    """Consecutive pairs ``(key, prev_us, us)`` and per-bucket ``(key, _bucket, _first, _last)``."""

    pairs: DataFrame
    buckets: DataFrame

    def spans(self, key: str) -> DataFrame:
        """First and last time per key, from the bucket summaries."""
        return self.buckets.groupBy(key).agg(F.min("_first").alias("lo"), F.max("_last").alias("hi"))


def timeline(df: DataFrame, key: str, micros: str, bucket_micros: int = MICROS_PER_HOUR,
             tasks: int | None = None) -> Timeline:
    """Build the bucketed timeline of ``micros`` (epoch microseconds, nulls ignored) per key.

    A task holds its share of the times in memory; ``tasks`` sets how many share them (default: the session's
    number of shuffle partitions).
    """
    shared = [tasks] if tasks else []
    times = (
        df.where(F.col(micros).isNotNull())
        .select(key, micros, floor_div(F.col(micros), bucket_micros).alias("_bucket"))
        .repartition(*shared, key, "_bucket")
        .distinct()
    )
    inside = (
        times.withColumn(
            "prev_us", F.lag(micros).over(Window.partitionBy(key, "_bucket").orderBy(micros))
        )
        .where(F.col("prev_us").isNotNull())
        .select(key, "prev_us", F.col(micros).alias("us"))
    )
    buckets = times.groupBy(key, "_bucket").agg(F.min(micros).alias("_first"), F.max(micros).alias("_last"))
    edges = (
        buckets.repartition(*shared, key)
        .withColumn("prev_us", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
        .where(F.col("prev_us").isNotNull())
        .select(key, "prev_us", F.col("_first").alias("us"))
    )
    return Timeline(inside.unionByName(edges), buckets)


def consecutive_pairs(
    df: DataFrame,
    key: str,
    micros: str,
    bucket_micros: int = MICROS_PER_HOUR,
    tasks: int | None = None,
) -> DataFrame:
    """Consecutive distinct times per key: rows ``(key, prev_us, us)`` with ``prev_us < us``."""
    return timeline(df, key, micros, bucket_micros, tasks).pairs
