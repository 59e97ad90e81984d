"""Helpers shared by the operators: saved tables, and running totals over all rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlake.session import new_workspace

PART = ["part_file", "part_block", "part_task"]
PART_FIELDS = "part_file string, part_block long, part_task int"


def saved(df: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps, and retries after a lost executor, then see the same rows in the same files.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_part(df: DataFrame) -> DataFrame:
    """Add the columns PART, which name the piece of a file (or the task) that a row comes from."""
    return df.select(
        "*",
        F.input_file_name().alias("part_file"),
        F.input_file_block_start().alias("part_block"),
        F.spark_partition_id().alias("part_task"),
    )


def running(batches: Iterable[pa.RecordBatch], size: str, group: str | None = None) -> Iterator[pa.RecordBatch]:
    """Append ``before``: the total ``size`` of the earlier rows of the same part (and ``group``)."""
    totals: dict[tuple, int] = {}
    for batch in batches:
        sizes = batch.column(size).to_numpy(zero_copy_only=False).astype(np.int64)
        names = [*PART, *([group] if group else [])]
        keys = zip(*(batch.column(k).to_pylist() for k in names), strict=True)
        before = np.empty(len(sizes), np.int64)
        for i, (key, n) in enumerate(zip(keys, sizes.tolist(), strict=True)):
            before[i] = done = totals.get(key, 0)
            totals[key] = done + n
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], [*batch.schema.names, "before"])


def part_starts(df: DataFrame, size: str, group: str | None = None) -> DataFrame:
    """For each part (and ``group``): the total ``size`` of the parts before it, as ``part_start``.

    Parts follow each other in the order of their files. The table has one row per part and
    group, however many rows the parts have. It is saved, so that a join with it knows its size and
    leaves the rows where they are while it is small.
    """
    by = [group] if group else []
    earlier = Window.partitionBy(*by).orderBy(*PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*PART, *by).agg(F.sum(size).alias("part_size"))
    start = F.coalesce(F.sum("part_size").over(earlier), F.lit(0))
    return saved(parts.select(*PART, *by, start.alias("part_start")), "part-starts")
