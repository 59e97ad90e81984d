"""Date-partitioned Parquet output."""

from __future__ import annotations

from pyspark.sql import DataFrame

WRITE_MODES = ("append", "overwrite", "dynamic")


def write_by_date(
    df: DataFrame,
    target: str,
    mode: str = "append",
    partition_column: str = "date",
    rebalance: bool = True,
) -> None:
    """Write Parquet partitioned by ``date``.

    ``append`` adds files (a rerun duplicates rows); ``overwrite`` replaces the whole
    target; ``dynamic`` replaces only the date partitions present in ``df``, which makes a
    rerun of the same input leave the target unchanged.

    By default rows are rebalanced by date first, so each date lands in a few large files
    and adaptive execution splits a date that holds a large share of rows over several
    tasks.  Without it each scan task writes one file per date it meets, and Spark packs
    several input files of different day folders into one task, so the file count grows
    with tasks times dates (measured: 9,867 files instead of 68 for 300k sensor rows).
    ``rebalance=False`` suits inputs already split one date per task.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    if rebalance:
        df = df.hint("rebalance", partition_column)
    writer = df.write.partitionBy(partition_column)
    if mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode("append")
    writer.parquet(target.strip())
