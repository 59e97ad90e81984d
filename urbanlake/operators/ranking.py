"""Global row numbers without funnelling every row through one task.

``row_number()`` over an unpartitioned window sorts the whole input in a single task.
Here the input is range-partitioned and sorted by the ranking column; each row gets its
position inside its partition, and each partition's offset is the running total of the
partition sizes before it, computed from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order_col: str, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order_col`` order.

    Ties are broken by the row's place within its partition, so give a unique column for
    a dense, repeatable numbering.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (
        df.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(offsets, "_part")
        .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
