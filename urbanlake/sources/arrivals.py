"""CSV files that land one by one, gathered in a few large Parquet files for a stream to read.

A file stream looks up, opens and logs every file by itself, and a batch takes seconds however small its files are. A
backlog of very many small files is therefore loaded by the executors first.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from urbanlake.sinks.keyed import last_batch, read_log, write_batch
from urbanlake.sources.csv_tree import CSV_OPTIONS, csv_files, merged_paths


def _load(spark: SparkSession, landing: str, noted: str, rows: str, run: int, schema: str) -> None:
    log = read_log(spark, noted)
    paths = [] if log is None else merged_paths(spark, landing, log.where(F.col("batch_id") == run))
    reader = spark.read.options(**CSV_OPTIONS).schema(schema)
    write_batch(reader.csv(paths) if paths else spark.createDataFrame([], schema), rows, run)


def gather_arrivals(spark: SparkSession, landing: str, gathered: str, schema: str) -> str:
    """Load the files that are new below ``landing``; returns the folder that has the rows of all files so far.

    A run first notes which files it takes, then publishes their rows in one step. If it breaks off in between, the
    next run finishes it from its note, so each file is loaded once. Only one run may work on ``gathered`` at a time.
    """
    noted, rows = f"{gathered}/files", f"{gathered}/rows"
    seen = read_log(spark, noted)
    last = last_batch(seen)
    if last > last_batch(read_log(spark, rows)):
        _load(spark, landing, noted, rows, last, schema)
    files = csv_files(spark, landing)
    if seen is not None:
        files = files.join(seen.select("key"), "key", "left_anti")
    write_batch(files, noted, last + 1)
    _load(spark, landing, noted, rows, last + 1, schema)
    return rows
