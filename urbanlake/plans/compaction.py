"""Merge the many small files that repeated appends leave in a dataset partitioned by date.

Parquet folders have no transactions, so a run first saves a copy of the dates it is going to replace, compares its
row counts with the dataset's, and notes in its journal that the copy is complete. Only then are the dates
overwritten from the copy. If that breaks off, the next run does it again from the same copy before it looks for
small files, so no row is lost or doubled. Nothing else may write to the dataset in the meantime.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.session import new_workspace
from urbanlake.sinks.keyed import last_batch, read_log, write_batch
from urbanlake.sinks.objects import run_once
from urbanlake.sources.objects import list_objects

FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Journal:
    """What compaction runs of one dataset have saved and finished, below one folder of their own."""

    root: str

    @property
    def ready(self) -> str:
        return f"{self.root}/ready"

    @property
    def finished(self) -> str:
        return f"{self.root}/finished"

    def last(self, spark: SparkSession, path: str) -> DataFrame | None:
        """The dates of the last run in a log: date, files (to write), copy (where the rows are)."""
        log = read_log(spark, path)
        return None if log is None else log.where(F.col("batch_id") == last_batch(log))


def date_files(spark: SparkSession, target: str) -> DataFrame:
    """Data files and bytes of each date folder, empty files included."""
    files = list_objects(spark, target).where(~F.col("key").rlike(r"(^|/)[._]"))
    date = F.regexp_extract("key", r"^date=([0-9-]+)/", 1).try_cast("date")
    counted = files.groupBy(date.alias("date")).agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    return counted.where("date is not null")


def _replace_dates(dates: DataFrame, target: str) -> None:
    """Overwrite the ``dates`` of the target from their copy, each in its number of files."""
    first = dates.first()
    if first is None:
        return
    spark, copy = dates.sparkSession, first["copy"]
    rows = spark.read.parquet(copy)
    # A row's file follows from its values, so that a task that runs again writes the same rows.
    part = F.pmod(F.xxhash64(*(F.col(c) for c in rows.columns)), F.col("files"))
    spread = rows.join(F.broadcast(dates.select("date", "files")), "date").withColumn("_part", part)
    rows = spread.repartition("date", "_part").select(*rows.columns)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(target)


def compact_dates(spark: SparkSession, target: str, journal: Journal, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite each date of ``target`` that has more files than its bytes need at ``file_bytes`` a file.

    Returns date, rows, files_before and files_after for all dates. Dates whose files are few enough are left alone, so
    a second run changes nothing. The copies stay in the session's shared folder and can be removed once a run is over.
    """
    before = run_once(date_files(spark, target), new_workspace(spark, "files-before"))
    ready, finished = last_batch(read_log(spark, journal.ready)), last_batch(read_log(spark, journal.finished))
    if ready > finished:
        _replace_dates(journal.last(spark, journal.ready), target)
        write_batch(journal.last(spark, journal.ready).drop("batch_id"), journal.finished, ready)
    now = run_once(date_files(spark, target), new_workspace(spark, "files-now"))
    needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    dates = now.where(F.col("files") > needed).select("date", needed.cast("int").alias("files"))
    if not dates.isEmpty():
        copy = new_workspace(spark, "compaction-copy")
        rows = spark.read.parquet(target).join(F.broadcast(dates.select("date")), "date", "left_semi")
        rows.write.partitionBy("date").parquet(copy)
        per_date = lambda path: spark.read.parquet(path).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
        copied = per_date(copy).withColumnRenamed("rows", "copied")
        wrong = dates.join(per_date(target), "date", "left").join(copied, "date", "left").where("not rows <=> copied")
        if not wrong.isEmpty():
            raise RuntimeError(f"the copy in {copy} lacks rows of {target}: nothing was replaced")
        write_batch(dates.withColumn("copy", F.lit(copy)), journal.ready, ready + 1)
        _replace_dates(journal.last(spark, journal.ready), target)
        write_batch(journal.last(spark, journal.ready).drop("batch_id"), journal.finished, ready + 1)
    spark.catalog.refreshByPath(target)
    rows = spark.read.parquet(target).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    after = date_files(spark, target).select("date", F.col("files").alias("files_after"))
    report = before.select("date", F.col("files").alias("files_before")).join(after, "date").join(rows, "date", "left")
    report = report.select("date", F.coalesce("rows", F.lit(0)).alias("rows"), "files_before", "files_after")
    return run_once(report, new_workspace(spark, "compaction-report"))
