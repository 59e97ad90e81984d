"""Keep sensor readings in step with files that are rewritten or deleted after they landed.

New versions arrive in any order. A batch writes the lines of each file's newest version, if no earlier batch has
seen a newer one, and notes that version; readings count only while theirs is the file's newest. Nothing is
changed in place, so a batch that is replayed just writes its own part again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanlake.functions.csv_lines import has_header, number_from_text, whole_lines
from urbanlake.functions.time import with_nanos_time
from urbanlake.plans.landed_files import HEADERS
from urbanlake.sinks.keyed import latest_by_key, read_log, write_batch
from urbanlake.sinks.parquet import write_by_date

VERSION_SCHEMA = "version_id bigint, object_key string, written_at timestamp, content binary"
VERSION = ["written_at", "version_id"]
READING_COLUMNS = ["object_key", "line_no", "time_nano", "sensor_id", "metric", "value", "timestamp", "date"]


@dataclass(frozen=True)
class SyncTables:
    """The change logs of one synchronised feed, below one folder."""

    root: str

    @property
    def versions(self) -> str:
        """The newest version of each file that a batch has met, with its status: readings, deleted or bad header."""
        return f"{self.root}/versions"

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"


def file_readings(versions: DataFrame) -> DataFrame:
    """The readings in the lines of each version: those with four fields and a usable time.

    ``line_no`` counts all lines after the header, from 1.
    """
    lines = versions.select("object_key", *VERSION, F.posexplode(whole_lines(F.col("content"))).alias("line_no", "line"))
    fields = F.split("line", ",")
    names = HEADERS["sensor"].split(",")
    rows = lines.where((F.col("line_no") > 0) & (F.size(fields) == len(names))).select(
        "object_key", *VERSION, F.col("line_no").cast("long").alias("line_no"),
        *(F.get(fields, i).alias(name) for i, name in enumerate(names)),
    )
    return with_nanos_time(rows.withColumn("value", number_from_text(F.col("value")))).where("timestamp is not null")


def apply_versions(batch: DataFrame, tables: SyncTables, batch_id: int, prefix: str = "bronze/sensor/") -> None:
    """Take up one batch of versions (VERSION_SCHEMA) of the files below ``prefix``."""
    spark = batch.sparkSession
    files = batch.where(F.col("object_key").startswith(prefix) & ~F.col("object_key").endswith("/"))
    newest = latest_by_key(files, ["object_key"], VERSION, [])
    known = read_log(spark, tables.versions, batch_id)
    if known is not None:
        known = latest_by_key(known.join(newest.select("object_key"), "object_key", "left_semi"), ["object_key"], VERSION, [])
        known = known.select("object_key", F.struct(*VERSION).alias("known"))
        fresh = F.col("known").isNull() | (F.struct(*VERSION) > F.col("known"))
        newest = newest.join(known, "object_key", "left").where(fresh).drop("known")
    taken = files.join(newest, ["object_key", *VERSION], "left_semi").dropDuplicates(["object_key", "version_id"])
    usable = has_header(whole_lines(F.col("content")), HEADERS["sensor"])
    status = F.when(F.col("content").isNull(), "deleted").when(usable, "readings").otherwise("bad header")
    taken = taken.withColumn("status", status)
    write_batch(file_readings(taken.where("status = 'readings'")), tables.readings, batch_id)
    write_batch(taken.select("object_key", *VERSION, "status"), tables.versions, batch_id)


def file_states(spark: SparkSession, tables: SyncTables) -> DataFrame:
    """The newest version of every file with its status; those set aside for their header have ``bad header``."""
    return latest_by_key(spark.read.parquet(tables.versions), ["object_key"], VERSION, ["status"])


def current_readings(spark: SparkSession, tables: SyncTables) -> DataFrame:
    """The readings in the newest versions of all files."""
    states = file_states(spark, tables).where("status = 'readings'").select("object_key", "version_id")
    readings = read_log(spark, tables.readings)
    if readings is None:
        readings = with_nanos_time(
            spark.createDataFrame([], "object_key string, version_id long, line_no long, time_nano string, sensor_id string, metric string, value double")
        )
    return readings.join(states, ["object_key", "version_id"], "left_semi").select(*READING_COLUMNS)


def publish_readings(spark: SparkSession, tables: SyncTables, target: str) -> DataFrame:
    """Write the current readings as a new dataset partitioned by date, for readers that need no history."""
    write_by_date(current_readings(spark, tables), target)
    return spark.read.parquet(target).select(*READING_COLUMNS)


def sync_sensor_files(
    spark: SparkSession, landing: str, tables: SyncTables, checkpoint: str, available_now: bool = True,
    interval: str = "1 minute", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the versions that land as Parquet files (VERSION_SCHEMA) in ``landing``."""
    reader = spark.readStream.schema(VERSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(landing)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: apply_versions(batch, tables, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
