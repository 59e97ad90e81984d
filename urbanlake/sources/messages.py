"""Queue messages and requests landed as files in a folder, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared layout of landed messages: arrival order, receipt time and the raw body.
MESSAGE_SCHEMA = "seq bigint, received_at timestamp, body string"


def read_messages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    schema: str = MESSAGE_SCHEMA,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One row per landed message with a declared schema (no inference pass).

    ``fmt`` is the landing format (``json`` lines or ``parquet``).  With ``streaming``
    the folder is read as a file stream, each file once.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).format(fmt)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
