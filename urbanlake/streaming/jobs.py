"""Streaming forms of the ingestion jobs.

Sources are folders that receive files (CSV feed files, or Parquet files of queue
messages); progress lives in a checkpoint folder, so a stopped query restarts where it
left off.  Sinks are either Spark's exactly-once file sink (curated feed) or
``foreachBatch`` writes into ``batch_id`` partitions in dynamic-overwrite mode, which a
replayed batch simply rewrites.  Requests or messages redelivered in a later batch are
removed with :func:`urbanlake.sinks.keyed.unseen` before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanlake.functions.time import utc_hour, with_nanos_time
from urbanlake.plans import orders as order_plan
from urbanlake.plans import registry as registry_plan
from urbanlake.plans import relay as relay_plan
from urbanlake.sinks.keyed import compact, latest_by_key, read_current, read_log, unseen, write_batch
from urbanlake.sources.arrivals import gather_arrivals
from urbanlake.sources.csv_tree import CSV_OPTIONS, SENSOR_SCHEMA

MESSAGE_SCHEMA = "seq bigint, message_id string, received_at timestamp, body string"
REQUEST_SCHEMA = "seq bigint, request_id string, received_at timestamp, body string"
RELAY_EVENT_SCHEMA = "seq bigint, invoked_at timestamp, event string"


def _check_gathered(gathered: str | None, available_now: bool) -> None:
    if gathered and not available_now:
        raise ValueError("files are gathered once, at the start: use available_now, or leave gathered out")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def read_feed_stream(spark: SparkSession, landing: str, schema: str = SENSOR_SCHEMA,
                     max_files_per_trigger: int | None = None, gathered: str | None = None) -> DataFrame:
    """Sensor CSV files arriving below ``landing`` (any depth) as a stream.

    With a folder ``gathered`` the files that are there now are first loaded into few large ones below it (see
    :func:`urbanlake.sources.arrivals.gather_arrivals`), which the stream reads instead. That suits runs that work off
    a backlog of many small files and end. A checkpoint belongs to one of the two ways: do not change between them.
    """
    reader = spark.readStream.schema(schema).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(gather_arrivals(spark, landing, gathered, schema)) if gathered else reader.csv(landing)


def read_message_stream(spark: SparkSession, landing: str, schema: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files landing in a folder (queue messages, requests, events)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def stream_sensor_feed(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute",
                       max_files_per_trigger: int | None = None, gathered: str | None = None) -> StreamingQuery:
    """Ingest sensor files as they land into the date-partitioned curated dataset.

    Each file is processed once: the file source records processed files in the
    checkpoint, and the Parquet file sink commits each batch's files to its log, so a
    reader of ``target`` sees every committed row exactly once. For ``gathered`` see
    :func:`read_feed_stream`.
    """
    _check_gathered(gathered, available_now)
    rows = with_nanos_time(read_feed_stream(spark, landing, SENSOR_SCHEMA, max_files_per_trigger, gathered))
    # One writer per date and batch keeps each micro-batch to a file per date.
    curated = rows.where(F.col("timestamp").isNotNull()).repartition("date")
    writer = (
        curated.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(target)


def sensor_hourly_counts_stream(spark: SparkSession, landing: str, result: str, checkpoint: str,
                                available_now: bool = True, interval: str = "1 minute",
                                max_files_per_trigger: int | None = None,
                                gathered: str | None = None) -> StreamingQuery:
    """Running reading counts per city and UTC hour while sensor files stream in.

    The counts are streaming aggregation state, so late readings (even days behind)
    update their hour; no watermark drops them.  Each batch's updated counts go to
    ``result`` in its own batch partition; :func:`hourly_counts` reads the latest value
    per key.

    Every batch saves each part of the state, used or not, so a new query deals its state to as many parts as tasks
    can run at once, rather than to the session's shuffle partitions. A restarted one keeps the parts that it has.
    For ``gathered`` see :func:`read_feed_stream`.
    """
    _check_gathered(gathered, available_now)
    rows = with_nanos_time(read_feed_stream(spark, landing, SENSOR_SCHEMA, max_files_per_trigger, gathered))
    counts = (
        rows.where(F.col("timestamp").isNotNull())
        .groupBy("city", utc_hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, result, batch_id))
    )
    parts = "spark.sql.shuffle.partitions"
    before = spark.conf.get(parts, None)
    spark.conf.set(parts, spark.sparkContext.defaultParallelism)
    try:  # the query takes a copy of the settings when it starts
        return _trigger(writer, available_now, interval).start()
    finally:
        spark.conf.unset(parts) if before is None else spark.conf.set(parts, before)


HOURLY_KEYS = (["city", "hour"], ["batch_id"], ["readings"])


def hourly_counts(spark: SparkSession, result: str, snapshots: str | None = None) -> DataFrame:
    """Current count per city and hour: the value from the latest batch that updated it.

    With ``snapshots`` (see :func:`compact_hourly_counts`) only the batches written after
    the newest snapshot are read from the log.
    """
    if snapshots:
        current = read_current(spark, result, snapshots, *HOURLY_KEYS)
    else:
        current = latest_by_key(spark.read.parquet(result), *HOURLY_KEYS)
    return current.select("city", "hour", "readings")


def compact_hourly_counts(spark: SparkSession, result: str, snapshots: str) -> int | None:
    """Fold the running counts written so far into a snapshot (safe while the stream runs)."""
    return compact(spark, result, snapshots, *HOURLY_KEYS)


def stream_order_requests(spark: SparkSession, landing: str, orders_path: str, outcomes_path: str,
                          checkpoint: str, available_now: bool = True, interval: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate and store order requests as they arrive.

    Per batch: drop copies within the batch and requests already answered by an earlier
    batch, then store accepted orders and, only after that succeeded, the outcomes.
    """
    requests = read_message_stream(spark, landing, REQUEST_SCHEMA, max_files_per_trigger)

    def run(df: DataFrame, batch_id: int) -> None:
        fresh = unseen(order_plan.distinct_requests(df), [outcomes_path], "seq", batch_id)
        order_plan.ingest_orders(fresh, orders_path, outcomes_path, batch_id)

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return _trigger(writer, available_now, interval).start()


def stream_file_registry(spark: SparkSession, landing: str, registry_log: str, dead_letters: str,
                         checkpoint: str, available_now: bool = True, interval: str = "1 minute",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Register arriving files from the notification stream, with dead letters.

    A message redelivered in a later batch is skipped when an earlier batch already
    wrote a registration or dead letter for its ``seq``; a message that produced neither
    produces nothing again.
    """
    messages = read_message_stream(spark, landing, MESSAGE_SCHEMA, max_files_per_trigger)

    def run(df: DataFrame, batch_id: int) -> None:
        fresh = unseen(registry_plan.distinct_messages(df), [registry_log, dead_letters], "seq", batch_id)
        registry_plan.register_files(fresh, registry_log, dead_letters, batch_id)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return _trigger(writer, available_now, interval).start()


def stream_file_relay(spark: SparkSession, landing: str, src_root: str, dst_root: str, rows_path: str,
                      checkpoint: str, available_now: bool = True, interval: str = "1 minute",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Relay announced objects as relay events arrive.

    Per destination, a batch's highest done ``seq`` is copied only when it beats every
    earlier batch's, so the folder ends with the bytes of the overall winner whatever the
    batch boundaries.  The status rows are written last, so a batch that is replayed copies
    again what it may not have finished.
    """
    events = read_message_stream(spark, landing, RELAY_EVENT_SCHEMA, max_files_per_trigger)

    def run(df: DataFrame, batch_id: int) -> None:
        fresh = unseen(df.distinct(), [rows_path], "seq", batch_id)
        rows = relay_plan.copy_winners(
            relay_plan.relay_rows(fresh, src_root), src_root, dst_root, f"{rows_path}_copies/batch_id={batch_id}",
            earlier=read_log(spark, rows_path, batch_id), replace_own=True,
        )
        write_batch(rows, rows_path, batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return _trigger(writer, available_now, interval).start()


def relay_rows_table(spark: SparkSession, rows_path: str) -> DataFrame:
    """All relayed rows with ``final`` marking each destination's overall winner."""
    rows = spark.read.parquet(rows_path).select("seq", "src_key", "dest_key", "status")
    return relay_plan.mark_final(rows)
