"""File registry from object-created notifications.

Messages are rows ``(seq, message_id, received_at, body)``; rows sharing ``seq`` are one
message delivered again.  Each good message's records become registry entries when the
object key lies under one of the allowed feed prefixes; bad bodies and records without a
bucket or key go to a dead-letter table instead of failing the batch.  The registry is a
change log keyed by ``filename`` (last write wins by ``(seq, pos)``) layered over an
existing registry snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from urbanlake.functions.notifications import (
    has_bucket_and_key,
    is_message,
    message_records,
    parse_records,
    starts_with_any,
)
from urbanlake.functions.time import utc_date
from urbanlake.session import new_workspace, reliable_checkpoint
from urbanlake.sinks.keyed import latest_by_key, write_batch
from urbanlake.sources.tables import read_table

# Feeds whose files are registered (case-sensitive key prefixes).
ALLOWED_PREFIXES = ["bronze/pollution/", "bronze/sensor/", "bronze/weather/"]

INVALID_BODY = "invalid body"
MISSING_BUCKET_OR_KEY = "missing bucket or key"
QUANTILE_ACCURACY = 10_000
TOP_FILES = 10

REGISTRY_COLUMNS = ["seq", "pos", "filename", "status", "timestamp"]
DEAD_LETTER_COLUMNS = ["seq", "pos", "body", "error"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``seq``.  Redelivered copies are identical rows, so a hash-based
    ``distinct`` removes them without the sort that keeping a first row would need."""
    return messages.distinct()


def notification_records(messages: DataFrame) -> DataFrame:
    """Records of distinct messages, bad bodies included as rows with ``good`` false."""
    return parse_records(distinct_messages(messages))


def registrations(records: DataFrame, prefixes: list[str] = ALLOWED_PREFIXES) -> DataFrame:
    """Change-log rows for accepted records: ``filename`` is the key as written, status 0,
    ``timestamp`` the processing time in epoch seconds."""
    return records.where(
        F.col("good") & has_bucket_and_key() & starts_with_any(F.col("key"), prefixes)
    ).select(
        "seq",
        "pos",
        F.col("key").alias("filename"),
        F.lit(0).cast("int").alias("status"),
        F.unix_seconds(F.current_timestamp()).alias("timestamp"),
    )


def dead_letters(records: DataFrame) -> DataFrame:
    """Bad messages (``pos`` null) and records without a bucket or key, with the reason."""
    return records.where(~F.col("good") | ~has_bucket_and_key()).select(
        "seq",
        "pos",
        "body",
        F.when(~F.col("good"), F.lit(INVALID_BODY)).otherwise(F.lit(MISSING_BUCKET_OR_KEY)).alias(
            "error"
        ),
    )


def register_files(
    messages: DataFrame,
    registry_log_path: str,
    dead_letter_path: str,
    batch_id: int = 0,
    prefixes: list[str] = ALLOWED_PREFIXES,
) -> int:
    """Register one batch of messages; returns the number of distinct messages.

    The parsed records are checkpointed once so that the dead-letter and registry writes
    read the same rows (and one processing time) without parsing twice.  Dead letters are
    written first, then the change-log rows; any store error propagates and fails the
    batch, and a replay rewrites the same ``batch_id``.
    """
    obs = Observation("messages")
    distinct = distinct_messages(messages).observe(obs, F.count(F.lit(1)).alias("messages"))
    records = parse_records(distinct)
    staged = registrations(records, prefixes).select(*REGISTRY_COLUMNS, F.lit(True).alias("_reg"))
    staged = reliable_checkpoint(
        staged.unionByName(
            dead_letters(records).select("seq", "pos", "body", "error", F.lit(False).alias("_reg")),
            allowMissingColumns=True,
        )
    )
    write_batch(staged.where(~F.col("_reg")).select(*DEAD_LETTER_COLUMNS), dead_letter_path, batch_id)
    write_batch(staged.where(F.col("_reg")).select(*REGISTRY_COLUMNS), registry_log_path, batch_id)
    return int(obs.get.get("messages", 0))


def current_registry(base: DataFrame, log: DataFrame) -> DataFrame:
    """Merge the change log over a registry snapshot: one row per filename.

    Snapshot rows rank below every logged registration; among logged rows the greatest
    ``(seq, pos)`` wins.  ``last_seq`` is null for files only in the snapshot.
    """
    snap = base.select(
        "filename",
        F.lit(0).alias("_logged"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("int").alias("pos"),
        F.col("status").cast("int").alias("status"),
        F.col("timestamp").cast("long").alias("timestamp"),
    )
    logged = log.select(
        "filename", F.lit(1).alias("_logged"), "seq", "pos", "status", "timestamp"
    )
    return latest_by_key(
        snap.unionByName(logged), ["filename"], ["_logged", "seq", "pos"], ["status", "timestamp"]
    ).select("filename", "status", "timestamp", F.col("seq").alias("last_seq"))


def write_registry_snapshot(registry: DataFrame, path: str) -> None:
    """Write the merged registry to a new path (an existing path is an error: the merge
    may be reading the previous snapshot, and a path is never replaced in place)."""
    registry.write.mode("errorifexists").parquet(path)


# ---------------------------------------------------------------------------------------
# Queries over the landed notification messages.


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notification_records(read_table(spark, tables_dir, "notification_messages"))


def parse_notification_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every good message, nothing filtered."""
    return _records(spark, tables_dir).where(F.col("good")).select(
        "seq", "pos", "bucket", "key", "event_name", "event_time", "size"
    )


def _read_registry_log(messages: DataFrame, path: str) -> DataFrame:
    """The change log that ``register_files`` made of ``messages``, which can be without rows."""
    schema = registrations(parse_records(messages)).select(*REGISTRY_COLUMNS).schema
    return messages.sparkSession.read.schema(schema).parquet(path)


def register_arriving_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the registration job into a fresh workspace and read the change log back."""
    work = new_workspace(spark, "registry")
    messages = read_table(spark, tables_dir, "notification_messages")
    register_files(messages, f"{work}/registry_log", f"{work}/dead_letters")
    return _read_registry_log(messages, f"{work}/registry_log")


def notification_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dead_letters(_records(spark, tables_dir))


def current_file_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the messages, merge over the existing registry, write the merged table.

    The change log stays readable next to the merged snapshot in the workspace.
    """
    work = new_workspace(spark, "registry")
    messages = read_table(spark, tables_dir, "notification_messages")
    register_files(messages, f"{work}/registry_log", f"{work}/dead_letters")
    merged = current_registry(
        read_table(spark, tables_dir, "file_registry"), _read_registry_log(messages, f"{work}/registry_log")
    )
    write_registry_snapshot(merged, f"{work}/registry")
    return spark.read.parquet(f"{work}/registry")


def registry_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current registry files per feed (second key segment) and status."""
    merged = current_registry(
        read_table(spark, tables_dir, "file_registry"),
        registrations(_records(spark, tables_dir)),
    )
    return (
        merged.withColumn("feed", F.get(F.split("filename", "/"), 1))
        .groupBy("feed", "status")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def most_registered_files(spark: SparkSession, tables_dir: str, k: int = TOP_FILES) -> DataFrame:
    """The ``k`` filenames registered most often (ties: filename ascending)."""
    counts = (
        registrations(_records(spark, tables_dir))
        .groupBy("filename")
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    top = counts.orderBy(F.desc("registrations"), F.asc("filename")).limit(k)
    w = Window.orderBy(F.desc("registrations"), F.asc("filename"))
    return top.select(F.row_number().over(w).alias("rank"), "filename", "registrations")


def notification_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, distinct messages, records, registrations and dead letters per day.

    Everything is attributed to the UTC day its message was received.  One scan: copies
    are counted while collapsing them (hash aggregation), each distinct message's records
    are counted inside its array with higher-order functions (no explode), and one more
    aggregation sums per day.
    """
    raw = read_table(spark, tables_dir, "notification_messages")
    messages = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    parsed = messages.select("received_at", "copies", is_message(F.col("body")).alias("good"), "body").select(
        "received_at", "copies", "good", F.when(F.col("good"), message_records(F.col("body"))).alias("records")
    )
    good, arr = F.col("good"), F.col("records")

    def complete(r):
        return F.coalesce((r["s3"]["bucket"]["name"] != "") & (r["s3"]["object"]["key"] != ""), F.lit(False))

    def accepted(r):
        return complete(r) & starts_with_any(r["s3"]["object"]["key"], ALLOWED_PREFIXES)

    def count(c):
        # size(null) is -1 when ANSI mode is off, so test for null explicitly.
        return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))

    per_message = parsed.select(
        utc_date("received_at").alias("day"),
        "copies",
        count(arr).alias("records"),
        count(F.filter(arr, accepted)).alias("accepted"),
        (count(F.filter(arr, lambda r: ~complete(r))) + F.when(good, 0).otherwise(1)).alias("dead"),
    )
    return per_message.groupBy("day").agg(
        F.sum("copies").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("records").cast("long").alias("records"),
        F.sum("accepted").cast("long").alias("accepted"),
        F.sum("dead").cast("long").alias("dead_letters"),
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, with their delivery count."""
    return (
        read_table(spark, tables_dir, "notification_messages")
        .groupBy("seq")
        .agg(F.first("message_id").alias("message_id"), F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def notification_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of notification lag per feed and day."""
    recs = _records(spark, tables_dir)
    accepted = recs.where(
        F.col("good") & has_bucket_and_key() & starts_with_any(F.col("key"), ALLOWED_PREFIXES)
    ).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1e6)
    q = F.percentile_approx("lag", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        accepted.select(
            F.get(F.split("key", "/"), 1).alias("feed"),
            utc_date("received_at").alias("day"),
            lag.alias("lag"),
        )
        .groupBy("feed", "day")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("feed", "day", "records", F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p95_lag_s"))
    )


def unregistered_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed files that neither the registry nor an accepted notification covers."""
    objects = read_table(spark, tables_dir, "store_objects").select(
        F.col("object_key").alias("key"), "size"
    )
    candidates = objects.where(
        starts_with_any(F.col("key"), ALLOWED_PREFIXES) & ~F.col("key").endswith("/")
    )
    registered = (
        read_table(spark, tables_dir, "file_registry")
        .select("filename")
        .unionByName(registrations(_records(spark, tables_dir)).select("filename"))
        .distinct()
    )
    return candidates.join(registered, candidates.key == registered.filename, "left_anti")


# ---------------------------------------------------------------------------------------
# DuckDB statements of the deterministic reports (views named like the tables).

_PREFIX_TEST = " OR ".join(f"starts_with(key, '{p}')" for p in ALLOWED_PREFIXES)

_RECORDS_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) seq, received_at, body FROM notification_messages),
g AS (
    SELECT seq, received_at, body,
           COALESCE(json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS good
    FROM m
),
x AS (
    SELECT seq, received_at, body, CAST(json_extract(TRY_CAST(body AS JSON), '$.Records') AS JSON[]) AS recs
    FROM g WHERE good AND json_type(json_extract(TRY_CAST(body AS JSON), '$.Records')) = 'ARRAY'
),
r AS (
    SELECT seq, received_at, body, CAST(pos AS INTEGER) AS pos, recs[pos + 1] AS rec
    FROM x, LATERAL (SELECT unnest(range(len(recs))) AS pos)
),
rec AS (
    SELECT seq, received_at, body, true AS good, pos,
           json_extract_string(rec, '$.s3.bucket.name') AS bucket,
           json_extract_string(rec, '$.s3.object.key') AS key,
           json_extract_string(rec, '$.eventName') AS event_name,
           json_extract_string(rec, '$.eventTime') AS event_time_text,
           TRY_CAST(json_extract_string(rec, '$.s3.object.size') AS BIGINT) AS size
    FROM r
),
records AS (
    SELECT seq, received_at, body, good, CAST(NULL AS INTEGER) AS pos, NULL AS bucket, NULL AS key,
           NULL AS event_name, NULL AS event_time_text, CAST(NULL AS BIGINT) AS size
    FROM g WHERE NOT good
    UNION ALL
    SELECT * FROM rec
),
classified AS (
    SELECT *, good AND COALESCE(bucket <> '' AND key <> '', false) AS complete,
           CASE WHEN regexp_matches(event_time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z$')
                THEN try_strptime(event_time_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time
    FROM records
)
"""

_ACCEPTED = f"complete AND ({_PREFIX_TEST})"

ACCEPTED_RECORDS_SQL = _RECORDS_SQL + f"""
SELECT seq, pos, received_at, key FROM classified WHERE {_ACCEPTED}
"""

PARSE_NOTIFICATION_RECORDS_SQL = _RECORDS_SQL + """
SELECT seq, pos, bucket, key, event_name, event_time, size FROM classified WHERE good
"""

NOTIFICATION_DEAD_LETTERS_SQL = _RECORDS_SQL + """
SELECT seq, pos, body, CASE WHEN NOT good THEN 'invalid body' ELSE 'missing bucket or key' END AS error
FROM classified WHERE NOT complete
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT seq, any_value(message_id) AS message_id, count(*) AS deliveries
FROM notification_messages GROUP BY seq HAVING count(*) > 1
"""

NOTIFICATION_VOLUME_DAILY_SQL = _RECORDS_SQL + f"""
, d AS (
    SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS deliveries,
           count(DISTINCT seq) AS messages
    FROM notification_messages GROUP BY ALL
), p AS (
    SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
           count(*) FILTER (WHERE good) AS records,
           count(*) FILTER (WHERE {_ACCEPTED}) AS accepted,
           count(*) FILTER (WHERE NOT complete) AS dead_letters
    FROM classified GROUP BY ALL
)
SELECT d.day, deliveries, messages, COALESCE(records, 0) AS records,
       COALESCE(accepted, 0) AS accepted, COALESCE(dead_letters, 0) AS dead_letters
FROM d LEFT JOIN p USING (day)
"""

MOST_REGISTERED_FILES_SQL = _RECORDS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY registrations DESC, filename) AS INTEGER) AS rank, filename, registrations
FROM (SELECT key AS filename, count(*) AS registrations FROM classified WHERE {_ACCEPTED} GROUP BY key)
ORDER BY registrations DESC, filename LIMIT 10
"""

REGISTRY_STATUS_COUNTS_SQL = _RECORDS_SQL + f"""
, merged AS (
    SELECT filename, status FROM file_registry
    WHERE filename NOT IN (SELECT key FROM classified WHERE {_ACCEPTED})
    UNION ALL
    SELECT DISTINCT key, 0 FROM classified WHERE {_ACCEPTED}
)
SELECT CASE WHEN strpos(filename, '/') > 0 THEN split_part(filename, '/', 2) END AS feed,
       status, count(*) AS files
FROM merged GROUP BY ALL
"""

UNREGISTERED_OBJECTS_SQL = _RECORDS_SQL + f"""
SELECT object_key AS key, size FROM store_objects
WHERE ({_PREFIX_TEST.replace('key', 'object_key')}) AND NOT ends_with(object_key, '/')
  AND object_key NOT IN (SELECT filename FROM file_registry)
  AND object_key NOT IN (SELECT key FROM classified WHERE {_ACCEPTED})
"""


def registry_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of landing: feed files landed in the bucket and how many are registered.

    Landed files are bucket objects under the allowed feed prefixes (folder markers left
    out), dated by ``last_modified``; a file counts as registered when the registry
    snapshot or an accepted notification names it.  ``backlog`` is what is still missing,
    to watch the notification pipeline day by day.
    """
    objects = read_table(spark, tables_dir, "store_objects").where(
        starts_with_any(F.col("object_key"), ALLOWED_PREFIXES) & ~F.col("object_key").endswith("/")
    ).select(F.col("object_key").alias("key"), utc_date("last_modified").alias("day"))
    registered = (
        read_table(spark, tables_dir, "file_registry")
        .select("filename")
        .unionByName(registrations(_records(spark, tables_dir)).select("filename"))
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    joined = objects.join(registered, objects.key == registered.filename, "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.coalesce("registered", F.lit(False))).alias("registered"),
    ).withColumn("backlog", F.col("landed") - F.col("registered"))


REGISTRY_BACKLOG_DAILY_SQL = _RECORDS_SQL + f"""
, reg AS (
    SELECT filename FROM file_registry
    UNION
    SELECT key FROM classified WHERE {_ACCEPTED}
)
SELECT CAST(last_modified AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS landed,
       count(*) FILTER (WHERE object_key IN (SELECT filename FROM reg)) AS registered,
       count(*) - count(*) FILTER (WHERE object_key IN (SELECT filename FROM reg)) AS backlog
FROM store_objects
WHERE ({_PREFIX_TEST.replace('key', 'object_key')}) AND NOT ends_with(object_key, '/')
GROUP BY ALL
"""
