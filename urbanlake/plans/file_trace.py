"""Follow each feed file from its first write through notification, registration and relay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.notifications import has_bucket_and_key, starts_with_any
from urbanlake.plans.registry import ACCEPTED_RECORDS_SQL, ALLOWED_PREFIXES, notification_records
from urbanlake.plans.relay import first_record_keys
from urbanlake.sources.tables import read_table


def trace_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed file that any stage knows of, with null times for the stages it never reached.

    ``relayed_at`` is the first relay event that names the file, if the bucket has its bytes. Each stage adds narrow
    rows that are reduced by key before and after one shuffle, so a file with very many events is never gathered.
    """
    read = lambda table: read_table(spark, tables_dir, table)
    yes = F.lit(True)
    accepted = F.col("good") & has_bucket_and_key() & starts_with_any(F.col("key"), ALLOWED_PREFIXES)
    stages = [
        # A deletion makes a file known, but is not a write.
        read("object_versions").select(
            F.col("object_key").alias("key"), F.when(F.col("content").isNotNull(), F.col("written_at")).alias("written_at")
        ),
        read("store_objects").select(F.col("object_key").alias("key"), yes.alias("listed"), F.col("content").isNotNull().alias("readable")),
        notification_records(read("notification_messages")).where(accepted).select(
            "key", F.col("received_at").alias("announced_at"), yes.alias("registered")
        ),
        read("file_registry").select(F.col("filename").alias("key"), yes.alias("registered")),
        first_record_keys(read("relay_events"), keep=("invoked_at",)).select(
            F.col("src_key").alias("key"), F.col("invoked_at").alias("relayed_at"), yes.alias("only_relayed")
        ),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stages)
    rows = rows.where(starts_with_any(F.col("key"), ALLOWED_PREFIXES) & ~F.col("key").endswith("/"))
    some = lambda c: F.coalesce(F.bool_or(c), F.lit(False))
    files = rows.groupBy("key").agg(
        F.min("written_at").alias("written_at"),
        some("listed").alias("listed"),
        F.min("announced_at").alias("announced_at"),
        some("registered").alias("registered"),
        F.when(some("readable"), F.min("relayed_at")).alias("relayed_at"),
        F.bool_and(F.coalesce("only_relayed", F.lit(False))).alias("only_relayed"),
    )
    return files.where(~F.col("only_relayed")).drop("only_relayed")


# ---------------------------------------------------------------------------------------
# DuckDB statement (views named like the tables).

_FEED_FILE = "(" + " OR ".join(f"starts_with(key, '{p}')" for p in ALLOWED_PREFIXES) + ") AND NOT ends_with(key, '/')"

TRACE_LANDED_FILES_SQL = f"""
WITH a AS (SELECT key, min(received_at) AS announced_at FROM ({ACCEPTED_RECORDS_SQL}) GROUP BY key),
v AS (SELECT object_key AS key, min(written_at) FILTER (WHERE content IS NOT NULL) AS written_at FROM object_versions GROUP BY 1),
e AS (
    SELECT json_extract_string(TRY_CAST(event AS JSON), '$.Records[0].s3.object.key') AS key, min(invoked_at) AS relayed_at
    FROM relay_events
    WHERE json_valid(event) AND json_type(TRY_CAST(event AS JSON)) = 'OBJECT'
      AND json_type(TRY_CAST(event AS JSON), '$.Records') = 'ARRAY'
    GROUP BY 1
),
k AS (
    SELECT key FROM a UNION SELECT key FROM v UNION SELECT object_key FROM store_objects UNION SELECT filename FROM file_registry
)
SELECT k.key, v.written_at, s.object_key IS NOT NULL AS listed, a.announced_at,
       a.key IS NOT NULL OR k.key IN (SELECT filename FROM file_registry) AS registered,
       CASE WHEN s.content IS NOT NULL THEN e.relayed_at END AS relayed_at
FROM k LEFT JOIN a USING (key) LEFT JOIN v USING (key) LEFT JOIN e USING (key) LEFT JOIN store_objects s ON s.object_key = k.key
WHERE {_FEED_FILE.replace("key", "k.key")}
"""
