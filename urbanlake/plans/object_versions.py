"""Objects that are rewritten or deleted in place: what changed, and an archive kept up to date.

The write history has a row for each write or deletion of a key, the content being null for a deletion. Versions
are compared by checksum and length, so contents travel only where they are copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.keys import rebase_key
from urbanlake.operators.nearest import with_nearest
from urbanlake.sinks.objects import run_once, write_objects
from urbanlake.sources.tables import read_table


def _bytes_of(content: str = "content") -> Column:
    """Checksum and length of a version's bytes; null for a deletion."""
    known = F.struct(F.sha2(content, 256).alias("digest"), F.octet_length(content).cast("long").alias("bytes"))
    return F.when(F.col(content).isNotNull(), known)


def rewrites(versions: DataFrame) -> DataFrame:
    """One row per key with two or more versions: how often it changed, shrank or was deleted.

    Each write is compared with the one before it, deletions in between being skipped.
    """
    narrow = versions.select("object_key", "written_at", "version_id", _bytes_of().alias("now"))
    seen = with_nearest(narrow, ["object_key"], ["written_at", "version_id"], "now")
    kept = F.col("now").isNotNull()
    last = F.max(F.struct("written_at", "version_id", F.col("now.bytes").alias("bytes")))
    return (
        seen.groupBy("object_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(kept).alias("versions"),
            F.count_if(~kept).alias("deletions"),
            F.count_if(F.col("now.digest") != F.col("before.digest")).alias("changed"),
            F.count_if(F.col("now.bytes") < F.col("before.bytes")).alias("shrunk"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
            last["bytes"].alias("current_bytes"),
        )
        .where("rows >= 2")
        .drop("rows")
    )


def audit_object_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the landing bucket that were rewritten or deleted in place."""
    return rewrites(read_table(spark, tables_dir, "object_versions"))


def archive_plan(versions: DataFrame, since: str | None, until: str, prefix: str, archive_prefix: str) -> DataFrame:
    """What an archive made at ``since`` needs to hold the bucket of ``until`` (both exclusive, UTC).

    One row per key held at either instant: object_key, dest_key, version_id (the version to copy), copied_bytes and
    action: ``new``, ``gone``, ``changed`` if the bytes differ, else ``same``. Without ``since`` the archive is empty.
    """
    keys = versions.where(F.col("object_key").startswith(prefix) & ~F.col("object_key").endswith("/"))
    version = F.struct("written_at", "version_id", _bytes_of().alias("held"))
    instant = lambda text: F.lit(f"{text}+00:00").cast("timestamp")
    at = lambda text: F.max(F.when(F.col("written_at") < instant(text), version))
    nothing = F.lit(None).cast("struct<written_at: timestamp, version_id: long, held: struct<digest: string, bytes: long>>")
    states = keys.groupBy("object_key").agg((at(since) if since else F.first(nothing)).alias("old"), at(until).alias("new"))
    old, new = F.col("old.held"), F.col("new.held")
    action = (
        F.when(old.isNull(), "new").when(new.isNull(), "gone").when(old["digest"] != new["digest"], "changed").otherwise("same")
    )
    copied = F.col("action").isin("new", "changed")
    return (
        states.where(old.isNotNull() | new.isNotNull())
        .select("object_key", "new", action.alias("action"))
        .select(
            "object_key",
            rebase_key(F.col("object_key"), prefix, archive_prefix).alias("dest_key"),
            "action",
            F.when(copied, F.col("new.version_id")).alias("version_id"),
            F.when(copied, F.col("new.held.bytes")).otherwise(0).alias("copied_bytes"),
        )
    )


def update_archive(
    versions: DataFrame, archive_root: str, since: str | None, until: str, results_path: str,
    prefix: str = "bronze/", archive_prefix: str = "archive/",
) -> DataFrame:
    """Bring the archive at ``archive_root`` from the bucket's state at ``since`` to that at ``until``.

    Only new and changed objects are copied; deleted ones keep their archived copy. Returns the plan's rows with
    ``ok`` and ``error``, written once to ``results_path``: a failed copy stops no other and can be seen there.
    """
    plan = archive_plan(versions, since, until, prefix, archive_prefix)
    plan = run_once(plan, f"{results_path}_plan")
    needed = plan.where("version_id is not null").select("version_id", "dest_key")
    contents = needed.join(versions.select("version_id", "content"), "version_id").select("dest_key", "content")
    copied = run_once(write_objects(contents, archive_root, content_type=None), f"{results_path}_copies")
    results = plan.join(copied, "dest_key", "left").withColumn("ok", F.coalesce("ok", F.lit(True)))
    return run_once(results, results_path)


# ---------------------------------------------------------------------------------------
# DuckDB statements (views named like the tables).

AUDIT_OBJECT_REWRITES_SQL = """
WITH c AS (
    SELECT version_id, lag(content) OVER (PARTITION BY object_key ORDER BY written_at, version_id) AS previous
    FROM object_versions WHERE content IS NOT NULL
)
SELECT object_key, count(content) AS versions, count(*) - count(content) AS deletions,
       count(*) FILTER (WHERE content <> previous) AS changed,
       count(*) FILTER (WHERE octet_length(content) < octet_length(previous)) AS shrunk,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at,
       arg_max_null(octet_length(content), (written_at, version_id)) AS current_bytes
FROM object_versions LEFT JOIN c USING (version_id)
GROUP BY object_key HAVING count(*) >= 2
"""
