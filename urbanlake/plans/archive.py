"""Archiving landed objects: copy a feed prefix, or a day-of-month range of day folders.

Selection is column expressions over a manifest; copying runs on executors and its
results are written once to a table, which the summaries then read.  A failed copy is a
result row and never stops the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.functions.keys import normalize_prefix, rebase_key
from urbanlake.operators.ranking import global_row_number
from urbanlake.operators.manifest import drop_folder_markers, in_day_range, under_prefix, with_day_folder
from urbanlake.sinks.objects import copy_objects, copy_summary, run_once
from urbanlake.sources.objects import inventory_manifest
from urbanlake.sources.tables import read_table

PREFIX_RUN = "prefix"
DAY_RANGE_RUN = "day_range"
MIN_DAY = 21
MAX_DAY = 31


@dataclass(frozen=True)
class ArchiveRun:
    """Written results of one archive run and its parameters."""

    name: str
    results: DataFrame
    min_day: int | None = None
    max_day: int | None = None


def _check_prefixes(src_prefix: str, dst_prefix: str, same_store: bool) -> None:
    if same_store and dst_prefix.startswith(src_prefix):
        raise ValueError("the archive prefix lies inside the source prefix")


def prefix_plan(manifest: DataFrame, src_prefix: str, dst_prefix: str) -> DataFrame:
    """Keys under a plain-text prefix (no slash added), folder markers dropped, rebased."""
    selected = drop_folder_markers(under_prefix(manifest, src_prefix))
    return selected.select("key", rebase_key(F.col("key"), src_prefix, dst_prefix).alias("dest_key"))


def day_folders(manifest: DataFrame, prefix: str) -> DataFrame:
    """Keys under a normalised prefix with ``date_folder`` and its ``day`` of month."""
    p = normalize_prefix(prefix)
    return with_day_folder(drop_folder_markers(under_prefix(manifest, p)), p)


def day_range_plan(
    manifest: DataFrame, src_prefix: str, dst_prefix: str, min_day: int = MIN_DAY, max_day: int = MAX_DAY
) -> DataFrame:
    """Keys whose day folder's day of month lies in ``[min_day, max_day]``, rebased."""
    f = in_day_range(day_folders(manifest, src_prefix), min_day, max_day)
    return f.select(
        "key", "date_folder", "day", F.concat(F.lit(dst_prefix), F.col("rel")).alias("dest_key")
    )


def folders_seen(manifest: DataFrame, prefix: str) -> DataFrame:
    """Distinct day folders under the prefix before any day filter, ranked as text.

    The ranking is distributed (see :func:`urbanlake.operators.ranking.global_row_number`).
    """
    distinct = day_folders(manifest, prefix).select("date_folder").distinct()
    return global_row_number(distinct, "date_folder").select("date_folder", "rank")


def archive_prefix(
    manifest: DataFrame, src_root: str, dst_root: str, src_prefix: str, dst_prefix: str, results_path: str
) -> ArchiveRun:
    """Copy every object under ``src_prefix`` to ``dst_prefix``; results written once."""
    _check_prefixes(src_prefix, dst_prefix, src_root == dst_root)
    plan = prefix_plan(manifest, src_prefix, dst_prefix)
    return ArchiveRun(PREFIX_RUN, run_once(copy_objects(plan, src_root, dst_root), results_path))


def archive_day_range(
    manifest: DataFrame,
    src_root: str,
    dst_root: str,
    src_prefix: str,
    dst_prefix: str,
    results_path: str,
    min_day: int = MIN_DAY,
    max_day: int = MAX_DAY,
) -> ArchiveRun:
    """Copy objects whose day folder lies in the day range; results keep folder and day."""
    _check_prefixes(normalize_prefix(src_prefix), dst_prefix, src_root == dst_root)
    plan = day_range_plan(manifest, src_prefix, dst_prefix, min_day, max_day)
    copied = copy_objects(plan, src_root, dst_root)
    results = plan.join(copied.drop("dest_key"), "key").select(
        "key", "date_folder", "day", "dest_key", "ok", "error"
    )
    return ArchiveRun(DAY_RANGE_RUN, run_once(results, results_path), min_day, max_day)


def archive_summary(runs: list[ArchiveRun]) -> DataFrame:
    """One row per run: copies that succeeded and failed, with the day range if any."""
    frames = [
        copy_summary(r.results).select(
            F.lit(r.name).alias("run"),
            "copied",
            "failed",
            F.lit(r.min_day).cast("int").alias("min_day"),
            F.lit(r.max_day).cast("int").alias("max_day"),
        )
        for r in runs
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------------------
# Queries over the landed bucket inventory.

MANIFEST_PREFIX = "bronze/"
SENSOR_ARCHIVE_PREFIX = "bronze/sensor/velmora"


def list_object_manifest(spark: SparkSession, tables_dir: str, prefix: str = MANIFEST_PREFIX) -> DataFrame:
    """Every listed key under the prefix with its size."""
    return inventory_manifest(read_table(spark, tables_dir, "store_objects"), prefix)


def archive_folders_seen(spark: SparkSession, tables_dir: str, prefix: str = SENSOR_ARCHIVE_PREFIX) -> DataFrame:
    return folders_seen(inventory_manifest(read_table(spark, tables_dir, "store_objects")), prefix)


def object_inventory_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes, empty and unreadable objects per feed and city of ``bronze/``."""
    objects = read_table(spark, tables_dir, "store_objects")
    parts = F.split(F.col("object_key"), "/", 4)
    shaped = objects.select(
        F.get(parts, 0).alias("root"),
        F.get(parts, 1).alias("feed"),
        F.get(parts, 2).alias("city"),
        F.get(parts, 3).alias("more"),
        "object_key",
        "size",
        F.col("content").isNull().alias("unreadable"),
    ).where(
        (F.col("root") == "bronze")
        & (F.col("feed") != "")
        & (F.col("city") != "")
        & (F.col("more") != "")
        & ~F.col("object_key").endswith("/")
    )
    return shaped.groupBy("feed", "city").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").cast("long").alias("total_bytes"),
        F.count_if(F.col("size") == 0).alias("empty_objects"),
        F.count_if("unreadable").alias("unreadable"),
    )


LIST_OBJECT_MANIFEST_SQL = """
SELECT object_key AS key, size FROM store_objects WHERE starts_with(object_key, 'bronze/')
"""

ARCHIVE_FOLDERS_SEEN_SQL = """
SELECT date_folder, CAST(row_number() OVER (ORDER BY date_folder) AS INTEGER) AS rank FROM (
    SELECT DISTINCT split_part(substr(object_key, length('bronze/sensor/velmora/') + 1), '/', 1) AS date_folder
    FROM store_objects
    WHERE starts_with(object_key, 'bronze/sensor/velmora/') AND NOT ends_with(object_key, '/')
)
"""

OBJECT_INVENTORY_BY_FOLDER_SQL = """
SELECT feed, city, count(*) AS objects, CAST(sum(size) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE size = 0) AS empty_objects,
       count(*) FILTER (WHERE content IS NULL) AS unreadable
FROM (
    SELECT feed, city, substr(object_key, length('bronze/' || feed || '/' || city || '/') + 1) AS more,
           strpos(substr(object_key, length('bronze/') + 1), '/') > 0
           AND strpos(substr(object_key, length('bronze/' || feed || '/') + 1), '/') > 0 AS deep,
           size, content
    FROM (SELECT *, split_part(object_key, '/', 2) AS feed, split_part(object_key, '/', 3) AS city
          FROM store_objects) WHERE starts_with(object_key, 'bronze/') AND NOT ends_with(object_key, '/')
)
WHERE deep AND feed <> '' AND city <> '' AND more <> ''
GROUP BY feed, city
"""
