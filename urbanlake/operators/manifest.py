"""Selections over object manifests ``(key, size)`` and announced object references.

Each is a column predicate, so it runs in the scan's codegen stage and, on manifests read
from Parquet, reaches the scan as a pushed filter where Spark can push it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.keys import first_segment, folder_day, normalize_prefix, relative_key
from urbanlake.functions.notifications import has_bucket_and_key, starts_with_any


def drop_folder_markers(manifest: DataFrame, key: str = "key") -> DataFrame:
    """Drop keys that end in ``/`` (zero-byte folder markers)."""
    return manifest.where(~F.col(key).endswith("/"))


def under_prefix(manifest: DataFrame, prefix: str, normalize: bool = False, key: str = "key") -> DataFrame:
    """Keep keys under a plain-text prefix; ``normalize`` first adds a missing ``/``.

    Without normalising, ``p/grad`` also matches ``p/grad2/x``.
    """
    p = normalize_prefix(prefix) if normalize else prefix
    return manifest.where(F.col(key).startswith(p)) if p else manifest


def with_day_folder(manifest: DataFrame, prefix: str, key: str = "key") -> DataFrame:
    """Add ``rel`` (key after the prefix), ``date_folder`` and its ``day`` of month."""
    rel = relative_key(F.col(key), prefix)
    return (
        manifest.withColumn("rel", rel)
        .withColumn("date_folder", first_segment(F.col("rel")))
        .withColumn("day", folder_day(F.col("date_folder")))
    )


def in_day_range(with_days: DataFrame, min_day: int = 21, max_day: int = 31) -> DataFrame:
    """Keep rows whose folder day of month lies in ``[min_day, max_day]``; unparsable
    days are skipped.  Month and year are not looked at."""
    return with_days.where(F.col("day").between(min_day, max_day))


def in_allowed_prefixes(refs: DataFrame, prefixes: list[str], key: str = "key") -> DataFrame:
    """Keep references whose key starts with one of the prefixes (case-sensitive)."""
    return refs.where(starts_with_any(F.col(key), prefixes))


def check_object_refs(refs: DataFrame) -> DataFrame:
    """Add ``error`` for references with a missing or empty bucket or key."""
    return refs.withColumn("error", F.when(~has_bucket_and_key(), F.lit("missing bucket or key")))
