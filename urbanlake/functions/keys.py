"""Object-key expressions: prefixes, rebasing, folder and day parsing, base names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_prefix(prefix: str) -> str:
    """Add a trailing ``/`` to a non-empty prefix that lacks one."""
    return prefix if not prefix or prefix.endswith("/") else prefix + "/"


def relative_key(key: Column, prefix: str) -> Column:
    """The rest of ``key`` after a plain-text ``prefix``."""
    return F.substr(key, F.lit(len(prefix) + 1)) if prefix else key


def rebase_key(key: Column, src_prefix: str, dst_prefix: str) -> Column:
    """Swap a source prefix for a destination prefix, keeping the relative path."""
    return F.concat(F.lit(dst_prefix), relative_key(key, src_prefix))


def first_segment(rel: Column) -> Column:
    """Text before the first ``/`` (all of it when there is none)."""
    return F.substring_index(rel, "/", 1)


def folder_day(date_folder: Column) -> Column:
    """Day of month of a ``dd-MM-yyyy`` folder: the text before the first ``-`` read as an
    optionally signed decimal number, else null.  Month and year are not checked."""
    head = F.substring_index(date_folder, "-", 1)
    return F.when(head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("long"))


def base_name(key: Column) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(key, "/", -1)


def flatten_key(key: Column, prefix: str = "processed/") -> Column:
    """Output prefix plus the key's base name."""
    return F.concat(F.lit(prefix), base_name(key))
