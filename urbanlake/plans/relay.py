"""Relaying announced objects into a flat ``processed/`` folder, and reading them whole.

A relay event is a bare ``{"Records": [...]}`` document; only its first record counts.
The destination is ``processed/`` plus the key's base name, so different keys collide:
per destination the successful event with the highest ``seq`` wins, and only the winners
are copied, so the folder holds exactly the winners' bytes whatever the task order.  An
object that cannot be read makes its events errors, and the next highest ``seq`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.keys import flatten_key
from urbanlake.functions.notifications import is_message, message_records
from urbanlake.session import reliable_checkpoint
from urbanlake.sinks.objects import copy_objects, run_once
from urbanlake.sources.objects import probe_objects, read_objects

PROCESSED_PREFIX = "processed/"
CONTENT_TYPE = "text/csv"
DONE = "done"
ERROR = "error"
ROW_COLUMNS = ["seq", "src_key", "dest_key", "status", "final"]


def _records(column: str):
    return F.when(is_message(F.col(column)), message_records(F.col(column)))


def first_record_keys(events: DataFrame, column: str = "event", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The columns ``keep`` and ``src_key``: the first record's object key of each event, null if none."""
    return events.select(*keep, F.get(_records(column), F.lit(0))["s3"]["object"]["key"].alias("src_key"))


def announced_keys(events: DataFrame, column: str = "event") -> DataFrame:
    """Distinct object keys of every record of every event, non-empty and not folders."""
    keys = events.select(F.explode(_records(column)).alias("r")).select(F.col("r.s3.object.key").alias("key"))
    return keys.where(
        F.col("key").isNotNull() & (F.col("key") != "") & ~F.col("key").endswith("/")
    ).distinct()


def relay_rows(events: DataFrame, src_root: str, prefix: str = PROCESSED_PREFIX) -> DataFrame:
    """Status rows ``(seq, src_key, dest_key, status)`` with readability probed on executors."""
    probed = probe_objects(first_record_keys(events), src_root, "src_key")
    done = F.col("found") & ~F.col("src_key").endswith("/")
    return probed.select(
        "seq",
        "src_key",
        F.when(done, flatten_key(F.col("src_key"), prefix)).alias("dest_key"),
        F.when(done, F.lit(DONE)).otherwise(F.lit(ERROR)).alias("status"),
    )


def winners(rows: DataFrame) -> DataFrame:
    """``(dest_key, seq, src_key)`` of the done row with the highest ``seq`` of each destination."""
    best = F.max(F.struct("seq", "src_key")).alias("best")
    return rows.where(F.col("status") == DONE).groupBy("dest_key").agg(best).select("dest_key", "best.*")


def mark_final(rows: DataFrame) -> DataFrame:
    """``final`` is true for the winner of each destination; ``seq`` is unique, so no key is hot."""
    final = winners(rows).select("seq", F.lit(True).alias("_final"))
    return rows.join(final, "seq", "left").select(
        "seq", "src_key", "dest_key", "status", F.coalesce("_final", F.lit(False)).alias("final")
    )


def copy_winners(
    rows: DataFrame, src_root: str, dst_root: str, results_path: str,
    earlier: DataFrame | None = None, replace_own: bool = False,
) -> DataFrame:
    """Copy each destination's winner and return ``rows`` with the outcome of the copies.

    Events whose object fails to copy become errors, and the next winner of the destination is
    tried until a copy succeeds or none is left.  A destination for which ``earlier`` rows have a
    higher winner is left alone.  Each attempt's results go to a folder of ``results_path``.
    """
    rows = reliable_checkpoint(rows)
    failed, attempt = None, 0
    while True:
        best = winners(rows)
        if failed is not None:
            best = best.join(failed, "dest_key", "left_semi")
        if earlier is not None:
            prior = winners(earlier.join(best, "dest_key", "left_semi")).select("dest_key", F.col("seq").alias("prior"))
            best = best.join(prior, "dest_key", "left").where("prior is null or seq > prior")
        plan = best.select(F.col("src_key").alias("key"), "dest_key")
        copies = run_once(
            copy_objects(plan, src_root, dst_root, content_type=CONTENT_TYPE),
            f"{results_path}/attempt={attempt}", replace_own,
        )
        failed, attempt = copies.where(~F.col("ok")), attempt + 1
        if failed.isEmpty():
            return rows
        lost = failed.select(F.col("key").alias("src_key"), F.lit(True).alias("_lost"))
        rows = reliable_checkpoint(
            rows.join(lost, "src_key", "left").select(
                "seq",
                "src_key",
                F.when(F.col("_lost").isNull(), F.col("dest_key")).alias("dest_key"),
                F.when(F.col("_lost").isNull(), F.col("status")).otherwise(F.lit(ERROR)).alias("status"),
            )
        )


def relay_files(events: DataFrame, src_root: str, dst_root: str, work: str, prefix: str = PROCESSED_PREFIX) -> DataFrame:
    """Relay one set of events; returns the status rows, which are written after the copies."""
    rows = copy_winners(relay_rows(events, src_root, prefix), src_root, dst_root, f"{work}/relay_copies")
    return run_once(mark_final(rows), f"{work}/relay_rows").select(*ROW_COLUMNS)


def read_announced(events: DataFrame, root: str) -> DataFrame:
    """Whole bytes of every announced object; missing ones have ``found`` false."""
    return read_objects(announced_keys(events), root).select("key", "found", "content", "size")
