"""Keyed tables on plain Parquet: an append-only change log plus a current view.

Each write lands in its own ``batch_id=N`` partition in dynamic-overwrite mode, so a
replayed batch replaces exactly what its first attempt wrote.  The current row per key is
resolved on read with a partially aggregated ``max`` over ``(order, values)`` structs, so
a hot key costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of change-log rows; rewriting the same batch replaces it."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def latest_by_key(
    log: DataFrame, keys: list[str], order: list[str], values: list[str]
) -> DataFrame:
    """The row with the greatest ``order`` columns per key, keeping ``order`` and ``values``."""
    packed = F.struct(*[F.col(c) for c in order + values])
    return log.groupBy(*keys).agg(F.max(packed).alias("_m")).select(
        *keys, *[F.col(f"_m.{c}").alias(c) for c in order + values]
    )


def _written(path: str) -> bool | None:
    """Whether a table folder exists (None when the filesystem cannot be asked directly)."""
    from pyarrow import fs as pafs

    try:
        filesystem, base = pafs.FileSystem.from_uri(path)
    except Exception:  # not a URI pyarrow understands; let Spark decide
        return None
    return filesystem.get_file_info(base).type != pafs.FileType.NotFound


def _read_if_written(spark, path: str) -> DataFrame | None:
    """The table at ``path``; None if nothing is there or it has no rows. Other errors are passed on."""
    from pyspark.errors import AnalysisException

    if _written(path) is False:
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_log(spark, path: str, before_batch: int | None = None) -> DataFrame | None:
    """A change log, optionally only batches before ``before_batch``; None if not written yet."""
    log = _read_if_written(spark, path)
    if log is not None and before_batch is not None:
        log = log.where(F.col("batch_id") < F.lit(int(before_batch)))
    return log


def last_batch(log: DataFrame | None) -> int:
    """The number of the last batch of a log; -1 if it has none."""
    last = None if log is None else log.agg(F.max("batch_id")).first()[0]
    return -1 if last is None else int(last)


def unseen(batch: DataFrame, logs: list[str], key: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose ``key`` no earlier batch of the given logs has written.

    Keys arrive in roughly increasing order, so the earlier batches are read only in the
    key range of this batch: the range filter reaches the Parquet scan and row groups
    outside it are skipped.  A replay of the same batch ignores its own earlier attempt.
    """
    spark = batch.sparkSession
    bounds = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return batch
    seen = None
    for path in logs:
        log = read_log(spark, path, batch_id)
        if log is None:
            continue
        keys = log.where(F.col(key).between(bounds["lo"], bounds["hi"])).select(key)
        seen = keys if seen is None else seen.unionByName(keys)
    if seen is None:
        return batch
    return batch.join(seen.distinct(), key, "left_anti")


def _finished(snapshot_root: str) -> str:
    """The table of snapshots written to their end; a snapshot that it lacks is not read."""
    return f"{snapshot_root.rstrip('/')}_finished"


def _newest_snapshot(spark, snapshot_root: str) -> tuple[int, DataFrame] | None:
    finished = _read_if_written(spark, _finished(snapshot_root))
    if finished is None:
        return None
    upto = finished.agg(F.max("upto")).first()[0]
    return int(upto), spark.read.parquet(f"{snapshot_root}/upto={int(upto)}")


def compact(
    spark,
    log_path: str,
    snapshot_root: str,
    keys: list[str],
    order: list[str],
    values: list[str],
) -> int | None:
    """Fold the change log into a new snapshot of current rows; returns the last batch folded.

    Long-running streams add a batch partition per trigger, so reading current rows from
    the whole log grows without bound.  This folds the newest snapshot and the batches
    after it into a new ``upto=N`` folder below ``snapshot_root``; earlier snapshots are
    read, never overwritten, so concurrent readers are not disturbed.
    """
    log = read_log(spark, log_path)
    if log is None:
        return None
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    newest = _newest_snapshot(spark, snapshot_root)
    done = newest[0] if newest else -1
    if done >= upto:
        return done
    cols = [*keys, *order, *values]
    rows = log.where((F.col("batch_id") > F.lit(done)) & (F.col("batch_id") <= F.lit(int(upto)))).select(*cols)
    if newest:
        rows = newest[1].select(*cols).unionByName(rows)
    latest_by_key(rows, keys, order, values).write.mode("overwrite").parquet(f"{snapshot_root}/upto={int(upto)}")
    spark.range(1).select(F.lit(int(upto)).alias("upto")).write.mode("append").parquet(_finished(snapshot_root))
    return int(upto)


def read_current(
    spark,
    log_path: str,
    snapshot_root: str,
    keys: list[str],
    order: list[str],
    values: list[str],
) -> DataFrame:
    """Current rows: the newest snapshot with the log batches written after it."""
    newest = _newest_snapshot(spark, snapshot_root)
    log = read_log(spark, log_path)
    cols = [*keys, *order, *values]
    parts = []
    if newest:
        parts.append(newest[1].select(*cols))
    if log is not None:
        parts.append(log.where(F.col("batch_id") > F.lit(newest[0] if newest else -1)).select(*cols))
    if not parts:
        raise FileNotFoundError(f"neither {log_path} nor {snapshot_root} has been written")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_by_key(rows, keys, order, values)
