"""Copying and writing objects on executors.

Every copy streams bytes in chunks from the source store to a temporary name next to the
destination and then renames it into place, so a retried task or a replayed batch simply
overwrites with the same bytes and a reader never sees a half-written object.  A failed
copy becomes a result row (``ok`` false with the error), never a failed job.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.sources.objects import describe_error, open_store, safe_key

CHUNK_BYTES = 8 << 20
COPY_RESULT_SCHEMA = "key string, dest_key string, ok boolean, error string"
WRITE_RESULT_SCHEMA = "dest_key string, ok boolean, error string"


def _ensure_parent(filesystem: pafs.FileSystem, path: str) -> None:
    parent = posixpath.dirname(path)
    if parent:
        filesystem.create_dir(parent, recursive=True)


def _publish(filesystem: pafs.FileSystem, path: str, write, content_type: str | None = None) -> None:
    _ensure_parent(filesystem, path)
    tmp = posixpath.join(posixpath.dirname(path), f".tmp-{uuid.uuid4().hex}")
    metadata = {"Content-Type": content_type} if content_type else None
    try:
        # compression=None: bytes are stored exactly as given, whatever the key's suffix.
        with filesystem.open_output_stream(tmp, compression=None, metadata=metadata) as out:
            write(out)
        filesystem.move(tmp, path)
    except BaseException:
        try:
            filesystem.delete_file(tmp)
        except Exception:  # the temporary file may never have been created
            pass
        raise


def _copy_batches(batches, src_root: str, dst_root: str, content_type: str | None):
    src_fs, src_base = open_store(src_root)
    dst_fs, dst_base = open_store(dst_root)
    for batch in batches:
        keys = batch.column("key").to_pylist()
        dests = batch.column("dest_key").to_pylist()
        oks, errors = [], []
        for key, dest in zip(keys, dests):
            err = None
            if not safe_key(key) or not safe_key(dest):
                err = "unsafe or empty key"
            else:
                try:
                    with src_fs.open_input_stream(posixpath.join(src_base, key), compression=None) as src:

                        def write(out, src=src):
                            while True:
                                chunk = src.read(CHUNK_BYTES)
                                if not chunk:
                                    break
                                out.write(chunk)

                        _publish(dst_fs, posixpath.join(dst_base, dest), write, content_type)
                except Exception as e:  # a failed copy is reported as a row
                    err = describe_error(e)
            oks.append(err is None)
            errors.append(err)
        yield pa.RecordBatch.from_pydict(
            {"key": keys, "dest_key": dests, "ok": oks, "error": errors},
            schema=pa.schema(
                [("key", pa.string()), ("dest_key", pa.string()), ("ok", pa.bool_()), ("error", pa.string())]
            ),
        )


def copy_objects(
    plan: DataFrame,
    src_root: str,
    dst_root: str,
    partitions: int | None = None,
    content_type: str | None = None,
) -> DataFrame:
    """Copy ``key`` under ``src_root`` to ``dest_key`` under ``dst_root`` on executors.

    Returns ``(key, dest_key, ok, error)`` per plan row.  The plan is spread over
    ``partitions`` tasks (default: the session's parallelism) so copies run concurrently;
    the result is lazy, so write it once (see :func:`run_once`) before summarising.
    """
    spark = plan.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    return (
        plan.select("key", "dest_key")
        .repartition(n)
        .mapInArrow(lambda it: _copy_batches(it, src_root, dst_root, content_type), COPY_RESULT_SCHEMA)
    )


def _write_batches(batches, dst_root: str, content_type: str | None):
    dst_fs, dst_base = open_store(dst_root)
    for batch in batches:
        dests = batch.column("dest_key").to_pylist()
        contents = batch.column("content").to_pylist()
        oks, errors = [], []
        for dest, data in zip(dests, contents):
            err = None
            if not safe_key(dest):
                err = "unsafe or empty key"
            elif data is None:
                err = "no content"
            else:
                try:
                    _publish(dst_fs, posixpath.join(dst_base, dest), lambda out, d=data: out.write(d), content_type)
                except Exception as e:  # a failed write is reported as a row
                    err = describe_error(e)
            oks.append(err is None)
            errors.append(err)
        yield pa.RecordBatch.from_pydict(
            {"dest_key": dests, "ok": oks, "error": errors},
            schema=pa.schema([("dest_key", pa.string()), ("ok", pa.bool_()), ("error", pa.string())]),
        )


def write_objects(objects: DataFrame, dst_root: str, content_type: str | None = "text/csv") -> DataFrame:
    """Write each row's ``content`` bytes to ``dest_key`` under ``dst_root`` on executors.

    ``content_type`` is stored with each object where the store keeps object metadata.
    Returns ``(dest_key, ok, error)`` lazily.
    """
    return objects.select("dest_key", "content").mapInArrow(
        lambda it: _write_batches(it, dst_root, content_type), WRITE_RESULT_SCHEMA
    )


def run_once(results: DataFrame, path: str, replace_own: bool = False) -> DataFrame:
    """Execute a side-effecting plan exactly once by writing its rows, then read them back.

    Later summaries read the written table, so counting the results never repeats the
    copies.  An existing ``path`` is an error, so nothing a caller already has is ever
    replaced; ``replace_own`` is for paths a job derives for itself (for example one per
    streaming batch), which a replay of that batch may rewrite.
    """
    results.write.mode("overwrite" if replace_own else "errorifexists").parquet(path)
    return results.sparkSession.read.parquet(path)


def copy_summary(results: DataFrame) -> DataFrame:
    """Successful and failed copies of a result table."""
    return results.agg(
        F.count_if("ok").alias("copied"), F.count_if(~F.col("ok")).alias("failed")
    )
