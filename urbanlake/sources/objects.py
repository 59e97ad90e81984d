"""Object stores as DataFrames: manifests, distributed listing and whole-object reads.

A store is a root URI understood by ``pyarrow.fs`` (a local or shared path, ``hdfs://``,
``s3://``, ...) and object keys are paths relative to it.  All byte access happens on
executors inside ``mapInArrow``; the driver only plans.  An inventory table with
``(object_key, size)`` rows (such as a bucket inventory report) can stand in for a live
listing.
"""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "key string, size bigint"
READ_SCHEMA_FIELDS = "found boolean, content binary, size bigint, error string"
# Output batches of object bodies are cut at about this many bytes so that big objects
# never pile up in one Arrow batch.
READ_BATCH_BYTES = 64 << 20


def open_store(root: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and base path of a store root."""
    return pafs.FileSystem.from_uri(root)


NOT_FOUND = "object not found"


def describe_error(e: BaseException) -> str:
    """Text for a failed object access."""
    if isinstance(e, (FileNotFoundError, IsADirectoryError, NotADirectoryError)):
        return NOT_FOUND
    return f"{type(e).__name__}: {e}"


def safe_key(key: str | None) -> bool:
    """A key that stays inside its root: non-empty, relative, no ``.``/``..`` segments."""
    if not key or key.startswith("/") or key.endswith("/"):
        return False
    return all(seg not in ("", ".", "..") for seg in key.split("/"))


def inventory_manifest(inventory: DataFrame, prefix: str = "") -> DataFrame:
    """Manifest rows ``(key, size)`` of an inventory table under a plain-text prefix.

    Keys are kept as stored (no URL decoding, trimming or case folding); folder markers
    ending in ``/`` and objects whose body later vanished are all listed.
    """
    keys = inventory.select(F.col("object_key").alias("key"), F.col("size").cast("long"))
    return keys.where(F.col("key").startswith(prefix)) if prefix else keys


def _list_tree(batches, root: str):
    filesystem, base = open_store(root)
    for batch in batches:
        keys, sizes = [], []
        for sub in batch.column("sub").to_pylist():
            selector = pafs.FileSelector(posixpath.join(base, sub), recursive=True, allow_not_found=True)
            for info in filesystem.get_file_info(selector):
                if info.type == pafs.FileType.File:
                    keys.append(posixpath.relpath(info.path, base))
                    sizes.append(info.size)
        yield pa.RecordBatch.from_pydict(
            {"key": keys, "size": sizes}, schema=pa.schema([("key", pa.string()), ("size", pa.int64())])
        )


def list_objects(spark: SparkSession, root: str, prefix: str = "", parallelism: int | None = None) -> DataFrame:
    """List every file under a plain-text key prefix, to the end, on executors.

    The driver lists only the one folder level that holds the prefix (bounded fan-out);
    each matching sub-folder is then listed recursively by an executor task.  Empty files
    and names starting with ``_`` or ``.`` are listed like any other.
    """
    filesystem, base = open_store(root)
    parent = prefix.rsplit("/", 1)[0] if "/" in prefix else ""
    infos = filesystem.get_file_info(
        pafs.FileSelector(posixpath.join(base, parent) if parent else base, allow_not_found=True)
    )
    subs, files = [], []
    for info in infos:
        rel = posixpath.relpath(info.path, base)
        if not rel.startswith(prefix):
            continue
        if info.type == pafs.FileType.Directory:
            subs.append(rel)
        elif info.type == pafs.FileType.File:
            files.append((rel, info.size))
    top = spark.createDataFrame(files, MANIFEST_SCHEMA)
    if not subs:
        return top
    n = parallelism or max(1, min(len(subs), spark.sparkContext.defaultParallelism * 4))
    listed = (
        spark.createDataFrame([(s,) for s in subs], "sub string")
        .repartition(n)
        .mapInArrow(lambda it: _list_tree(it, root), MANIFEST_SCHEMA)
    )
    return top.unionByName(listed)


def _read_one(filesystem: pafs.FileSystem, base: str, key: str | None, with_content: bool):
    """``(found, content, size, error)`` for one key."""
    if not safe_key(key):
        return False, None, None, "unsafe or empty key"
    path = posixpath.join(base, key)
    try:
        if with_content:
            with filesystem.open_input_stream(path, compression=None) as f:
                data = f.read()
            return True, data, len(data), None
        info = filesystem.get_file_info(path)
        if info.type != pafs.FileType.File:
            raise FileNotFoundError(NOT_FOUND)
        with filesystem.open_input_stream(path, compression=None) as f:
            f.read(1)
        return True, None, info.size, None
    except Exception as e:  # a missing or unreadable object is a row, not a failure
        return False, None, None, describe_error(e)


def _read(batches, root: str, key_col: str, with_content: bool):
    """Append ``found, content, size, error`` to each input batch, cutting output batches
    at about ``READ_BATCH_BYTES`` of content."""
    filesystem, base = open_store(root)
    for batch in batches:
        keys = batch.column(key_col).to_pylist()
        start, used = 0, 0
        results = []
        probed = {} if with_content else {k: _read_one(filesystem, base, k, False) for k in set(keys)}
        for i, key in enumerate(keys):
            results.append(probed.get(key) or _read_one(filesystem, base, key, with_content))
            used += (results[-1][2] or 0) if with_content else 0
            if used >= READ_BATCH_BYTES or i == len(keys) - 1:
                found, content, size, error = (list(c) for c in zip(*results))
                part = batch.slice(start, i + 1 - start)
                yield pa.RecordBatch.from_arrays(
                    part.columns + [pa.array(found, pa.bool_()), pa.array(content, pa.binary()),
                                    pa.array(size, pa.int64()), pa.array(error, pa.string())],
                    names=part.schema.names + ["found", "content", "size", "error"],
                )
                start, used, results = i + 1, 0, []


def _with_fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _spread(refs: DataFrame) -> DataFrame:
    # A fixed number of partitions: short keys would otherwise be merged into very few tasks.
    return refs.repartition(refs.sparkSession.sparkContext.defaultParallelism * 4)


def read_objects(refs: DataFrame, root: str, key_col: str = "key") -> DataFrame:
    """Add ``found``, ``content`` (whole bytes), ``size`` and ``error`` for each ref's key.

    Missing, unreadable and unsafe keys (escaping the root, ending in ``/``) give
    ``found`` false and null content.  The refs are spread evenly over the session's parallelism.
    """
    schema = f"{_with_fields(refs)}, {READ_SCHEMA_FIELDS}"
    return _spread(refs).mapInArrow(lambda it: _read(it, root, key_col, True), schema)


def probe_objects(refs: DataFrame, root: str, key_col: str = "key") -> DataFrame:
    """Like :func:`read_objects` without fetching bodies: ``found`` tells whether the object opens.

    Repeated keys of a batch are tried once.
    """
    schema = f"{_with_fields(refs)}, {READ_SCHEMA_FIELDS}"
    return _spread(refs).mapInArrow(lambda it: _read(it, root, key_col, False), schema)
