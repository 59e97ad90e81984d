"""Remove passages that an earlier document has already, byte for byte.

A passage counts from LENGTH bytes on. Every window of that length has an anchor: the short gram of
bytes with the lowest hash in it. Equal windows have equal anchors, so it is enough to compare the
surroundings of anchors that several documents have; all others cannot be in a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.sources.tables import read_table

LENGTH = 50
GRAM = 16
#: Windows that can hold one anchor, and the bytes before it that they reach.
WINDOWS = LENGTH - GRAM + 1
BEFORE = LENGTH - GRAM
PIECE = 1 << 20
#: A byte that no UTF-8 text has.
PADDING = 0xFF
BYTE_VALUES = np.random.default_rng(50).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
FACTORS = {n: np.uint64(pow(0x9E3779B97F4A7C15, n, 2**64)) for n in range(1, LENGTH + 1)}


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes along the last axis, each joined from two shorter ones."""
    powers = {1: BYTE_VALUES[data]}
    size = 1
    while size * 2 <= length:
        half = powers[size]
        powers[size * 2] = half[..., :-size] * FACTORS[size] + half[..., size:]
        size *= 2
    joined, done = powers[size], size
    while done < length:
        size = max(p for p in powers if p <= length - done)
        more = powers[size][..., done:]
        n = min(joined.shape[-1], more.shape[-1])
        joined, done = joined[..., :n] * FACTORS[size] + more[..., :n], done + size
    joined = joined ^ (joined >> np.uint64(31))
    joined *= np.uint64(0xD6E8FEB86659FD93)
    return joined ^ (joined >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams with the lowest hash in any window of ``data``."""
    places, grams = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        hashes = rolling_hashes(data[start : start + PIECE + LENGTH - 1], GRAM)
        lowest = _sliding(hashes, WINDOWS, np.minimum)
        edge = np.zeros(WINDOWS - 1, np.uint64)
        chosen = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), WINDOWS, np.maximum) == hashes)
        places.append(chosen + start)
        grams.append(hashes[chosen])
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(grams)[first]


def _bytes(column: pa.Array) -> Iterator[np.ndarray]:
    for text in column:
        yield np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.empty(0, np.uint8)


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.empty(0, kind)]).astype(kind)))


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchors(data) for data in _bytes(batch.column("text"))]
        keys = np.repeat(batch.column("key").to_numpy(zero_copy_only=False), [len(x) for x, _ in found])
        places = np.concatenate([*(x for x, _ in found), np.empty(0, np.int64)]).astype(np.int32)
        grams = np.concatenate([*(x for _, x in found), np.empty(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams), pa.array(keys, pa.int64()), pa.array(places)], ["gram", "key", "place"]
        )


def _keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by gram and key, those whose gram several texts have."""
    rest = None
    names = ["gram", "key", "place"]

    def shared(columns):
        gram, keys = columns[:2]
        starts = np.flatnonzero(np.diff(gram, prepend=gram[:1] - 1)) if len(gram) else np.empty(0, np.int64)
        ends = np.append(starts[1:], len(gram)) if len(starts) else starts
        keep = np.repeat(keys[starts] != keys[ends - 1], ends - starts)
        return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns[1:]], names[1:])

    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in names]
        if rest is not None:
            columns = [np.concatenate(x) for x in zip(rest, columns, strict=True)]
        if not len(columns[0]):
            continue
        cut = np.searchsorted(columns[0], columns[0][-1])
        if columns[1][cut] != columns[1][-1]:
            # The last gram is shared already: one row of its first text is enough to tell for the next batch.
            yield shared(columns)
            rest = [c[cut : cut + 1] for c in columns]
        else:
            yield shared([c[:cut] for c in columns])
            rest = [c[cut:] for c in columns]
    if rest is not None:
        yield shared(rest)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all windows that can hold an anchor. Beyond the ends of a text is PADDING."""
    width = BEFORE + LENGTH
    for batch in batches:
        shared, doc = batch.column("shared"), batch.column("doc")
        places = [shared[i].values.to_numpy(zero_copy_only=False).astype(np.int64) for i in range(batch.num_rows)]
        around = []
        for place, data in zip(places, _bytes(doc.field("text")), strict=True):
            padded = np.pad(data, (BEFORE, LENGTH), constant_values=PADDING)
            around.append(np.lib.stride_tricks.sliding_window_view(padded, width)[place].tobytes())
        counts = [len(x) for x in places]
        n = sum(counts)
        for_each = lambda column: pa.array(np.repeat(column.to_numpy(zero_copy_only=False), counts), pa.int64())
        rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), n, [None, pa.py_buffer(b"".join(around))])
        yield pa.RecordBatch.from_arrays(
            [
                for_each(doc.field("doc_id")), for_each(batch.column("key")),
                pa.array(np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int32)), rows.cast(pa.binary()),
            ],
            ["doc_id", "key", "place", "around"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by gram and doc_id, the windows that an earlier document has, as bits of a number."""
    open_gram, known, owners = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids, place = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "place"))
        around = np.frombuffer(b"".join(batch.column("around").to_pylist()), np.uint8).reshape(n, -1)
        gram = rolling_hashes(around[:, BEFORE : BEFORE + GRAM], GRAM)[:, 0]
        if gram[0] != open_gram:
            known, owners = known[:0], owners[:0]
        hashes = np.concatenate([known, rolling_hashes(around, LENGTH).ravel()])
        docs = np.concatenate([owners, np.repeat(ids, WINDOWS)])
        order = np.lexsort((docs, hashes))
        first = np.append(True, hashes[order][1:] != hashes[order][:-1])
        earliest = np.empty(len(order), np.int64)
        earliest[order] = docs[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        again = (earliest < docs)[len(known) :].reshape(n, WINDOWS)
        bits = again @ (np.int64(1) << np.arange(WINDOWS))
        # The last gram can go on: keep what its windows are, and which document had each first.
        of_last = np.concatenate([np.full(len(known), gram[0] == gram[-1]), np.repeat(gram == gram[-1], WINDOWS)])
        firsts = order[first]
        firsts = firsts[of_last[firsts]]
        open_gram, known, owners = gram[-1], hashes[firsts], docs[firsts]
        hit = bits != 0
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").filter(pa.array(hit)), pa.array(place[hit]), pa.array(bits[hit])], ["key", "place", "bits"]
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for found, data in zip(batch.column("found"), _bytes(batch.column("doc").field("text")), strict=True):
            edges = np.zeros(len(data) + 1, np.int32)
            if found.is_valid:
                place = found.values.field("place").to_numpy(zero_copy_only=False).astype(np.int64)
                bits = found.values.field("bits").to_numpy(zero_copy_only=False)
                row, bit = np.nonzero(bits[:, None] >> np.arange(WINDOWS) & 1)
                starts = np.unique(place[row] - BEFORE + bit)
                starts = starts[(starts >= 0) & (starts + LENGTH <= len(data))]
                edges[starts] += 1
                edges[starts + LENGTH] -= 1
            gone = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
            spans.append(np.stack([np.flatnonzero(gone == 1), np.flatnonzero(gone == -1)], 1).ravel())
            kept.append(data[np.cumsum(edges)[:-1] == 0].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), _lists(spans, np.int64), pa.array(kept, pa.binary())], ["doc", "removed", "kept"]
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` (doc_id, text) what is left of each text as UTF-8 bytes, and what was removed.

    A byte is removed if a string of LENGTH bytes around it also occurs in a document with a smaller
    doc_id. Repeats are judged on the input, not on what is left, and never cross documents. removed lists
    the starts and ends (exclusive) of the removed runs in turn; kept has the other bytes. Rows with the
    same doc_id do not remove each other's text. Rows without an id and texts below LENGTH bytes stay whole;
    a null text is empty. Columns named removed or kept are replaced.
    """
    own = [c for c in docs.columns if c not in ("removed", "kept")]
    # Both joins use the texts in the same form, so that they are shuffled once.
    texts = docs.select(F.struct(*own).alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    shared = (
        texts.where("doc.doc_id is not null").select("key", F.col("doc.text").alias("text"))
        .mapInArrow(_find_anchors, "gram long, key long, place int")
        .repartition("gram").sortWithinPartitions("gram", "key")
        .mapInArrow(_keep_shared, "key long, place int")
        .groupBy("key").agg(F.collect_set("place").alias("shared"))
    )
    gram = F.substring("around", BEFORE + 1, GRAM)
    found = (
        texts.join(shared, "key").select("doc", "key", "shared")
        .mapInArrow(_surroundings, "doc_id long, key long, place int, around binary")
        .repartition(gram).sortWithinPartitions(gram, "doc_id")
        .mapInArrow(_compare, "key long, place int, bits long")
        .groupBy("key").agg(F.collect_set(F.struct("place", "bits")).alias("found"))
    )
    rows = texts.join(found, "key", "left").select("doc", "found")
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, removed array<long>, kept binary"
    return rows.mapInArrow(_cut, schema).select("doc.*", "removed", "kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeats(docs)
    n_bytes = F.length(F.coalesce("text", F.lit("")).cast("binary")).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
