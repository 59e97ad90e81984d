"""Pack pieces of documents into as few fixed-size sequences as possible, without cutting short ones.

How many pieces have each length is all that a packing depends on, and a window of tokens allows only so
many lengths. So the pieces are counted by length, a small linear program over that histogram decides how
many sequences of which make-up to fill, and every piece then finds its place by its length and its rank
among the pieces of that length. No piece has to meet any other.

The program is a covering one: choose configurations (lengths that fit a sequence together) so that every
length is covered, with as few sequences as possible. It is solved by multiplicative weights: the price of a
length falls as it gets covered, and the next configuration is the dearest one at present prices, found by
dynamic programming as in a knapsack. Close lengths share one price. The fractional answer is rounded down,
and what it leaves over, like all short pieces, goes into the fullest sequence that has room.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm.common import PART, PART_FIELDS, part_starts, running, saved, with_part
from urbanlake.llm.packing import encoded, tokenizer_file
from urbanlake.sources.tables import read_table

PLACES = "length long, first long, pieces long, sequence long, per_sequence long, at long"


def best_configuration(sizes: np.ndarray, prices: np.ndarray, window: int) -> np.ndarray:
    """How often each size occurs in the dearest set of sizes that fits the window (unbounded knapsack)."""
    value, last = np.zeros(window + 1), np.full(window + 1, -1)
    for i, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist(), strict=True)):
        for start in range(size, window + 1, size):
            here = value[start : start + size]
            better = value[start - size : start - size + len(here)] + price
            gains = better > here
            here[gains] = better[gains]
            last[start : start + size][gains] = i
    counts, room = np.zeros(len(sizes), np.int64), window
    while last[room] >= 0:
        counts[last[room]] += 1
        room -= sizes[last[room]]
    return counts


def configurations(
    sizes: np.ndarray, demand: np.ndarray, window: int, step: float = 0.2, coverings: int = 8
) -> list[tuple[float, np.ndarray]]:
    """Solve the covering program: (number of sequences, configuration) pairs that cover ``demand``.

    Each configuration found is used until it has covered one of its sizes once more; every size is covered
    ``coverings`` times and the numbers are divided by that, so more coverings give a closer answer.
    """
    covered, found = np.zeros(len(sizes)), []
    while (left := covered < coverings).any():
        prices = np.where(left, sizes * np.exp(-step * covered), 0)
        config = best_configuration(sizes[left], prices[left], window)
        counts = np.zeros(len(sizes), np.int64)
        counts[left] = config
        used = counts > 0
        times = (demand[used] / counts[used]).min()
        covered[used] += times * counts[used] / demand[used] + 1e-9
        found.append((times / coverings, counts))
    return found


class Sequences:
    """Sequences filled in runs: all those of a run hold the same lengths. Keeps the places given away."""

    def __init__(self, counts: np.ndarray, window: int):
        self.left = {n: int(c) for n, c in enumerate(counts) if c and n}
        self.used: dict[int, int] = defaultdict(int)
        self.window, self.opened = window, 0
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []
        self.places: list[tuple[int, int, int, int, int, int]] = []

    def open(self, sequences: int) -> int:
        self.opened += sequences
        return self.opened - sequences

    def keep(self, first: int, sequences: int, room: int) -> None:
        """Remember the room that a run has left."""
        if room and sequences:
            if room not in self.runs:
                self.runs[room] = []
                insort(self.rooms, room)
            self.runs[room].append((first, sequences))

    def put(self, length: int, first: int, sequences: int, each: int, room: int) -> None:
        """Give ``each`` places in every sequence of a run to pieces of one length."""
        pieces = sequences * each
        self.places.append((length, self.used[length], pieces, first, each, self.window - room))
        self.used[length] += pieces
        self.left[length] -= pieces

    def fill(self, lengths: list[list[int]], config: np.ndarray, sequences: int) -> None:
        """Fill new sequences by a configuration of groups of lengths, the longest pieces first."""
        groups = [g for g in np.flatnonzero(config) for _ in range(config[g])]
        for g in set(groups):
            sequences = min(sequences, sum(self.left[n] for n in lengths[g]) // int(config[g]))
        runs = [(self.open(sequences), sequences, self.window)] if sequences else []
        for g in groups:
            after = []
            for first, count, room in runs:
                while count:
                    length = next(n for n in lengths[g] if self.left[n])
                    now = min(count, self.left[length])
                    self.put(length, first, now, 1, room)
                    after.append((first, now, room - length))
                    first, count = first + now, count - now
            runs = after
        for run in runs:
            self.keep(*run)

    def best_fit(self) -> None:
        """Put all pieces left, longest first, where the least room remains; open sequences if there is none."""
        for length in sorted((n for n, c in self.left.items() if c), reverse=True):
            while self.left[length]:
                at = bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    needed = -(-self.left[length] // (self.window // length))
                    self.keep(self.open(needed), needed, self.window)
                room = self.rooms[at]
                first, count = self.runs[room].pop()
                if not self.runs[room]:
                    del self.runs[room], self.rooms[at]
                each = min(room // length, self.left[length])
                now = min(count, self.left[length] // each)
                self.put(length, first, now, each, room)
                self.keep(first, now, room - each * length)
                self.keep(first + now, count - now, room)


def plan_sequences(counts: np.ndarray, window: int, groups: int, short: float) -> Sequences:
    """Fill sequences by the linear program with pieces longer than ``short`` of the window, then by best fit."""
    plan = Sequences(counts, window)
    if plan.left.get(window):
        whole = plan.left[window]
        plan.put(window, plan.open(whole), whole, 1, window)
    long = np.array([n for n, c in plan.left.items() if c and n > window * short], np.int64)
    if len(long):
        passed = np.cumsum(counts[long])
        group_of = (passed - 1) * groups // passed[-1]
        lengths = [long[group_of == g][::-1].tolist() for g in np.unique(group_of)]
        demand = np.array([sum(plan.left[n] for n in ns) for ns in lengths], float)
        found = configurations(np.array([ns[0] for ns in lengths]), demand, window)
        for sequences, config in sorted(found, key=lambda f: -f[0]):
            plan.fill(lengths, config, int(sequences))
    plan.best_fit()
    return plan


def plan_places(counts: np.ndarray, window: int, groups: int = 64) -> list[tuple]:
    """Places for ``counts[n]`` pieces of each length n, as rows of PLACES.

    The program prices at most ``groups`` groups of close lengths. Where many pieces are short, it does best to
    leave the middle lengths to the best fit as well, so the plan with the fewest sequences of three is taken.
    The number of rows depends on the window and the groups, not on the number of pieces.
    """
    plans = (plan_sequences(counts, window, groups, short) for short in (1 / 8, 1 / 4, 1 / 2))
    return min(plans, key=lambda plan: plan.opened).places


def _cut(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row for each piece of at most ``window`` tokens of each document."""
    for batch in batches:
        tokens = batch.column("doc_tokens").to_numpy()
        pieces = -(-tokens // window)
        row = np.repeat(np.arange(len(tokens)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(tokens[row] - piece * window, window)
        documents = batch.column("ids").to_pylist()
        ids = [documents[r][p * window * 4 : (p + 1) * window * 4] for r, p in zip(row.tolist(), piece.tolist())]
        kept = batch.select(["doc_id", *PART]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(piece, pa.int32()), pa.array(length), pa.array(ids, pa.binary()),
             pa.array(np.ones(len(row), np.int64))],
            [*kept.schema.names, "piece", "length", "ids", "one"],
        )


def pack_best_fit(
    docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 0, plain: bool = False
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into few sequences of at most ``window`` tokens.

    Every document is closed by ``end_id``. Only those longer than the window are cut, into pieces of a whole
    window and a last one. Returns a row for each piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, ids (binary, 4 bytes a token, little-endian), sequence_id and offset (its place in the
    sequence, without gaps). A null text is an empty one and still gives its closing id; repeated rows are
    packed as often as they occur; other columns are ignored; no documents give no rows. With ``plain`` the
    names of special tokens in a text are ordinary text.
    """
    spark = docs.sparkSession
    pieces = saved(
        with_part(docs.select("doc_id", "text")).mapInArrow(
            lambda batches: running(_cut(encoded(batches, tokenizer_path, end_id, plain), window), "one", "length"),
            f"doc_id long, {PART_FIELDS}, piece int, length long, ids binary, one long, before long",
        ),
        "pieces",
        codec="zstd",
    )
    counts = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # a row for each length, at most ``window``
        counts[length] = n
    places = spark.createDataFrame(plan_places(counts, window), PLACES)
    rank = F.col("part_start") + F.col("before")
    turn = F.col("rank") - F.col("first")
    return (
        pieces.join(part_starts(pieces, "one", "length"), [*PART, "length"])
        .withColumn("rank", rank)
        .join(F.broadcast(places), "length")
        .where((turn >= 0) & (turn < F.col("pieces")))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * window).alias("start"),
            "length",
            "ids",
            (F.col("sequence") + F.floor(turn / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("at") + turn % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def best_fit_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with a checksum in place of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_best_fit(docs, tokenizer_file(tokenizer_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
