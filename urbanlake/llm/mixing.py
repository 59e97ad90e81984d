"""Interleave sources so that every stretch of the corpus has the target mix.

The sources' blocks are scheduled as periodic real-time tasks with proportionate fairness. With
weight w, block k of a source is released at slot k / w and due by slot (k + 1) / w. Running the
released block with the earliest deadline keeps every source within one block of its share at
every slot. Weights are whole shares of a fixed sum, so a schedule repeats after as many slots
and one period of it places any number of blocks. When a source has no blocks left, a new
schedule with the others' shares begins; no document is dropped or repeated.

Small sources, of any number, need no schedule: each of their documents is due when the source's own
weight has earned its size, and goes between the blocks that the large sources have by then.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from urbanlake.llm.common import PART, part_starts, running, saved, with_part
from urbanlake.session import reliable_checkpoint
from urbanlake.sources.tables import read_table


def one_period(shares: list[int]) -> list[np.ndarray]:
    """For each source its slots in a period of ``sum(shares)`` slots, earliest deadline first."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    released: dict[int, list[int]] = {0: list(range(len(shares)))}
    due: list[tuple[int, int]] = []
    for slot in range(period):
        for i in released.pop(slot, ()):
            heapq.heappush(due, (-(-(len(slots[i]) + 1) * period // shares[i]), i))
        i = heapq.heappop(due)[1]
        slots[i].append(slot)
        k = len(slots[i])
        if k < shares[i]:
            release = k * period // shares[i]
            if release > slot:
                released.setdefault(release, []).append(i)
            else:
                heapq.heappush(due, (-(-(k + 1) * period // shares[i]), i))
    return [np.array(x) for x in slots]


@dataclass
class Phase:
    """A stretch of the schedule in which the same sources take part."""

    start: int
    first: dict[int, int]
    slots: dict[int, np.ndarray]
    period: int


def plan(shares: list[int], blocks: list[int]) -> list[Phase]:
    """The phases that place ``blocks[i]`` blocks of each source i by its share."""
    phases, start, done = [], 0, [0] * len(shares)
    while active := [i for i in range(len(shares)) if done[i] < blocks[i]]:
        slots = dict(zip(active, one_period([shares[i] for i in active]), strict=True))
        period = sum(shares[i] for i in active)
        phases.append(Phase(start, {i: done[i] for i in active}, slots, period))

        def last_slot(i):
            rounds, k = divmod(blocks[i] - done[i] - 1, shares[i])
            return rounds * period + int(slots[i][k])

        length = min(map(last_slot, active)) + 1
        for i in active:
            done[i] += length // period * shares[i] + int(np.searchsorted(slots[i], length % period))
        start += length
    return phases


def positions(phases: list[Phase], stream: int, block: np.ndarray) -> np.ndarray:
    """The slots of a source's blocks."""
    own = [p for p in phases if stream in p.first]
    which = np.searchsorted([p.first[stream] for p in own], block, side="right") - 1
    out = np.empty(len(block), np.int64)
    for n, p in enumerate(own):
        rows = which == n
        rounds, k = np.divmod(block[rows] - p.first[stream], len(p.slots[stream]))
        out[rows] = p.start + rounds * p.period + p.slots[stream][k]
    return out


def earned(phases: list[Phase], slots: int, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The slots at which phases begin or end, and the size that one part of weight has earned by each."""
    bounds = np.array([*(p.start for p in phases), slots], float)
    periods = np.array([p.period for p in phases], float)
    return bounds, np.concatenate([[0.0], (np.diff(bounds) * block_size / periods).cumsum()])


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: dict[str, float] | None = None,
    exponent: float = 0.5,
    block_size: int = 250_000,
    resolution: int = 10_000,
) -> DataFrame:
    """Add to ``docs`` (with a column source) the columns block, position and place.

    Sorting by position, then place, gives the mix: position is the slot of the row's block, or a point
    between two slots for a row of a small source, and place orders the rows of a source. ``size`` is what
    weights measure, such as characters or tokens. ``weights`` gives the sources' target weights; by default
    a source's weight is its size to the power ``exponent``, which raises small sources. Sources without a
    weight share a thousandth of the whole by their sizes.

    Sources with at least a hundredth of the weight and a full block are scheduled by block, their weights
    rounded to whole parts of ``resolution``. So the plan has at most 100 sources and its size does not depend
    on the data. All others are placed row by row, by their exact weights.

    A row belongs to the block in which it begins. A null source is a source of its own, a null size
    counts as 0, and every row, repeated or not, is placed once. An empty table stays empty. Columns of
    ``docs`` that are named like the new ones are replaced.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("block", "position", "place")]
    rows = with_part(docs).select(
        F.struct(*own).alias("doc"),
        *PART,
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("mix_source"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
    )
    schema = StructType([*rows.schema.fields, StructField("before", LongType())])
    rows = saved(rows.mapInArrow(lambda batches: running(batches, "size", "mix_source"), schema), "mix")

    totals = rows.groupBy("mix_source").agg(F.sum("size").alias("total"))
    if weights is None:
        weighed = totals.withColumn("weight", F.pow(F.col("total") + 1, F.lit(exponent)))
    else:
        given = spark.createDataFrame(
            [(f"={k}", float(v)) for k, v in weights.items() if v > 0], "mix_source string, weight double"
        )
        weighed = reliable_checkpoint(totals.join(given, "mix_source", "left"))
        known, rest = weighed.agg(F.sum("weight"), F.sum(F.when(F.col("weight").isNull(), F.col("total") + 1))).first()
        by_size = (F.col("total") + 1) * ((known or 1.0) / 1000 / (rest or 1))
        weighed = weighed.withColumn("weight", F.coalesce("weight", by_size))
    weighed = reliable_checkpoint(weighed)
    whole = weighed.agg(F.sum("weight")).first()[0] or 1.0
    sources = weighed.select(
        "mix_source",
        (F.col("weight") / whole * resolution).alias("parts"),
        F.greatest(F.ceil(F.col("total") / block_size), F.lit(1)).alias("blocks"),
        (F.col("total") >= block_size).alias("full"),
    )
    large = sources.where(F.col("full") & (F.col("parts") >= resolution / 100)).orderBy("mix_source").collect()
    streams = spark.createDataFrame([(r.mix_source, i) for i, r in enumerate(large)], "mix_source string, stream int")
    phases = plan([round(r.parts) for r in large], [r.blocks for r in large])
    bounds, times = earned(phases, sum(r.blocks for r in large), block_size)

    @F.pandas_udf("double")
    def position(stream: pd.Series, block: pd.Series, due: pd.Series) -> pd.Series:
        after = np.maximum(due - times[-1], 0) * resolution / block_size
        out = pd.Series(np.interp(due, times, bounds) + after, index=stream.index)
        for i, rows_of in block[stream >= 0].groupby(stream):
            out[rows_of.index] = positions(phases, i, rows_of.to_numpy())
        return out

    starts = (
        part_starts(rows, "size", "mix_source")
        .join(sources, "mix_source")
        .join(F.broadcast(streams), "mix_source", "left")
        .fillna(-1, ["stream"])
    )
    # Sources of the same weight are due at different points of their documents, not all at once.
    phase = F.pmod(F.xxhash64("mix_source"), F.lit(1 << 20)) / (1 << 20)
    return (
        rows.join(starts, [*PART, "mix_source"])
        .withColumn("place", F.col("part_start") + F.col("before"))
        .withColumn("block", F.least(F.floor(F.col("place") / block_size), F.col("blocks") - 1))
        .withColumn("due", (F.col("place") + phase * F.col("size")) / F.col("parts"))
        .select("doc.*", "block", position("stream", "block", "due").alias("position"), "place")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix by the square root of the sources' sizes."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs.select("doc_id", "source", F.length("text").alias("size")), F.col("size"))


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` with a text, sorted so that any stretch of the written files has the target mix."""
    return mix_sources(docs, F.length("text")).orderBy("position", "place").select(docs.columns)
