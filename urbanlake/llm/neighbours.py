"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a code whose bits keep its directions. The
code is cut into substrings, each an index of its own. If two codes differ in at most ``radius``
bits, then in some substring they differ in at most radius / substrings of them, so probing every
index that far finds every code within the radius. The candidates are ranked by the true inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlake.llm.common import saved
from urbanlake.sources.tables import read_table

SUBSTRING_BITS = 16


@dataclass
class BinaryCodes:
    """A rotation of vectors, the signs of whose coordinates are the code, and the radius to search."""

    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One column of 16-bit numbers for each substring."""
        bits = vectors @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def learn_codes(sample: np.ndarray, k: int, share: float = 0.98, steps: int = 30, bits: int = 64) -> BinaryCodes:
    """Fit the rotation that moves ``sample`` closest to the corners of a cube.

    The radius is the one within which ``share`` of the sample's own k nearest neighbours lie. In the
    whole table the nearest are nearer than in a sample of it, so that more of them are found.
    """
    dims = sample.shape[1]
    bits = max(SUBSTRING_BITS, min(bits, dims) // SUBSTRING_BITS * SUBSTRING_BITS)
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = np.pad(axes[:, ::-1][:, :bits], ((0, 0), (0, max(0, bits - dims))))
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(bits, bits)))[0]
    flat = sample @ axes
    for _ in range(steps):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
        turn = left @ right
    model = BinaryCodes(axes @ turn, bits)
    codes, asked = model.codes(sample), min(500, len(sample))
    scores = sample[:asked] @ sample.T
    np.fill_diagonal(scores[:, :asked], -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    apart = np.bitwise_count(codes[:asked, None] ^ codes[nearest]).sum(axis=2)
    model.radius = int(np.quantile(apart, share, method="higher")) if apart.size else bits
    return model


def candidates(model: BinaryCodes, asked: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """For each query code and each indexed one, whether they are within the radius."""
    found = np.zeros((len(asked), len(indexed)), bool)
    for j in range(indexed.shape[1]):
        keys, key_of = np.unique(indexed[:, j], return_inverse=True)
        probed = np.bitwise_count(asked[:, j, None] ^ keys) <= model.radius // indexed.shape[1]
        found |= probed[:, key_of]
    apart = np.zeros(found.shape, np.uint8)
    for j in range(indexed.shape[1]):
        apart += np.bitwise_count(asked[:, j, None] ^ indexed[:, j])
    return found & (apart <= model.radius)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, max_sample: int = 10_000, block: int = 4096
) -> DataFrame:
    """The ``k`` nearest ``vectors`` (vec_id, embedding) of each of ``queries``, by inner product.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A row is no
    neighbour of its own id. Null and zero vectors, and those with null or non-finite components or of
    another length than most, take no part. Of several vectors with one id the first in order counts. The
    codes are learned on at most ``max_sample`` vectors; every vector is indexed. Queries and vectors
    meet in blocks of about ``block`` rows each. A query that finds fewer than k vectors
    within the radius is compared with all.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable & F.exists("embedding", lambda x: x != 0)

    def clean(df):
        own = df.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        return own.select("vec_id", numbers.alias("embedding"))

    vectors = saved(clean(vectors), "vectors")
    sizes = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("embedding") == sizes.n)
    queries = clean(queries).where(F.size("embedding") == sizes.n)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(max_sample).toPandas()
    model = learn_codes(np.stack(sample["embedding"]), k)

    def search(model: BinaryCodes, asked: pd.DataFrame, indexed: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(asked) or not len(indexed):
            return none
        q, x = np.stack(asked["embedding"]), np.stack(indexed["embedding"])
        ids, query_ids = indexed["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        near = candidates(model, model.codes(q), model.codes(x))
        out = []
        for start in range(0, len(q), 256):
            part = slice(start, start + 256)
            scores = np.where(near[part], q[part] @ x.T, -np.inf)
            scores[query_ids[part, None] == ids] = -np.inf
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            i, j = np.nonzero((scores >= least[:, None] - 1e-9) & np.isfinite(scores))
            # One order of additions for all pairs, so that equal vectors tie.
            exact = (q[part][i] * x[j]).sum(axis=1)
            found = pd.DataFrame({"query_id": query_ids[part][i], "vec_id": ids[j], "score": exact})
            found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(found.groupby("query_id").head(k))
        return pd.concat(out)

    n_vectors = vectors.count()
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def found(model: BinaryCodes, queries: DataFrame) -> DataFrame:
        parts, blocks = (max(1, -(-n // block)) for n in (n_vectors, queries.count()))
        asked = queries.withColumn("asked", dealt(blocks)).withColumn("part", every(parts))
        indexed = vectors.withColumn("part", dealt(parts)).withColumn("asked", every(blocks))
        best = (
            asked.groupBy("asked", "part")
            .cogroup(indexed.groupBy("asked", "part"))
            .applyInPandas(lambda q, x: search(model, q, x), "query_id long, vec_id long, score double")
        )
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = saved(found(model, queries), "neighbours")
    full = near.where(F.col("rank") == min(k, n_vectors - 1)).select(F.col("query_id").alias("vec_id"))
    short = saved(queries.join(full, "vec_id", "left_anti"), "short-queries")
    near = near.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
    everything = BinaryCodes(model.rotation, model.rotation.shape[1])
    return near.unionByName(found(everything, short)).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, for spot checks of the whole table."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
