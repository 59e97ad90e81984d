"""Toxic documents and the sentences that make them so, learned from document labels alone.

A document is a bag of sentences and is toxic if any of them is. Each sentence gets a logistic
score from its words; noisy-or combines them: a document is clean only if every sentence is. The
weights are fitted to the labels of whole documents, and yet score single sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from urbanlake.llm.common import saved
from urbanlake.sources.tables import read_table

SENTENCE = re.compile(r"[^.!?\n]+")
MARKS = "\"'()[]{}<>,;:|*_-«»„“”¿¡…"
STEM = 4


def word_features(word: str) -> tuple[str, ...]:
    """What a word between blanks tells: itself and, for kindred words, its beginning."""
    word = word.strip(MARKS)
    return (word, word[:STEM] + "*") if len(word) > STEM else (word,)


@dataclass
class ToxicityModel:
    """Weights of word features, and the bias of a sentence without any of them."""

    bias: float = -30.0
    weights: dict[str, float] = field(default_factory=dict)

    def sentence_log_odds(self, text: str, known: dict[str, float]) -> list[float]:
        """The log-odds of each sentence. ``known`` keeps the weights of words already met."""
        out = []
        for sentence in SENTENCE.findall(text.lower()):
            total = self.bias
            for word in sentence.split():
                weight = known.get(word)
                if weight is None:
                    weight = sum(self.weights.get(f, 0.0) for f in word_features(word))
                    if len(word) <= 60:
                        known[word] = weight
                total += weight
            out.append(total)
        return out


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, x)


def fit_noisy_or(
    docs: np.ndarray, sentences: np.ndarray, features: np.ndarray, plain: np.ndarray, toxic: np.ndarray,
    n_features: int, steps: int = 400, decay: float = 1e-3, rate: float = 0.1,
) -> tuple[float, np.ndarray]:
    """Fit bias and weights by gradient steps with momentum (Adam) on the documents' log loss.

    ``docs[s]`` is the document of sentence s; ``sentences`` and ``features`` pair sentences with the
    features they hold; ``plain`` counts each document's sentences without any.
    """
    w = np.zeros(n_features + 1)
    w[-1] = -6.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(sentences, w[features], len(docs))
        s = np.bincount(docs, _softplus(z), len(toxic)) + plain * _softplus(w[-1])
        slope = np.where(toxic, -1 / np.expm1(np.clip(s, 1e-9, 700)), 1.0) / len(toxic)
        per_sentence = slope[docs] / (1 + np.exp(-z))
        grad = decay / len(toxic) * w
        grad[:-1] += np.bincount(features, per_sentence[sentences], n_features)
        grad[-1] = per_sentence.sum() + (slope * plain).sum() / (1 + math.exp(-w[-1]))
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return float(w[-1]), w[:-1]


def _document_counts(batches):
    """Documents with each feature, by label; counted within a task before they are shuffled."""
    counts: Counter = Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = {w for s in SENTENCE.findall((text or "").lower()) for w in s.split()}
            counts.update((f, toxic) for f in {f for w in words for f in word_features(w)})
        if len(counts) > 500_000:
            yield pd.DataFrame([(f, t, n) for (f, t), n in counts.items()], columns=["feature", "toxic", "n"])
            counts.clear()
    yield pd.DataFrame([(f, t, n) for (f, t), n in counts.items()], columns=["feature", "toxic", "n"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_features: int = 4000, min_documents: int = 5
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic).

    At most ``max_documents`` labelled documents are used, chosen by a hash of their ids. The features
    are the ``max_features`` words and word beginnings that at least ``min_documents`` of them hold and
    that are most tied to the toxic label. Null ids and labels are passed over; of differing labels of
    one id the toxic one counts. Without toxic labels the model finds every text clean.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    # The broadcast table has max_documents rows of two numbers at most.
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_docs:
        return ToxicityModel()
    counts = (
        sample.select("text", "toxic")
        .mapInPandas(_document_counts, "feature string, toxic int, n long")
        .groupBy("feature")
        .agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("a"), F.sum(F.expr("if(toxic = 1, 0, n)")).alias("b"))
    )
    lift = F.log((F.col("a") + 0.5) / (toxic_docs + 1)) - F.log((F.col("b") + 0.5) / (clean_docs + 1))
    chosen_features = (
        counts.where(F.col("a") + F.col("b") >= min_documents)
        .withColumn("lift", lift)
        .where("lift > 1 and feature != ''")
        .orderBy((F.col("a") * F.col("lift")).desc(), "feature")
        .limit(max_features)
    )
    names = [r.feature for r in chosen_features.collect()]
    index = {f: i for i, f in enumerate(names)}

    def held(batches):
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                plain, found = 0, []
                for sentence in SENTENCE.findall((text or "").lower()):
                    own = [index[f] for w in sentence.split() for f in word_features(w) if f in index]
                    found.extend([[own]] if own else [])
                    plain += not own
                rows.append((toxic, plain, [x for s in found for x in s]))
            yield pd.DataFrame(rows, columns=["toxic", "plain", "found"])

    # The driver gets the feature numbers of max_documents documents at most.
    rows = sample.select("text", "toxic").mapInPandas(held, "toxic int, plain long, found array<array<int>>").collect()
    docs_of, sentences, features = [], [], []
    for d, row in enumerate(rows):
        for own in row.found:
            sentences.extend([len(docs_of)] * len(own))
            features.extend(own)
            docs_of.append(d)
    bias, weights = fit_noisy_or(
        np.array(docs_of, np.int64), np.array(sentences, np.int64), np.array(features, np.int64),
        np.array([r.plain for r in rows]), np.array([r.toxic == 1 for r in rows]), len(names),
    )
    return ToxicityModel(bias, dict(zip(names, weights.tolist(), strict=True)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5) -> DataFrame:
    """Add to ``docs`` (with a text) the columns score and offending.

    score, from 0 to 1, is the chance that any sentence is toxic. offending lists the sentences whose
    own score reaches ``sentence_threshold``: start and end (code points, end exclusive) and score.
    Null and empty texts have no sentence and score 0. Columns of these names are replaced.
    """
    own = [c for c in docs.columns if c not in ("score", "offending")]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    limit = math.log(sentence_threshold / (1 - sentence_threshold))

    def scored(batches):
        known: dict[str, float] = {}
        for batch in batches:
            scores, offending = [], []
            for text in batch.column("doc").field("text").to_pylist():
                odds = model.sentence_log_odds(text or "", known)
                z = np.array(odds)
                scores.append(float(-np.expm1(-_softplus(z).sum())))
                found = []
                if odds and max(odds) >= limit:
                    for m, x in zip(SENTENCE.finditer(text), odds, strict=True):
                        if x >= limit:
                            found.append({"start": m.start(), "end": m.end(), "score": 1 / (1 + math.exp(-x))})
                offending.append(found)
                if len(known) > 500_000:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(scores, pa.float64()), pa.array(offending, spans)],
                ["doc", "score", "offending"],
            )

    rows = docs.select(F.struct(*own).alias("doc"))
    found_type = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())]))
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType()), StructField("offending", found_type)])
    return rows.mapInArrow(scored, schema).select("doc.*", "score", "offending")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, by a checksum of the id, which never trains a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` with held_out, score, predicted (1 from ``threshold`` on) and offending sentences."""
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).withColumns(
        {"held_out": held_out(), "predicted": (F.col("score") >= threshold).cast("int")}
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score, verdict and offending sentences of every document."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return scored_documents(docs.select("doc_id", "text"), labels).select(
        "doc_id", "held_out", "score", "predicted", "offending"
    )
