"""How the sources of a language differ in their words: every pair of sources, and the telling words of each.

Words are counted where the documents lie, so that only counts travel. The counts of a language form a matrix
with a row for each source and a column for each word, most of it empty. It is cut into strips of columns, and
each strip is kept as a tree that splits rows and columns in half at every level and marks the quadrants that
hold only zeros. To compare two sources, their branches are walked together: where both are empty, the price is
the number of columns times one difference, and only the leaves that hold a count are compared cell by cell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlake.llm.common import saved
from urbanlake.sources.tables import read_table

SCALE = 1_000_000_000
# Letters A to Z in lower case and all bytes beyond ASCII stay; everything else parts words.
WORD_BYTES = bytes(b if b >= 128 or re.match(rb"[a-z]", bytes([b])) else 32 for b in bytes(range(256)).lower())
MAX_COUNTED = 700_000
LEAF_ROWS, LEAF_COLUMNS, BAND_LEVEL = 4, 256, 4
BAND_ROWS = LEAF_ROWS << BAND_LEVEL
MAX_CELLS = 1 << 19


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source; one row with an empty word for each source."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows():
        for (lang, source), (occurrences, documents) in groups.items():
            words = [b"", *occurrences]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(words)),
                    pa.array([source] * len(words)),
                    pa.array(words, pa.binary()).cast(pa.string()),
                    pa.array([0, *occurrences.values()], pa.int64()),
                    pa.array([0, *(documents[w] for w in occurrences)], pa.int64()),
                ],
                ["lang", "source", "word", "n", "documents"],
            )
        groups.clear()

    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        for text, key in zip(texts, keys, strict=True):
            occurrences, documents = groups.setdefault(key, (Counter(), Counter()))
            before = len(occurrences)
            words = text.translate(WORD_BYTES).split()
            occurrences.update(words)
            documents.update(set(words))
            held += len(occurrences) - before
            if held > MAX_COUNTED:
                yield from rows()
                held = 0
    yield from rows()


def _merged(batches: Iterable[pa.RecordBatch], least_documents: int) -> Iterator[pa.RecordBatch]:
    """Add up the counts of the words dealt to this task, and leave out those in too few documents of a language.

    Every earlier task sends a word once for each source, so a frequent word is few rows here. ``is_first`` marks
    one row of each word and language.
    """
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    codes, names = {}, {}
    for column in ("lang", "source", "word"):
        encoded = table[column].combine_chunks().dictionary_encode()
        codes[column], names[column] = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    key = (codes["word"] * len(names["lang"]) + codes["lang"]) * len(names["source"]) + codes["source"]
    order = np.argsort(key, kind="stable")
    key = key[order]
    cells = np.flatnonzero(np.diff(key, prepend=-1))
    n, documents = (np.add.reduceat(table[c].to_numpy()[order], cells) for c in ("n", "documents"))
    in_lang = key[cells] // len(names["source"])
    is_first = np.diff(in_lang, prepend=-1) != 0
    first = np.flatnonzero(is_first)
    of_word = np.cumsum(is_first) - 1
    lang_n, lang_documents = (np.add.reduceat(x, first)[of_word] for x in (n, documents))
    blank = names["word"].index("").as_py()
    word = in_lang // len(names["lang"])
    kept = (lang_documents >= least_documents) | (word == blank)
    columns = {
        "lang": names["lang"].take(pa.array((in_lang % len(names["lang"]))[kept])),
        "source": names["source"].take(pa.array((key[cells] % len(names["source"]))[kept])),
        "word": names["word"].take(pa.array(word[kept])),
        "n": pa.array(n[kept]),
        "lang_n": pa.array(lang_n[kept]),
        "is_first": pa.array(is_first[kept]),
    }
    yield from pa.table(columns).to_batches(max_chunksize=100_000)


def share(n: np.ndarray | int, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(SCALE * (n + 1) / total), exactly for totals below 10**14: the scale is applied in two steps."""
    count, total = (np.asarray(n) + 1) * 31_250, np.asarray(total)
    return count // total * (SCALE // 31_250) + count % total * (SCALE // 31_250) // total + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q), exactly: a quick division in floating point, mended where it is off."""
    square = (p - q) * (p - q)
    quotient = (square / q).astype(np.int64)
    rest = square - quotient * q
    off = (rest < 0) | (rest >= q)
    if off.any():
        quotient[off] += rest[off] // np.broadcast_to(q, off.shape)[off]
    return quotient


def occupied(filled: np.ndarray) -> list[np.ndarray]:
    """For each level, from the leaves up, which quadrants hold a count."""
    rows, columns = filled.shape
    levels = [filled.reshape(rows // LEAF_ROWS, LEAF_ROWS, columns // LEAF_COLUMNS, LEAF_COLUMNS).any(axis=(1, 3))]
    for _ in range(BAND_LEVEL):
        below = levels[-1]
        levels.append(below.reshape(below.shape[0] // 2, 2, below.shape[1] // 2, 2).any(axis=(1, 3)))
    return levels


def strip_differences(p: np.ndarray, filled: np.ndarray, empty: np.ndarray, width: int, band: int) -> np.ndarray:
    """Sum of floor((p - q)^2 / q) over the first ``width`` columns, for the rows of a band against all rows.

    ``p`` has the shares of all cells, ``empty`` the share of each row's empty cells. Rows are padded to whole
    bands and columns to whole top quadrants.
    """
    levels = occupied(filled)
    zeros = np.zeros((BAND_ROWS, len(p)), np.int64)
    i, j, c = (x.ravel() for x in np.meshgrid([band], *map(np.arange, levels[-1].shape), indexing="ij"))
    for level in range(BAND_LEVEL, -1, -1):
        full = levels[level][i, c] | levels[level][j, c]
        size, columns = LEAF_ROWS << level, LEAF_COLUMNS << level
        blank = np.zeros((BAND_ROWS // size, len(p) // size), np.int64)
        priced = np.clip(width - c[~full] * columns, 0, columns)
        np.add.at(blank, (i[~full] - band * BAND_ROWS // size, j[~full]), priced)
        zeros += blank.repeat(size, axis=0).repeat(size, axis=1)
        i, j, c = i[full], j[full], c[full]
        if level:
            i, j, c = (
                (2 * x[:, None] + np.array(side)).ravel()
                for x, side in ((i, [0, 0, 0, 0, 1, 1, 1, 1]), (j, [0, 0, 1, 1] * 2), (c, [0, 1] * 4))
            )
    own, top = empty[band * BAND_ROWS : (band + 1) * BAND_ROWS, None], band * BAND_ROWS
    sums = zeros * difference(own, empty)
    order = np.lexsort((c, j, i))
    i, j, c = i[order], j[order], c[order]
    starts = np.flatnonzero(np.r_[True, (i[1:] != i[:-1]) | (j[1:] != j[:-1])]) if len(i) else []
    for a, z in zip(starts, [*starts[1:], len(i)]):
        columns = (c[a:z, None] * LEAF_COLUMNS + np.arange(LEAF_COLUMNS)).ravel()
        columns = columns[columns < width]
        rows, others = (slice(x * LEAF_ROWS, (x + 1) * LEAF_ROWS) for x in (i[a], j[a]))
        for some in np.array_split(columns, len(columns) // 2048 + 1):  # few enough for the processor's cache
            found = difference(p[rows, some][:, None], p[others, some]).sum(axis=2)
            sums[rows.start - top : rows.stop - top, others] += found
    return sums


def _compare_strip(key: tuple, cells: pd.DataFrame, rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """One strip of a language's words: differences of all pairs, and the words that may be in each source's top.

    The pairs are those of one band of sources with all sources; the words come with the first band.
    """
    band, n = int(key[2]), len(rows)
    rows = rows.sort_values("source_no")
    column, words = pd.factorize(cells["word"])
    source = rows.reset_index().set_index("source")["source_no"].loc[cells["source"]].to_numpy()
    # Words of the same sources side by side make large empty quadrants.
    spread, first = np.bincount(column, minlength=len(words)), np.full(len(words), n)
    np.minimum.at(first, column, source)
    place = np.empty(len(words), np.int64)
    place[np.lexsort((first, -spread))] = np.arange(len(words))
    padded = lambda size, unit: -(-size // unit) * unit
    shape = padded(n, BAND_ROWS), padded(len(words), LEAF_COLUMNS << BAND_LEVEL)
    totals = (rows["total"] + rows["words"]).to_numpy()
    empty = np.ones(shape[0], np.int64)
    empty[:n] = share(0, totals)
    own_share = share(cells["n"].to_numpy(), totals[source])
    p, filled = np.repeat(empty[:, None], shape[1], axis=1), np.zeros(shape, bool)
    p[source, place[column]] = own_share
    filled[source, place[column]] = True
    sums = strip_differences(p, filled, empty, len(words), band)
    own = np.arange(band * BAND_ROWS, min((band + 1) * BAND_ROWS, n))
    a, b = (x.ravel() for x in np.meshgrid(own, np.arange(n), indexing="ij"))
    a, b = a[a != b], b[a != b]
    names = rows["source"].to_numpy()
    found = [pd.DataFrame({"source": names[a], "part": "pair", "item": names[b], "value": sums[a - own[0], b]})]
    if band == 0:
        lang_share = share(cells["lang_n"].to_numpy(), rows["lang_total"].iloc[0] + rows["words"].iloc[0])
        terms = pd.DataFrame({"source": cells["source"], "part": "term", "item": cells["word"],
                              "value": difference(own_share, lang_share)})[own_share > lang_share]
        found.append(terms[terms.groupby("source")["value"].rank(method="min", ascending=False) <= top])
    return pd.concat(found).assign(lang=key[0])


def source_differences(docs: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source) by their shares of words.

    Words are runs of letters A to Z, which are lower-cased, and of characters beyond ASCII. A language keeps those
    in at least ``least_documents`` of its documents. A word's share is smoothed by one occurrence and counted in
    billionths; the difference of shares p and q is floor((p - q)^2 / q). Returns lang, source, part, item, value
    and rank: part ``pair`` has every other source of the language with the sum of differences over all words,
    part ``term`` the ``top`` words that the source has more of than its language. Ranks run from the largest value,
    ties in order of the item.

    A null text, language or source is an empty one; a language without kept words has pairs of value 0; repeated
    rows count again; other columns are ignored; no documents give no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    schema = "lang string, source string, word string, n long, documents long"
    cells = saved(
        texts.mapInArrow(_counted, schema)
        .repartition("word")
        .mapInArrow(
            lambda batches: _merged(batches, least_documents),
            "lang string, source string, word string, n long, lang_n long, is_first boolean",
        ),
        "word-counts",
    )
    is_word, in_lang = F.col("word") != "", Window.partitionBy("lang")
    sources = saved(
        cells.groupBy("lang", "source")
        .agg(F.sum("n").alias("total"), F.count_if(F.col("is_first") & is_word).alias("first_words"))
        .select(
            "lang", "source", "total",
            F.sum("total").over(in_lang).alias("lang_total"),
            F.sum("first_words").over(in_lang).alias("words"),
            (F.row_number().over(in_lang.orderBy("source")) - 1).alias("source_no"),
            F.count(F.lit(1)).over(in_lang).alias("sources"),
        ),
        "word-sources",
    )
    strips = F.ceil(F.col("words") * F.col("sources") / MAX_CELLS).cast("int")
    bands = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / BAND_ROWS).cast("int"))).alias("band")
    langs = sources.where("source_no = 0").select("lang", strips.alias("strips"), "sources")
    parts = (
        cells.where(is_word)
        .join(langs, "lang")
        .select("lang", F.pmod(F.xxhash64("word"), "strips").cast("int").alias("strip"), bands, "source", "word", "n", "lang_n")
    )
    all_strips = F.explode(F.sequence(F.lit(0), strips - 1)).alias("strip")
    rows = sources.where("words > 0").select("*", all_strips).select("*", bands)
    by = ["lang", "strip", "band"]
    compared = (
        parts.groupBy(*by)
        .cogroup(rows.toDF(*rows.columns).groupBy(*by))
        .applyInPandas(
            lambda key, cells, rows: _compare_strip(key, cells, rows, top),
            "lang string, source string, part string, item string, value long",
        )
    )
    names = sources.select("lang", "source")
    no_words = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
    no_words = no_words.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        compared.unionByName(no_words)
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(best))
        .where((F.col("part") == "pair") | (F.col("rank") <= top))
    )


def document_source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of sources of a language in the documents, and the 200 most telling words of each source."""
    return source_differences(read_table(spark, tables_dir, "documents"))
