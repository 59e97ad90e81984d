"""Document fingerprints: the smallest hashes of a text's shingles (bottom-k sketches).

Every word gives one shingle, made of it and up to four words before it, so that short texts
and the beginnings of long ones count as well. A fingerprint is the sorted array of the k
smallest distinct shingle hashes. Those of two texts tell how alike the texts are and how much
of one is in the other; the fingerprint of a whole collection comes from those of its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlake.sources.tables import read_table

K = 128
WORDS = 5


def words_of(text: Column) -> Column:
    """The words between white space, in lower case; none for a null or empty text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")


def fingerprint(words: Column, k: int = K) -> Column:
    """The fingerprint of an array of words, which should be a plain column, as it is read WORDS times."""
    earlier = [F.concat(F.array_repeat(F.lit(""), i), words) for i in range(1, WORDS)]
    ending_here = F.slice(F.arrays_zip(words, *earlier), F.lit(1), F.size(words))
    shingles = F.transform(ending_here, lambda shingle: F.xxhash64(shingle))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)


def _smallest(a: Column, b: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of both texts that they have in common, from 0 to 1.

    Two texts without words are alike. The estimate is exact while both have fewer than k shingles.
    """
    smallest = _smallest(a, b, k)
    common = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(F.size(smallest) == 0, 1.0).otherwise(common / F.size(smallest))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = F.element_at(a, k).cast("double") / 2.0**64 + 0.5
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of a's text that b's text has too, from 0 to 1."""
    common = resemblance(a, b, k) * distinct_shingles(_smallest(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(common / distinct_shingles(a, k), F.lit(1.0)))


def merge_fingerprints(prints: DataFrame, by: str, fingerprint_col: str = "fingerprint", k: int = K, fan: int = 1000) -> DataFrame:
    """The fingerprint of all texts of each ``by``, from those of the single texts.

    Groups are merged in rounds of about ``fan`` fingerprints, so that no task holds a large one.
    """
    merged = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list(fingerprint_col)))), 1, k)
    largest = prints.groupBy(by).count().agg(F.max("count")).first()[0] or 0
    rows = prints.select(by, fingerprint_col)
    while largest > fan:
        largest = -(-largest // fan)
        # Equal fingerprints meet, which loses nothing.
        salt = F.pmod(F.xxhash64(fingerprint_col), F.lit(largest))
        rows = rows.distinct().groupBy(by, salt.alias("_salt")).agg(merged.alias(fingerprint_col)).drop("_salt")
    return rows.groupBy(by).agg(merged.alias(fingerprint_col))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the column fingerprint, which replaces one of that name."""
    own = [c for c in docs.columns if c != "fingerprint"]
    worded = docs.select(F.struct(*own).alias("doc"), words_of(F.col("text")).alias("words"))
    return worded.select("doc.*", fingerprint(F.col("words")).alias("fingerprint"))


def with_next_document(docs: DataFrame, columns: list[str], per_window: int = 1024) -> DataFrame:
    """Add ``next``: a struct of ``columns`` of the document with the next smaller doc_id.

    After the smallest id comes the largest; rows without an id come last. Rows are dealt into
    windows by ranges of ids, each about ``per_window`` documents for evenly spread ids. The first
    row of the following window serves the last row of each.
    """
    stats = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high, n = stats[0] or 0, stats[1] or 0, stats[2]
    width = max(1, (high - low + 1) * per_window // max(1, n))
    at = F.coalesce(F.col("doc_id"), F.lit(low - 1))
    windowed = docs.select(
        F.struct("*").alias("doc"), F.struct(*columns).alias("row"), at.alias("at"),
        F.floor((at - low) / width).alias("span"), F.xxhash64("text").alias("tie"),
    )
    order = Window.partitionBy("span").orderBy(F.desc("at"), "tie")
    heads = windowed.groupBy("span").agg(F.min_by("row", F.struct(-F.col("at"), "tie")).alias("head"))
    spans = heads.select("span")
    previous = Window.orderBy(F.desc("span"))  # one narrow row for each window
    following = spans.select("span", F.lead("span").over(previous).alias("to"))
    top = spans.agg(F.max("span")).first()[0]
    heads = (
        following.withColumn("to", F.coalesce("to", F.lit(top)))
        .join(heads.withColumnRenamed("span", "to"), "to")
        .select("span", "head")
    )
    return (
        windowed.select("doc", "span", F.lead("row").over(order).alias("row"))
        .join(heads, "span", "left")
        .select("doc.*", F.coalesce("row", "head").alias("next"))
    )


def _text(fingerprint_col: str) -> Column:
    return F.array_join(F.transform(fingerprint_col, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def edited_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well fingerprints tell an edited copy of each document from an unrelated text.

    The copy's second half is the beginning of the next document. Returns both fingerprints as hex,
    and the document's resemblance to its copy (near_edited) and to the next document (near_next).
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(fingerprint_documents(docs), ["text", "fingerprint"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"),
        F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half)).alias("edited"),
    )
    worded = edited.select("*", F.sha2("edited", 256).alias("edited_sha256"), words_of(F.col("edited")).alias("words"))
    prints = worded.select("*", fingerprint(F.col("words")).alias("edited_fingerprint"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256",
        _text("fingerprint").alias("fingerprint"), _text("edited_fingerprint").alias("edited_fingerprint"),
        resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        resemblance(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
