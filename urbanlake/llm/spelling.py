"""Group the spellings of a word: each rare word points to the frequent one that is a single edit away.

Two words that differ in one place agree before it and after it. So words meet in blocks: those of about the same
length that agree outside one stretch of positions. A block that is too large is split by halving the stretch; one
position alone allows only as many words as there are letters, so this always ends.

Inside a block the words are sorted and scanned for each word in turn. The rows of the edit matrix that belong to
the letters shared with the entry before are kept, of each row only the three cells that one edit can reach, and
once a shared beginning is more than one edit away, all entries with it are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm.common import saved
from urbanlake.sources.tables import read_table

# Latin-1 letters: A to Z in lower case, a to z, and U+00C0 to U+00FF as they are; everything else parts words.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 192 else 32 for b in bytes(range(256)).lower())
MAX_COUNTED = 1_000_000
# More than one position of a stretch can tell apart: 90 letters, and 90 * 90 where one word is longer.
MAX_BLOCK = 10_000
STRETCHES = 3
BLOCK = ["size", "low", "high", "before", "after"]


def _worn(word: bytes, seed: int, every: int) -> bytes:
    """The word, or in one of ``every`` cases the word without one letter, as its checksum says."""
    mark = crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
    return word if mark % every else word[: mark % len(word)] + word[mark % len(word) + 1 :]


def _counted(batches: Iterable[pa.RecordBatch], least: int, wear_every: int | None) -> Iterator[pa.RecordBatch]:
    total: Counter = Counter()

    def rows():
        words = [w.decode("latin-1") for w in total]
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(total.values(), pa.int64())], ["word", "n"])
        total.clear()

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = [w for w in (text or "").encode("latin-1", "replace").translate(LETTERS).split() if len(w) >= least]
            if not wear_every:
                total.update(words)
                continue
            seed = crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for word, n in Counter(words).items():
                word = _worn(word, seed, wear_every)
                if len(word) >= least:
                    total[word] += n
            if len(total) > MAX_COUNTED:
                yield from rows()
    yield from rows()


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Index pairs (a < b) of sorted distinct ``words`` that differ by one inserted, deleted or replaced letter."""
    # Letters that each entry shares with the one before, and so with any skipped range that ends there.
    shared = [0, *(next((i for i, (x, y) in enumerate(zip(*pair)) if x != y), len(pair[0])) for pair in zip(words, words[1:]))]
    for a, word in enumerate(words[:-1]):
        size, b = len(word), a + 1
        # Cells of row d: edits from d letters of the entry to d - 1, d and d + 1 letters of the word.
        rows = [(2, 0, 1), *[(1, 0, 1)] * shared[b]]
        while b < len(words):
            entry = words[b]
            for d in range(len(rows), len(entry) + 1):
                letter, (low, same, high) = entry[d - 1], rows[-1]
                low = min(low + (letter != word[d - 2]), same + 1) if 2 <= d <= size + 1 else min(same + 1, 2)
                same = min(same + (letter != word[d - 1]), high + 1, low + 1) if d <= size else 2
                high = min(high + (letter != word[d]), same + 1) if d < size else 2
                rows.append((low, same, high))
                if low > 1 and same > 1 and high > 1:
                    b = bisect_left(words, entry[:d] + "\U0010ffff", b)
                    break
            else:
                apart = size - len(entry)
                if -1 <= apart <= 1 and rows[len(entry)][apart + 1] == 1:
                    yield a, b
                b += 1
            if b < len(words):
                del rows[shared[b] + 1 :]


def _near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a block its near words there: their number, and the most frequent one.

    The rows come sorted by block and middle.
    """

    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in [*BLOCK, "middle", "word", "n"]), strict=True)

    def found():
        for (size, low, high, _, _), block in groupby(rows(), key=lambda row: row[:5]):
            middles, words, counts = zip(*(row[5:] for row in block), strict=True)
            near: dict[int, list] = {}
            for a, b in one_edit_apart(middles) if len(words) > 1 else ():
                short, long = sorted((middles[a], middles[b]), key=len)
                # Two words longer than the block's size meet in their own block; a letter added at the end of the
                # stretch belongs to the next one.
                if len(short) > high - low or (high < size and long.startswith(short)):
                    continue
                for one, other in ((a, b), (b, a)):
                    best = (-counts[other], words[other])
                    if one in near:
                        near[one][0] += 1
                        near[one][1] = min(near[one][1], best)
                    else:
                        near[one] = [1, best]
            for one, (number, (less, best)) in near.items():
                yield words[one], number, less, best

    words = found()
    while some := list(islice(words, 50_000)):
        columns = zip(*some, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n_near", "less", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """For distinct ``words`` (word, n) the number of words one edit away, and the most frequent of them.

    Returns word, n_near, form and form_n, for words that have near words.
    """
    length = F.length("word")
    stretch = lambda size, low, high: F.struct(size.alias("size"), low.alias("low"), high.alias("high"))
    cut = lambda size, i: F.floor(size * i / STRETCHES).cast("int")
    stretches = [
        stretch(size, cut(size, i), cut(size, i + 1)) for size in (length, length - 1) for i in range(STRETCHES)
    ]
    todo = words.select("word", "n", F.inline(F.array(*stretches)))
    found = None
    while True:
        after = F.col("size") - F.col("high")
        blocks = saved(
            todo.select(
                "word", "n", "size", "low", "high",
                F.expr("substr(word, 1, low)").alias("before"),
                F.when(after > 0, F.expr("substr(word, high - size)")).otherwise("").alias("after"),
                F.expr("substr(word, low + 1, length(word) - size + high - low)").alias("middle"),
            ),
            "spelling-blocks",
        )
        large = saved(blocks.groupBy(*BLOCK).count().where(F.col("count") > MAX_BLOCK).drop("count"), "large-blocks")
        done = large.isEmpty()
        small = blocks if done else blocks.join(large, BLOCK, "left_anti")
        pairs = (
            small.repartition(*BLOCK)
            .sortWithinPartitions(*BLOCK, "middle")
            .mapInArrow(_near, "word string, n_near long, less long, near string")
        )
        found = pairs if found is None else found.unionByName(pairs)
        if done:
            break
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(*(stretch(F.col("size"), *e) for e in ((F.col("low"), middle), (middle, F.col("high")))))
        todo = blocks.join(large, BLOCK).select("word", "n", F.inline(halves))
    best = F.min(F.struct("less", "near")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))


def group_spellings(
    docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10, wear_every: int | None = None
) -> DataFrame:
    """Find the usual form of each word in the texts of ``docs`` (doc_id, text).

    Words are runs of the letters A to Z, which are lower-cased, and U+00C0 to U+00FF, with at least
    ``least_letters`` letters and ``least_count`` occurrences. A word's form is the most frequent word one edit away
    (ties: the first in code-point order), if it occurs ``times`` as often. Returns word, form, root (the last form
    reached from the word, or the word itself), n, n_near (number of near words) and form_n.

    ``wear_every`` takes one letter out of about one in so many words first, always the same ones, to try the
    grouping on known misspellings. Null and empty texts have no words; repeated rows count again; a null doc_id is an
    empty one; other columns are ignored; no documents give no rows.
    """
    counts = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _counted(batches, least_letters, wear_every), "word string, n long"
    )
    words = saved(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "words")
    is_form = F.col("form_n") >= F.col("n") * times
    forms = saved(
        near_words(words)
        .join(words, "word")
        .select("word", "n_near", *(F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n"))),
        "spelling-forms",
    )
    # Forms grow tenfold at each step, so chains are short; every join doubles the steps taken.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = saved(roots.join(onward, "root", "left"), "spelling-roots")
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            break
    return (
        words.join(forms, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
        )
    )


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual forms of all words of the documents, one in 31 of which has lost a letter."""
    return group_spellings(read_table(spark, tables_dir, "documents"), wear_every=31)
