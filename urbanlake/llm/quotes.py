"""Link messages to those that they quote, and build conversations without the quotes.

Quoted lines begin with one ``>`` for each level. Mail readers wrap quotes anew, so adjacent lines of a
level are joined to a passage, and its words, without case, marks and spacing, are hashed. The latest
earlier message of the conversation with the same passage of its own is the source. A passage that is
only a part of a message, or made of several, is matched by its paragraphs, lines and runs of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlake.llm.common import saved
from urbanlake.session import reliable_checkpoint

#: So many turns of a conversation are searched in one task for the same words.
SPAN = 1000
RUN = 5
MARKS = r"^(?:\s*>)+"


def quote_lines(text: Column) -> Column:
    """The lines of a text in order: level (0: the author's own), marks and line (without marks)."""

    def parse(line):
        marks = F.regexp_extract(line, MARKS + r"\s?", 0)
        return F.struct(
            (F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))).alias("level"),
            marks.alias("marks"),
            F.regexp_replace(line, MARKS + r"\s?", "").alias("line"),
        )

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), parse)


def passages(lines: Column, marks: bool = False) -> Column:
    """The runs of adjacent lines of one level: level and text, with its marks if asked for."""
    begins = lambda x, i: (i == 0) | (F.get(lines, i - 1)["level"] != x["level"])
    cut = F.lit("\x01")
    line = lambda x: F.replace(F.concat(x["marks"], x["line"]) if marks else x["line"], cut, F.lit(" "))
    marked = F.transform(lines, lambda x, i: F.concat(F.when(begins(x, i), cut).otherwise("\n"), line(x)))
    levels = F.transform(F.filter(lines, begins), lambda x: x["level"])
    texts = F.split(F.substring(F.array_join(marked, ""), 2, 2**31 - 1), "\x01")
    return F.arrays_zip(levels.alias("level"), texts.alias("text"))


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _hash(text: Column) -> Column:
    """A hash of the words; null without letters or digits."""
    plain = _plain(text)
    return F.when(plain != "", F.xxhash64(plain))


def _part_hashes(passage: DataFrame) -> DataFrame:
    """A row with a hash for each different paragraph, line and run of RUN words of the column text."""
    rows = passage.withColumn("words", F.split(_plain(F.col("text")), " "))
    runs = F.when(
        F.size("words") >= RUN,
        F.transform(F.sequence(F.lit(1), F.size("words") - RUN + 1), lambda i: F.xxhash64(F.array_join(F.slice("words", i, RUN), " "))),
    ).otherwise(F.array().cast("array<bigint>"))
    whole = F.concat(F.split("text", r"\n\s*\n"), F.split("text", "\n"))
    hashes = F.array_distinct(F.concat(F.transform(whole, _hash), runs))
    return rows.withColumn("hash", F.explode(hashes)).drop("text", "words").where("hash is not null")


def _with_source(quotes: DataFrame, own: DataFrame) -> DataFrame:
    """The rows of ``quotes`` whose hash an earlier turn of the conversation has in ``own``, the latest as source."""
    key = ["conv_id", "hash"]
    rows = (
        quotes.select(*key, "turn", F.struct("message", "passage", "level").alias("quote"))
        .unionByName(own.select(*key, "turn", F.col("turn").alias("own")), allowMissingColumns=True)
        .withColumn("span", F.floor(F.col("turn") / SPAN))
    )
    near = Window.partitionBy(*key, "span").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    rows = saved(rows.withColumn("near", F.max("own").over(near)), "quote-matches")
    before = Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    far = (
        rows.groupBy(*key, "span").agg(F.max("own").alias("last"))
        .select(*key, "span", F.max("last").over(before).alias("far")).where("far is not null")
    )
    return (
        rows.where("quote is not null").join(far, [*key, "span"], "left")
        .select("conv_id", "turn", "quote.*", F.coalesce("near", "far").alias("source"))
        .where("source is not null")
    )


def _threads(replies: DataFrame) -> DataFrame:
    """From ``replies`` (message, answered) the table message, thread: the smallest message that replies connect.

    A message answers one earlier message at most, so each thread is a tree. In every round a message looks
    up where the one it has reached leads to, which doubles its steps towards the first message.
    """
    tops = reliable_checkpoint(replies.select("message", F.col("answered").alias("top"), F.lit(True).alias("open")))
    while not tops.where("open").isEmpty():
        above = tops.select(F.col("message").alias("top"), F.col("top").alias("next"))
        moved = tops.where("open").join(above, "top", "left").select(
            "message", F.coalesce("next", "top").alias("top"), F.col("next").isNotNull().alias("open")
        )
        tops = reliable_checkpoint(moved.union(tops.where("not open")))
    least = tops.groupBy("top").agg(F.least(F.min("message"), "top").alias("thread"))
    return tops.join(least, "top").select("message", "thread").union(least)


def link_quotes(messages: DataFrame) -> DataFrame:
    """From ``messages`` (conv_id, turn, role, text) conversations in the order of their replies.

    Each message keeps its row and gets: reply_to, the turn of the latest earlier message that it quotes at
    its lowest level (null if none); quoted, all turns that it quotes at any level; thread, which the
    messages share that replies connect; and text without quotes. Rows are sorted by conv_id, thread and
    turn, so that every message follows the one it answers. A marked passage without a source stays in the
    text, marks included, as it may be code or a quotation from elsewhere; one without letters and digits goes. Null and empty texts stay empty; repeated rows are kept and share their links; a null
    conv_id or turn links nothing. Other columns are left out.
    """
    parsed = messages.select(
        "conv_id", "turn", "role", F.xxhash64("conv_id", "turn").alias("message"), quote_lines(F.col("text")).alias("lines")
    )
    parsed = saved(parsed, "messages")
    placed = parsed.where("conv_id is not null and turn is not null").select(
        "conv_id", "turn", "message", F.posexplode(passages(F.col("lines"))).alias("passage", "x")
    ).select("conv_id", "turn", "message", "passage", "x.*")
    hashed = saved(placed.withColumn("hash", _hash(F.col("text"))).drop("text").where("hash is not null"), "passages")
    quotes, own = hashed.where("level > 0"), hashed.where("level = 0")
    exact = saved(_with_source(quotes, own), "whole-quotes")

    # What is no whole passage of a message is searched in the parts of those in the same conversation.
    rest = saved(quotes.join(exact, ["message", "passage"], "left_anti").select("conv_id", "message", "passage"), "other-quotes")
    parts = _with_source(
        _part_hashes(placed.where("level > 0").join(rest.drop("conv_id"), ["message", "passage"], "left_semi")),
        _part_hashes(placed.where("level = 0").join(rest, "conv_id", "left_semi")),
    )
    passage = ["conv_id", "turn", "message", "passage", "level"]
    mixed = parts.groupBy(*passage, "source").count().groupBy(*passage).agg(
        F.max_by("source", F.struct("count", "source")).alias("source"), F.collect_set("source").alias("sources")
    )
    links = (
        exact.withColumn("sources", F.array("source")).unionByName(mixed)
        .groupBy("conv_id", "turn", "message")
        .agg(
            F.max_by("source", F.struct(-F.col("level"), "source")).alias("reply_to"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("quoted"),
            F.collect_set("passage").alias("linked"),
        )
    )
    links = saved(links, "quote-links")
    threads = _threads(links.select("message", F.xxhash64("conv_id", "reply_to").alias("answered")))
    linked = F.coalesce("linked", F.array().cast("array<int>"))
    stays = lambda x, i: (x["level"] == 0) | (~F.array_contains(linked, i) & (_plain(x["text"]) != ""))
    own = F.transform(F.filter(passages(F.col("lines"), marks=True), stays), lambda x: x["text"])
    return (
        parsed.join(links.select("message", "reply_to", "quoted", "linked"), "message", "left")
        .join(threads, "message", "left")
        .select(
            "conv_id", F.coalesce("thread", "message").alias("thread"), "turn", "role", "reply_to",
            F.coalesce("quoted", F.array().cast("array<bigint>")).alias("quoted"),
            F.trim(F.array_join(own, "\n")).alias("text"),
        )
        .orderBy("conv_id", "thread", "turn")
    )
