"""Find and mask secrets: known forms by pattern, unknown ones by the entropy of their characters.

Everything runs as built-in column functions. A text is first searched as a whole; only where a
pattern matches are the matches cut out. The text between the matches gives their places.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

WINDOW = 20
STRETCH = 400
CANDIDATE = SecretRule("entropy", r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Least entropy of any window, in bits a character, by the characters that a candidate is made of.
CLASSES = (
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", 3.6),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9+/_=-]+$", 3.6),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.8),
)
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
#: A part of a path or title: words (also in camel case) or capitals with a number, or a number with a letter or so.
NAME = (
    r"[0-9]{0,8}+(?:[A-Z][a-z]++|[a-z]{2,}+)++[0-9]{0,4}+|[A-Z]{2,}+[0-9]{0,4}+"
    r"|[0-9]{0,8}+[A-Za-z]?[0-9]{0,8}+|[0-9]{0,4}[a-z]{1,3}"
)
#: Harmless strings that look random: names of example keys, and paths or titles of which every part is a UUID or a name.
ALLOWED = (
    r"(?i)example|placeholder|changeme|xxxx",
    rf"^(?:(?:{UUID}|{NAME})(?:[/_+=-]++|$))++$",
)


def matches(text: Column, rule: SecretRule) -> Column:
    """The rule's matches, leftmost first: an array of start, end (code points), the match and its group."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else hits
    none = F.array().cast("array<struct<start:int,end:int,hit:string,part:string>>")
    joined = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"), groups.alias("part"))

    def place(done, x):
        start = done["at"] + x["gap"]
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit"), x["part"].alias("part"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(joined, start, place, lambda x: x["found"])).otherwise(none)


def _count(char: Column, within: Column) -> Column:
    return F.length(within) - F.length(F.replace(within, char, F.lit("")))


def _weight(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def window_entropy(word: Column) -> Column:
    """The highest Shannon entropy of any WINDOW characters in a row of ``word``, in bits a character.

    Each step changes the counts of two characters only: the one that leaves and the one that enters.
    """
    first = F.substring(word, 1, WINDOW)
    chars = F.array_distinct(F.split(first, ""))
    total = F.aggregate(chars, F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(_weight(_count(c, first))))

    def step(state, i):
        kept = F.substring(word, i + 1, F.lit(WINDOW - 1))
        out, into = F.substring(word, i, F.lit(1)), F.substring(word, i + WINDOW, F.lit(1))
        left, held = _count(out, kept), _count(into, kept)
        now = state["now"] + _weight(left) - _weight(left + 1) + _weight(held + 1) - _weight(held)
        return F.struct(now.alias("now"), F.least(state["least"], now).alias("least"))

    moves = F.when(F.length(word) > WINDOW, F.sequence(F.lit(1), F.length(word) - WINDOW)).otherwise(
        F.array().cast("array<int>")
    )
    least = F.aggregate(moves, F.struct(total.alias("now"), total.alias("least")), step, lambda s: s["least"])
    return F.lit(math.log2(WINDOW)) - least / WINDOW


def has_entropy(word: Column, bits: Column) -> Column:
    """Whether any WINDOW characters in a row of ``word`` have an entropy of at least ``bits`` a character.

    The word is taken in overlapping stretches, up to the first that has: text has to be read from its start to reach
    a place in it, which the stretches keep near however long the word is.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.length(word) - WINDOW + 1, F.lit(1)), F.lit(STRETCH))
    stretches = F.transform(starts, lambda at: F.substring(word, at, F.lit(STRETCH + WINDOW - 1)))
    # The array of one holds the bits, so that they are not worked out for every stretch.
    return F.exists(F.array(bits), lambda least: F.exists(stretches, lambda part: window_entropy(part) >= least))


def looks_random(word: Column) -> Column:
    """Whether a candidate is random enough for its characters and not on the list of harmless forms."""
    needed = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        needed = F.when(word.rlike(pattern), bits).otherwise(needed)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | word.rlike(pattern)
    return F.when(needed.isNull() | allowed, False).otherwise(has_entropy(word, needed))


def _is_secret(rule: SecretRule):
    return lambda x: looks_random(x["hit"]) if rule is CANDIDATE else F.length(x["part"]) >= rule.least


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` (with a text) the columns known_secrets and secrets.

    Both are arrays of kind, start and end, sorted by start: the matches of RULES, and those with
    the high-entropy strings that no rule covers. Offsets count code points, the end is exclusive. A null
    text has none. Columns of these names are replaced.
    """
    own = [c for c in docs.columns if c not in ("known_secrets", "secrets")]
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        F.struct(*own).alias("doc"), *(matches(text, r).alias(r.kind) for r in (*RULES, CANDIDATE))
    )

    def spans(rule, rank):
        return F.transform(
            F.filter(rule.kind, _is_secret(rule)),
            lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(rule.kind).alias("kind")),
        )

    known = found.select("doc", CANDIDATE.kind, F.array_sort(F.concat(*(spans(r, i) for i, r in enumerate(RULES)))).alias("known"))
    more = F.filter(
        spans(CANDIDATE, len(RULES)),
        lambda x: ~F.exists("known", lambda k: (k["start"] < x["end"]) & (k["end"] > x["start"])),
    )
    plain = lambda c: F.transform(c, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return known.select("doc", "known", F.array_sort(F.concat("known", more)).alias("all")).select(
        "doc.*", plain("known").alias("known_secrets"), plain("all").alias("secrets")
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret of its text replaced by its kind in brackets, and n_chars to match."""

    def masked(text, rule):
        secret = _is_secret(rule)
        hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        groups = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else hits
        parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"), groups.alias("part"))
        shown = F.transform(
            parts,
            lambda x: F.concat(
                x["gap"], F.when(x["hit"].isNull(), "").when(secret(x), f"[{rule.kind}]").otherwise(x["hit"])
            ),
        )
        return F.when(text.rlike(rule.pattern), F.array_join(shown, "")).otherwise(text)

    columns = docs.columns
    for rule in (*RULES, CANDIDATE):
        docs = docs.withColumn("text", masked(F.col("text"), rule))
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets as kind:start:end, with counts by known kind and a digest of those."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in RULES),
        F.sha2(_listed("known_secrets"), 256).alias("base_sha256"), _listed("secrets").alias("spans"),
    )
