"""Judge page addresses by a list of rules, and by what the list implies for other addresses.

Pages that the list covers are labelled examples. FP-growth finds the combinations of address tokens
that go with a verdict; combinations of enough support and confidence become rules of their own. A
page is matched with them through an index by token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.llm.common import saved
from urbanlake.sources.tables import read_table


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


HOST_RULES = (
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple[HostRule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path))
        rule = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def address_tokens(url: Column, host: Column, path: Column) -> Column:
    """At most eight tokens: the ends of the host, the first two folders, the form of the last name, and extras.

    Names are told by their words, numbers only by being one.
    """
    labels, names = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda x: x != "")
    folder = lambda i: F.regexp_replace(F.lower(F.get(names, F.lit(i))), "[0-9]+", "0")
    tokens = F.array(
        F.concat(F.lit("top:"), F.element_at(labels, -1)),
        F.concat(F.lit("site:"), F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".")),
        F.concat(F.lit("host:"), host),
        F.concat(F.lit("folder:"), folder(0)),
        F.concat(F.lit("second:"), folder(1)),
        F.when(path.rlike(r"\.[A-Za-z]+$"), F.concat(F.lit("type:"), F.lower(F.regexp_extract(path, r"\.([A-Za-z]+)$", 1)))),
        F.when(F.contains(url, F.lit("?")), F.lit("has:query")),
        F.when(F.contains(url, F.lit("#")), F.lit("has:anchor")),
    )
    return F.array_distinct(F.array_compact(tokens))


def mine_rules(labelled: DataFrame, support: float, confidence: float, max_rules: int = 2000) -> DataFrame:
    """Combinations of ``tokens`` that go with a ``verdict``: wanted tokens, verdict, confidence, support.

    Equal examples are mined together. A rule that a part of its tokens gives with as much confidence is
    left out. The best ``max_rules`` rules are kept.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    verdict = F.element_at("consequent", 1)
    rules = model.associationRules.where(F.startswith(verdict, F.lit("verdict:"))).select(
        F.array_sort("antecedent").alias("wanted"), F.substring_index(verdict, ":", -1).alias("verdict"), "confidence", "support"
    )
    best = rules.orderBy(F.desc("confidence"), F.desc("support"), F.size("wanted"), "wanted").limit(max_rules).collect()
    kept: list = []
    for r in best:
        if not any(set(k.wanted) <= set(r.wanted) and k.verdict == r.verdict for k in kept):
            kept.append(r)
    return labelled.sparkSession.createDataFrame(
        [tuple(r) for r in kept], "wanted array<string>, verdict string, confidence double, support double"
    )


def judge_pages(
    pages: DataFrame, rules: tuple[HostRule, ...] = HOST_RULES, support: float = 0.005, confidence: float = 0.7
) -> DataFrame:
    """For each row of ``pages`` (page_id, url): host, path, rule and verdict (allow or block).

    rule is the list's longest that fits, or null; then the verdict is that of the most confident mined
    combination that the address has, and allow if it has none. A null url, or one without ``://``, has an
    empty host and path. Repeated rows are kept.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    read = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    judged = saved(
        read.select(
            F.monotonically_increasing_id().alias("row"), "page_id", "host", "path",
            listed_rule(F.col("host"), F.col("path"), rules).alias("listed"),
            address_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"),
        ),
        "pages",
    )
    mined = mine_rules(judged.where("listed is not null").select("tokens", "listed.verdict"), support, confidence)
    # Each rule is found by its first token; max_rules rules of at most eight tokens are broadcast.
    index = F.broadcast(mined.select(F.element_at("wanted", 1).alias("token"), "*"))
    open_pages = judged.where("listed is null").select("row", "tokens", F.explode("tokens").alias("token"))
    found = (
        open_pages.join(index, "token")
        .where(F.size(F.array_except("wanted", "tokens")) == 0)
        .groupBy("row")
        .agg(F.max_by("verdict", F.struct("confidence", "support", F.size("wanted"), "verdict")).alias("implied"))
    )
    return judged.join(found, "row", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "implied", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every crawled page, with the rule that says so."""
    return judge_pages(read_table(spark, tables_dir, "pages"))
