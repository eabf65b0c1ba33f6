"""URL filters: many pattern rules, of which each URL only meets a few.

A rule's pattern can only match URLs that hold certain literal tokens (``casino``, ``example``, ``fr``).
Rules are indexed by the one that is rarest among the URLs at hand, the tokens of a URL fetch the rules
indexed by them, and only those run their regular expressions. Everything is a join and an expression, so
neither the number of URLs nor that of rules is bounded by one machine's memory.

There are two kinds of rules. ``host/path`` fits the host and all of its subdomains if the URL's path starts
with the rule's. ``*words*`` fits every host in which the words stand. A rule of the first kind goes before
all of the second; otherwise the longest that fits decides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexridge.session import work_path

ALLOW, BLOCK = "allow", "block"
_TOKENS = "[^0-9a-z]+"  # what lies between tokens, once A-Z are lower case
_SHARES = 32
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """``text`` fits URLs whose host and path match ``pattern``, which all hold each of ``tokens``."""

    text: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    named: bool = True  # for a named host; goes before rules that aren't


def prefix_rule(text: str, verdict: str) -> Rule:
    """The rule ``host/path`` for a host, its subdomains and all paths that begin so; without a slash, for all paths."""
    host, slash, path = text.partition("/")
    # The last token of the path may go on in the URL, so only those before it are sure to be there.
    tokens = [*re.split(_TOKENS, host.translate(str.maketrans(*_LOWER))), *re.split(_TOKENS, path.translate(str.maketrans(*_LOWER)))[:-1]]
    start = re.escape(text) if slash else rf"{re.escape(host)}(?:/|\z)"
    return Rule(text, verdict, rf"^(?:[^/]*\.)?{start}", tuple(filter(None, tokens)))


def word_rule(words: str, verdict: str = BLOCK) -> Rule:
    """A rule for hosts in which ``words``, joined by hyphens, stand in one label, whatever comes before or after."""
    tokens = words.split("-")
    return Rule(f"*{words}*", verdict, rf"^[^/]*(?<![0-9a-z]){'-+'.join(map(re.escape, tokens))}(?![0-9a-z])", tuple(tokens), named=False)


# Kinds of hosts that hold no text worth training on: adult pages, gambling, medicine and link spam, trackers.
UNWANTED_HOSTS = [
    word_rule(words)
    for words in (
        "adult", "porn", "sex", "xxx", "escort",
        "casino", "poker", "bets", "betting", "jackpot",
        "cheap-pills", "pills", "viagra", "pharmacy-online",
        "spam", "link-farm", "payday-loans",
        "ads", "adserver", "track", "tracker", "tracking",
    )
]


def host(url: str) -> Column:
    """The host of a URL, A-Z as a-z: from the first ``://`` to the next ``/``, ``?``, ``#`` or the end. Empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), *_LOWER)


def path(url: str) -> Column:
    """The path of a URL, with its leading slash and without query and fragment. Empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _tokens(target: Column) -> Column:
    return F.array_distinct(F.split(F.translate(target, *_LOWER), _TOKENS))


def index(rules: DataFrame, targets: DataFrame) -> DataFrame:
    """``rules`` (text, tokens and others), each with its rarest token among ``targets`` as ``token``.

    A rule without tokens gets the empty one, by which every target finds it. Counts cover all targets.
    """
    tokens = rules.select("text", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    held = targets.select(F.explode(_tokens(F.col("target"))).alias("token"))
    counts = held.groupBy("token").count()  # first of all, so that a common token is one row per task
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    return rules.join(tokens.join(counts, "token", "left").groupBy("text").agg(rarest), "text")


def judge(pages: DataFrame, rules: list[Rule] | DataFrame) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule and verdict; rule and verdict are null where no rule fits.

    ``rules`` are :class:`Rule` objects or a table with their fields; of equal texts with different verdicts,
    ``block`` decides. Equal URLs are judged once. A null URL, or one without ``://``, has an empty host and path
    and fits no rule. Repeated rows are kept; other columns are not read.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rows = [(rule.text, rule.verdict, rule.pattern, list(rule.tokens), rule.named) for rule in rules]
        rules = spark.createDataFrame(rows, "text string, verdict string, pattern string, tokens array<string>, named boolean")
    parsed = pages.select("page_id", host("url").alias("host"), path("url").alias("path"))
    stored = work_path(spark, "urls")
    parsed.select(F.concat("host", "path").alias("target")).where("target <> ''").distinct().write.parquet(stored)
    targets = spark.read.parquet(stored)
    rules = rules.groupBy("text").agg(F.max(F.struct("verdict", "pattern", "tokens", "named")).alias("rule")).select("text", "rule.*")
    tokens = F.explode(F.array_union(_tokens(F.col("target")), F.array(F.lit("")))).alias("token")
    # Common tokens are split over _SHARES keys, each of which has all rules of the token.
    looked_up = targets.select("target", tokens, F.pmod(F.xxhash64("target"), F.lit(_SHARES)).alias("share"))
    indexed = index(rules, targets).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1)).cast("array<bigint>")))
    fitting = looked_up.join(indexed, ["token", "share"]).where(F.expr("target rlike pattern"))
    longest = F.max_by(F.struct(F.col("text").alias("rule"), "verdict"), F.struct("named", F.length("text"), "text")).alias("found")
    judged = fitting.groupBy("target").agg(longest).select("target", "found.*")
    return parsed.withColumn("target", F.concat("host", "path")).join(judged, "target", "left").select("page_id", "host", "path", "rule", "verdict")
