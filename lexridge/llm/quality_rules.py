"""Quality filtering by a learned decision list.

Every text gets a few counts, and the list is learned from labelled ones: sequential covering grows a
conjunction of thresholds on one half of the labelled rows, one condition after another, prunes it on
the other half, sets aside the rows that it covers and goes on with the rest, for which it looks for new
thresholds, so that rare kinds of junk get their turn. The result is an ordered list of readable rules,
applied as one conditional expression. Counts and rules run as built-in Spark expressions; the learner
itself only sees how many labelled rows fall between the thresholds, a table whose size does not depend
on the number of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import exp, lgamma, log2
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lexridge.llm.encoding import free_name

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
MIN_PRECISION = 0.95  # of the rows that a rule rejects
MAX_CHANCE = 0.001  # that as many rows, taken at random, have so few good ones
MAX_RULES = 12
MAX_CONDITIONS = 3

# What rules may test: shares, so that a threshold means the same for short and long texts.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "capitals": "n_capitals / word_chars",
}
_SPACE = r"[\x20\x09-\x0D]+"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

Rule = list[tuple[str, str, float]]  # conditions: feature, ">=" or "<", threshold


def with_counts(docs: DataFrame, name: str = "counts") -> DataFrame:
    """``docs`` with the counts of ``text`` as one more column, a struct of longs.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in three-word windows that occur twice or
    more), n_lines (lines with a word) and n_capitals. A null text counts as empty: all are 0. No column may
    have the new name yet; :func:`~lexridge.llm.encoding.free_name` finds one.
    """
    columns, text = docs.columns, F.coalesce("text", F.lit(""))
    words, runs, ordered, starts, lines = (free_name(docs, f"{name}_{part}") for part in ("words", "runs", "ordered", "starts", "lines"))
    split = docs.select("*", F.array_remove(F.split(text, _SPACE), "").alias(words)).select(
        "*",
        F.when(
            F.size(words) >= 3,
            F.transform(
                F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")).alias(runs),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias(lines),
    )
    # Only texts in which a window comes again need the places of the windows.
    places = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    again = split.select("*", F.when(F.size(F.array_distinct(runs)) < F.size(runs), places).alias(ordered))
    same = lambda place, other: F.coalesce(F.get(ordered, other)["run"] == place["run"], F.lit(False))
    repeated = F.filter(ordered, lambda place, at: same(place, at + 1) | (at > 0) & same(place, F.greatest(at - 1, F.lit(0))))
    found = again.select("*", F.sort_array(F.transform(repeated, lambda place: place["at"])).alias(starts))
    covered = F.transform(starts, lambda start, at: F.least(F.coalesce(F.get(starts, at + 1) - start, F.lit(3)), F.lit(3)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    assert list(counts) == _COUNTS
    # As a generated column, the counts are computed once, however often a later filter names them.
    counted = F.explode(F.array(F.struct(*(value.cast("long").alias(n) for n, value in counts.items()))))
    return found.select(*(F.col(f"`{column}`") for column in columns), counted.alias(name))


def _feature(feature: str, counts: str) -> Column:
    over, under = FEATURES[feature].split(" / ")
    return F.col(f"{counts}.{over}") / F.greatest(F.col(f"{counts}.{under}"), F.lit(1))


def base_failed(counts: str = "counts") -> Column:
    """Whether a text is too short or mostly repeats itself, whatever the learned rules say."""
    n = F.col(f"{counts}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEATED * n)


def learn(labelled: DataFrame, counts: str = "counts") -> list[Rule]:
    """Rules that reject rows like those labelled 0, from ``labelled`` (doc_id, quality, counts).

    Every labelled row counts, except those that the base rules reject anyway; rows without a label or
    doc_id don't. Without rows of both labels there is no rule.
    """
    rows = labelled.where("quality is not null and doc_id is not null").where(~base_failed(counts)).select(
        (F.col("quality") == 1).alias("good"),
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0).alias("grow"),
        *(_feature(name, counts).alias(name) for name in FEATURES),
    ).persist()
    try:
        reach = rows.where("good").agg(*(F.percentile_approx(name, [0.001, 0.95, 0.999], 10_000).alias(name) for name in FEATURES)).first()
        rules: list[Rule] = []
        while reach[0] and len(rules) < MAX_RULES:
            left = rows
            for rule in rules:
                left = left.where(~_all(rule, F.col))
            edges = _edges(left, reach)
            bins = [sum(((F.col(name) >= edge).cast("int") for edge in edges[name]), F.lit(0)).alias(name) for name in FEATURES]
            cells = left.select("good", "grow", *bins).groupBy("good", "grow", *FEATURES).count().collect()
            rule = next_rule([row.asDict() for row in cells], edges)
            if not rule:
                break
            rules.append(rule)
        return rules
    finally:
        rows.unpersist()


def _edges(rows: DataFrame, reach: Row) -> dict[str, list[float]]:
    """Thresholds half way between what good rows reach and parts of the bad ones beyond that, however few."""
    at = [0.05, 0.25, 0.5, 0.75, 0.95]
    beyond = {
        f"{name}_{side}": F.percentile_approx(F.when(outside, F.col(name)), at, 10_000)
        for name in FEATURES
        for side, outside in (("low", F.col(name) < reach[name][0]), ("high", F.col(name) > reach[name][2]))
    }
    found = rows.where("not good").agg(*(value.alias(name) for name, value in beyond.items())).first()
    return {
        name: sorted({
            reach[name][1],
            *((reach[name][0] + value) / 2 for value in found[f"{name}_low"] or []),
            *((reach[name][2] + value) / 2 for value in found[f"{name}_high"] or []),
        })
        for name in FEATURES
    }


def _matches(cell: dict, rule: Rule, edges: dict[str, list[float]]) -> bool:
    return all((cell[name] > edges[name].index(value)) == (sign == ">=") for name, sign, value in rule)


def _totals(cells: list[dict], grow: bool) -> tuple[int, int]:
    """The numbers of bad and good rows of one half."""
    return tuple(sum(cell["count"] for cell in cells if cell["grow"] == grow and cell["good"] == good) for good in (False, True))


def next_rule(cells: list[dict], edges: dict[str, list[float]]) -> Rule:
    """The best rule over counted cells (good, grow, count and each feature's bin); empty if none is precise enough."""
    conditions = [(name, sign, value) for name in edges for value in edges[name] for sign in (">=", "<")]
    rule, inside = [], cells
    while len(rule) < MAX_CONDITIONS and _totals(inside, True)[1]:
        bad, good = _totals(inside, True)
        if not bad:
            break

        def gain(condition) -> float:
            some_bad, some_good = _totals([cell for cell in inside if _matches(cell, [condition], edges)], True)
            return some_bad * (log2(some_bad / (some_bad + some_good)) - log2(bad / (bad + good))) if some_bad else 0.0

        best = max(conditions, key=gain)
        if gain(best) <= 0:
            break
        rule.append(best)
        inside = [cell for cell in inside if _matches(cell, [best], edges)]

    def worth(some: Rule) -> float:
        bad, good = _totals([cell for cell in cells if _matches(cell, some, edges)], False)
        return bad / (bad + good + 1)

    while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
        rule = rule[:-1]
    covered = _totals([cell for cell in cells if _matches(cell, rule, edges)], False)
    precise = covered[0] >= MIN_PRECISION * sum(covered) and chance(covered, _totals(cells, False)) <= MAX_CHANCE
    return rule if rule and precise else []


def chance(covered: tuple[int, int], total: tuple[int, int]) -> float:
    """The chance that as many rows as ``covered`` (bad, good), drawn from ``total``, have no more good ones.

    It is small where few rows are covered but bad ones are rare, and where good ones are rare but none is covered.
    """
    ways = lambda n, k: lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
    n, (all_bad, all_good) = sum(covered), total
    least = max(0, n - all_bad)
    return sum(exp(ways(all_good, good) + ways(all_bad, n - good) - ways(all_bad + all_good, n)) for good in range(least, covered[1] + 1))


def _all(rule: Rule, value: Callable[[str], Column]) -> Column:
    """Whether all conditions of a rule hold, with ``value`` giving a feature's column."""
    return reduce(and_, (value(name) >= edge if sign == ">=" else value(name) < edge for name, sign, edge in rule))


def kept(rules: list[Rule], counts: str = "counts") -> Column:
    """The verdict of the base rules and then the first learned rule that matches; other rows are kept."""
    verdict = F.when(base_failed(counts), False)
    for rule in rules:
        verdict = verdict.when(_all(rule, lambda name: _feature(name, counts)), False)
    return verdict.otherwise(True)
