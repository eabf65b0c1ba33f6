"""URL filters against running every rule on every URL."""

from __future__ import annotations

import random
import re

from lexridge.llm.url_filter import ALLOW, BLOCK, UNWANTED_HOSTS, Rule, index, judge, prefix_rule

RULES = [
    prefix_rule("org/", ALLOW), prefix_rule("example.org/es/", BLOCK), prefix_rule("example.org/en/1", BLOCK),
    prefix_rule("shop.example.org", BLOCK), prefix_rule("net/a-b/É/", ALLOW), *UNWANTED_HOSTS,
    Rule("any digit", BLOCK, "[0-9]$", (), named=False),
]


def plain(url: str | None) -> tuple[str, str, str | None, str | None]:
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if found else ""
    path = re.split("[?#]", rest[len(host) :])[0] if found else ""
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fitting = [(rule.named, len(rule.text), rule.text, rule.verdict) for rule in RULES if host + path and re.search(rule.pattern.replace(r"\z", r"\Z"), host + path)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, None)))


def test_verdicts_equal_running_all_rules(spark):
    choose = random.Random(9)
    hosts = ["a.org", "Example.ORG", "x.example.org", "notexample.org", "shop.example.org", "shop.example.organic", "b.net", "my-casino-7.net", "casinos.net", "m.cheap-pills.net", "İ.net", ""]
    paths = ["", "/", "/es", "/es/1", "/en/1", "/en/12", "/en/2", "/a-b/É/x", "/a-b/é/x", "/ES/", "/x\ny/1"]
    urls = [f"{choose.choice(['http', ''])}://{choose.choice(hosts)}{choose.choice(paths)}{choose.choice(['', '?a=://b/1', '#1'])}" for _ in range(300)]
    urls += [None, "", "no host/es/", "a?b://example.org/es/"]
    pages = spark.createDataFrame([(n, url, "x", "y") for n, url in enumerate(urls)], "page_id long, url string, rule string, target string")
    found = {row.page_id: tuple(row)[1:] for row in judge(pages, RULES).collect()}
    assert found == {n: plain(url) for n, url in enumerate(urls)}
    assert judge(pages.limit(0), RULES).count() == 0
    assert {row.verdict for row in judge(pages, []).collect()} == {None}


def test_rules_are_found_by_their_rarest_token(spark):
    targets = spark.createDataFrame([("a.example.org/es/",), ("b.example.org/",), ("c.org/",)], "target string")
    rules = spark.createDataFrame([("one", ["example", "org", "es"]), ("two", ["org", "example"]), ("three", []), ("four", ["org", "unseen"])], "text string, tokens array<string>")
    assert {row.text: row.token for row in index(rules, targets).collect()} == {"one": "es", "two": "example", "three": "", "four": "unseen"}
