"""Address rules against a plain loop over all rules, on made-up addresses."""

from __future__ import annotations

import itertools
import re

import pytest

from tessera.llm.url_rules import judge_addresses

RULES = "host string, path string, verdict string"


def _judge(url, rules):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule_host, rule_path, verdict in rules:
        if rule_host and rule_path is not None and verdict:
            name = rule_host.lower()
            if (host == name or host.endswith("." + name)) and path.startswith(rule_path):
                fitting.append((len(name + rule_path), len(name), verdict, name + rule_path))
    best = max(fitting, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


@pytest.fixture(scope="module")
def rules():
    """Rules of all kinds: nested, equal, contradicting, with and without a closing slash, odd ones."""
    return [
        ("com", "/", "allow"), ("Example.com", "/en/", "block"), ("example.com", "/en", "allow"), ("www.example.com", "/en/", "allow"),
        ("www.example.com", "/en/", "block"), ("net", "", "block"), ("b.net", "/x", "allow"), ("net", "/x/y", "block"), ("", "/", "block"),
        (None, "/", "block"), ("org", None, "block"), ("org", "/", None), ("bücher.org", "/ä", "block"), ("a/b", "", "block"), ("a", "b", "block"),
    ]


@pytest.fixture(scope="module")
def urls():
    hosts = ["example.com", "WWW.Example.COM", "a.www.example.com", "notexample.com", "x.b.net", "net", "bücher.org", "a", "ab", "", ".", "com."]
    ends = ["", "/", "/en", "/en/", "/english?q=/en/", "/x/y#/", "?/en/", "/äh", "/b", "//en/"]
    made = [f"https://{h}{e}" for h, e in itertools.product(hosts, ends)]
    long = "http://" + "sub." * 3000 + "example.com/en/" + "x/" * 5000
    return made + [None, "", "example.com/en/", "://", "http://a://net/", "x\n://com/\n/z", long] + made[:9] * 2


def test_verdicts_match_a_loop_over_all_rules(spark, urls, rules):
    pages = spark.createDataFrame([(k, u, "old", "old") for k, u in enumerate(urls)], "page_id long, url string, rule string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_addresses(pages, spark.createDataFrame(rules, RULES)).collect()}
    assert got == {k: _judge(u, rules) for k, u in enumerate(urls)}


def test_empty_tables_and_repeated_rows(spark, rules):
    pages = spark.createDataFrame([(1, "http://x.com/")] * 40 + [(None, None)] * 2, "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    assert judge_addresses(pages, none, default="block").filter("verdict = 'block' and rule is null").count() == 42
    assert judge_addresses(pages, spark.createDataFrame(rules, RULES)).filter("rule = 'com/'").count() == 40
    assert judge_addresses(pages.limit(0), spark.createDataFrame(rules, RULES)).count() == 0


def test_large_rule_sets_are_joined_without_a_broadcast(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    more = [(f"h{k}.example", f"/{k}", "block") for k in range(300)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_addresses(pages, spark.createDataFrame(rules + more, RULES)).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {k: _judge(u, rules) for k, u in enumerate(urls)}
