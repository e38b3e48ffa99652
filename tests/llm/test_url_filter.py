"""URL verdicts. All pages and hosts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from carelens.llm.queries import URL_RULES
from carelens.llm.url_filter import UrlRule, judge_urls

SCHEMA = "page_id long, url string, html string, host string, rule string"


def judged(spark, pages, rules=URL_RULES) -> dict:
    rows = [(i, url, html, "x", "y") for i, (url, html) in enumerate(pages)]
    result = judge_urls(spark.createDataFrame(rows, SCHEMA).repartition(3), rules).collect()
    assert len(result) == len(pages)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in result}


def test_longest_rule_decides(spark):
    found = judged(spark, [
        ("http://A.Example.NET/en/1?x=/de/", None), ("http://a.example.net/EN/1", ""),
        ("https://example.com/de/#/en/", None), ("https://notexample.com/de/", None),
        ("x://b.org/fr/a?b", None), ("//b.org/fr/", None), (None, None), ("http://c.net", None),
        ("http://c.net?u=http://d.org/fr/", None)])
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("a.example.net", "/EN/1", "net/", "block"),
        2: ("example.com", "/de/", "example.com/de/", "block"),
        3: ("notexample.com", "/de/", None, "allow"), 4: ("b.org", "/fr/a", "org/fr/", "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("c.net", "", None, "allow"), 8: ("c.net", "", None, "allow")}


def plain_share(size: int, links: list[tuple[int, int]], seed: np.ndarray) -> np.ndarray:
    move = np.diag([1.0] * 9 + [0.0])  # a page of its own for each host but the last
    for a, b in links:
        move[b, a] += 1
    still = move.sum(axis=0) == 0
    move[still, still] = 1
    rank = np.linalg.inv(np.eye(size) - 0.85 * move / move.sum(axis=0)) * 0.15
    return rank @ seed / (rank @ np.ones(size))


@pytest.mark.parametrize("turned", [False, True])
def test_links_decide_without_a_rule(spark, turned):
    rules = [UrlRule("h0", "/", "block"), UrlRule("h1", "/", "block"), UrlRule("h2", "/", "allow"),
             UrlRule("h9", "/", "block")]
    links = [(3, 0), (3, 1), (4, 0), (4, 2), (5, 3), (2, 4), (2, 6), (6, 7), (7, 3), (8, 9), (0, 5)]
    links = [(b, a) for a, b in links if a < 8] if turned else links
    hosts = range(9)  # the last one linked to has no pages
    pages = [(f"http://h{i}/", "".join(f"<A class='x' HREF=\"//H{b}/p?q\">a</A>"
                                       for a, b in links if a == i)) for i in hosts]
    blocked, allowed = np.zeros(10), np.zeros(10)
    blocked[[0, 1, 9]], allowed[2] = 1, 1
    trust = plain_share(10, links, allowed)
    distrust = plain_share(10, [(b, a) for a, b in links], blocked)
    expected = {i: "block" if i in (0, 1) or i != 2 and distrust[i] >= 0.2
                and distrust[i] > trust[i] else "allow" for i in hosts}
    rows = spark.createDataFrame([(i, *p, "x", "y") for i, p in enumerate(pages)], SCHEMA)
    found = {r["page_id"]: r["verdict"] for r in judge_urls(rows, rules, 0.2).collect()}
    assert found == expected
    assert turned or {expected[i] for i in range(3, 9)} == {"allow", "block"}


def test_hosts_by_their_other_pages_and_family(spark):
    rules = [UrlRule("a.com", "/bad/", "block")]
    pages = [("http://a.com/x", ""), ("http://b.a.com/x", ""), ("http://c.com/bad/", "")]
    found = judged(spark, pages + [("http://a.com/bad/1", "")] * 9, rules)
    assert [found[i][3] for i in range(4)] == ["block", "allow", "allow", "block"]


def test_without_pages_or_rules(spark):
    assert judged(spark, []) == {}
    assert judged(spark, [("http://a.b/c", "<a href=http://d/>")] * 2, []) == {
        i: ("a.b", "/c", None, "allow") for i in range(2)}
