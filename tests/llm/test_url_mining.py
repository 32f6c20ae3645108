"""Mined URL rules against all combinations of tokens."""

import random
from itertools import combinations

from pricetide.llm import url_rules


def minimal_rules(rows, least, confidence):
    """Every smallest combination of tokens that enough URLs have and that nearly always means a block."""
    found = []
    tokens = sorted({t for own, _ in rows for t in own})
    for size in range(1, len(tokens) + 1):
        for combo in map(set, combinations(tokens, size)):
            verdicts = [v for own, v in rows if combo <= set(own)]
            blocked = verdicts.count("block")
            if blocked >= least and blocked >= confidence * len(verdicts) and not any(f <= combo for f in found):
                found.append(combo)
    return found


def test_rules_match_what_all_combinations_match(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        own = [t for t in "abcdef" if rng.random() < 0.4]
        own += ["y", "z"] if "a" in own else []
        rows.append((own, "block" if {"a", "b"} <= set(own) or "f" in own else "allow"))
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.9, 5)
    asked = [list(c) for size in range(9) for c in combinations("abcdefyz", size)]
    matched = url_rules.matching_rules(spark.createDataFrame([(a,) for a in asked], "tokens array<string>"), mined)
    expected = minimal_rules(rows, 6, 0.9)
    assert {tuple(r.tokens) for r in matched.collect()} == {tuple(a) for a in asked if any(e <= set(a) for e in expected)}


def test_long_repeated_paths_and_odd_rows(spark):
    """URLs made up for the test: one path of forty words, allowed on one site and blocked on another."""
    path = "/".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    urls = [f"http://a.org/{path}"] * 20 + [f"http://b.com/de/{path}"] * 20 + [f"http://c.net/{path}", None, "", "no scheme"]
    pages = spark.createDataFrame([(i % 43, u, "clash", "clash") for i, u in enumerate(urls)],
                                  "page_id long, url string, tokens string, host string")
    judged = url_rules.judge_urls(pages).collect()
    assert len(judged) == len(urls)
    assert {r.verdict for r in judged if r.host == "b.com"} == {"block"}
    assert {r.verdict for r in judged if r.host in ("a.org", "")} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
