"""Held-out accuracy of the language and toxicity classifiers, and the URL rules."""

import os
import re

import pytest

from pricetide.llm.language import detect_language, language_counts, language_job
from pricetide.llm.toxicity import severity
from pricetide.llm.url_rules import judge_urls, mine_rules
from tests.llm.conftest import by_row


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_language_of_held_out_documents(spark, larger):
    truth = spark.read.parquet(f"{larger}/documents.parquet").select("doc_id", "lang")
    found = language_job(spark, larger).join(truth, "doc_id").where("held_out").cache()
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    assert found.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_are_undetermined(spark, docs, odd_docs):
    counts = language_counts(docs.select("lang", "text"))
    found = {r.doc_id: r.lang_pred for r in detect_language(odd_docs, counts, ["doc_id"]).collect()}
    assert [found[i] for i in (0, 1, 2)] == ["und"] * 3 and found[4] == "fr"
    numerals = odd_docs.limit(1).selectExpr("doc_id", "'½ ² Ⅷ 12' AS text")
    assert detect_language(numerals, counts, ["doc_id"]).first().lang_pred == "und"
    nothing = detect_language(odd_docs, counts.limit(0), ["doc_id"])
    assert {r.lang_pred for r in nothing.collect()} == {"und"} and nothing.count() == odd_docs.count()


def test_toxicity_of_held_out_labels(spark, larger):
    labelled = (spark.read.parquet(f"{larger}/documents.parquet").select("doc_id", "text")
                .join(spark.read.parquet(f"{larger}/labels.parquet"), "doc_id"))
    known, held = labelled.where("doc_id % 3 != 0"), labelled.where("doc_id % 3 = 0")
    found = severity(held, known).join(held.selectExpr("doc_id", "toxic as label"), "doc_id").cache()
    right = found.where("toxic and label = 1").count()
    assert right >= 0.75 * found.where("label = 1").count()
    assert right >= 0.97 * found.where("toxic").count()
    assert found.where("severity < 0 or severity > 3").count() == 0


def test_severity_without_labels_of_both_kinds(odd_docs):
    labelled = odd_docs.selectExpr("text", "0 as toxic")
    assert by_row(severity(odd_docs, labelled), "severity", "toxic") == [(0.0, False)] * odd_docs.count()


#: URLs made up for the test.
URLS = [None, "", "no scheme/a", "http://", "HTTP://A.Example.ORG/es/1?x=/en/", "https://example.org/en/17#top", "x://org", "x://org/",
        "https://notexample.org/es/", "http://m.example.com/fr/2.html", "http://com/de/", "ftp://a.net/de/4?://b.org/", "a://b.net://c.org/"]


def plain_verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    fits = [r for r in rules if (host + "/").endswith("." + r.split("/")[0] + "/") or host == r.split("/")[0]]
    fits = [r for r in fits if path.startswith(r[r.index("/"):])]
    best = max(fits, key=len, default=None)
    return host, path, best, rules.get(best)


def test_prefix_rules(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", "url")
    pages = pages.union(spark.createDataFrame([(-1 - i, u) for i, u in enumerate(URLS)], "page_id long, url string"))
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    rows = pages.collect()
    assert len(found) == len(rows)
    for r in rows:
        host, path, rule, verdict = plain_verdict(r.url)
        own = found[r.page_id]
        assert (own.host, own.path, own.rule) == (host, path, rule), r
        assert own.verdict == verdict or rule is None
    assert found[-1].verdict == "allow"
    assert judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_block_what_was_blocked(spark):
    """Labels made up for the test: casino with bonus is blocked, each alone is not."""
    rows = [(["casino", "bonus", f"w{i % 7}"], "block") for i in range(40)]
    rows += [(["casino", f"w{i % 7}"], "allow") for i in range(40)] + [(["bonus", f"w{i % 7}"], "allow") for i in range(40)]
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.9)
    assert [r.rule for r in rules.collect()] == ["bonus casino"]
