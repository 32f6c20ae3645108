"""Benchmark passages against a search for every window in every text."""

import hashlib
import re

from pricetide.llm import contamination
from tests.llm.conftest import by_row

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def searched(docs, items, window=10):
    """Result rows by looking up each run of words among all windows."""
    windows = {}
    for i, text in items:
        own = words(text)
        if own:
            n = min(window, len(own))
            for k in range(len(own) - n + 1):
                windows.setdefault(tuple(own[k:k + n]), set()).update([] if i is None else [str(i)])
    sizes = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        own, hits, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hits.update(range(k, k + n))
                    found |= windows[tuple(own[k:k + n])]
        ids = ",".join(sorted(found))
        out.append((doc_id, len(own), len(hits), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hits)))
    return sorted(out, key=repr)


COLUMNS = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
#: Items made up for the test: short, nested in each other, repeating, without words, null.
ITEMS = [(1, "one two three"), (2, "two three"), (3, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"), (4, "w5 w6 w7 w8 w9 w10"),
         (5, "same line here same line here same line here same line here"), (6, "..."), (7, None), (None, "a"),
         (3, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"), (8, "HERE Same"), (9, "été à paris"),
         (10, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 q"), (11, "line here same line here same line here same line q")]


def test_matches_equal_search(spark, docs, odd_docs, sf01):
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").select("item_id", "text")
    rows = docs.select("doc_id", "text").collect()
    expected = searched(rows, items.collect())
    assert any(r[-1] for r in expected)
    assert by_row(contamination.contamination(docs, items), *COLUMNS) == expected
    made_up = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = odd_docs.select("doc_id", "text").collect()
    assert by_row(contamination.contamination(odd_docs, made_up), *COLUMNS) == searched(rows, ITEMS)


def test_blocks_of_items_give_the_same_result(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 60)
    made_up = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = odd_docs.select("doc_id", "text").collect()
    assert by_row(contamination.contamination(odd_docs, made_up), *COLUMNS) == searched(rows, ITEMS)


def test_no_items_hit_nothing(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination(odd_docs, none).where("contaminated").count() == 0


def test_removal_cuts_passages_and_drops_covered_texts(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rows = [(1, f"Before it all stands this long and harmless text, {item.upper()}! and after it.", "x"), (2, item, "x"),
            (3, "nothing of the kind", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert by_row(contamination.remove_contamination(docs, items, max_coverage=0.6), *docs.columns) == [
        (1, "Before it all stands this long and harmless text, ! and after it.", "x"), (3, "nothing of the kind", "x")]


def test_items_without_an_id_hit_words(spark):
    """Items made up for the test: one has no id, one no text."""
    docs = spark.createDataFrame([(1, "before " + " ".join(f"w{i}" for i in range(12)) + " behind " * 20)], "doc_id long, text string")
    items = spark.createDataFrame([(None, " ".join(f"w{i}" for i in range(12))), ("b", None)], "item_id string, text string")
    found = contamination.contamination(docs, items).first()
    assert (found.n_hit, found.n_items, found["items"], found.contaminated) == (12, 0, [], True)
    assert "w5" not in contamination.remove_contamination(docs, items).first().text
