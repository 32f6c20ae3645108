"""Fill-in-the-middle outputs against whole strings put together in plain Python."""

from __future__ import annotations

import hashlib
import re

import pytest

from pricetide.llm import fill_in_middle as fim
from tests.llm.conftest import ODD_TEXTS


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text, share=100):
    """(lines, form, prefix, middle, output) of one document."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture()
def texts(spark):
    """Odd texts, marked ones made up for the test, and texts of many lines, some rows repeated."""
    more = ["a <P> b\nc", "<M>", "x<S", "\n", "\n\n\n", "a\n", "\na", "é\n日本\n" * 9, "last\nline\nopen", "\r\n\r"]
    lines = ["\n".join(f"line {i} of {n}" for i in range(n)) for n in range(2, 60)]
    rows = [(i, t, "clash", i) for i, t in enumerate(ODD_TEXTS + more + lines)]
    return rows + rows[10:14] + [(None, "no id\nat all\n", "clash", 1)]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, form string, position int")


@pytest.mark.parametrize("piece", [7, 1 << 16])
def test_outputs_and_restored_texts(spark, texts, monkeypatch, piece):
    monkeypatch.setattr(fim, "PIECE_CHARS", piece)
    pieces = fim.restored_pieces(fim.middle_pieces(table(spark, texts)), "output_sha256")
    got = fim.assembled(pieces, "restored").collect()
    want = [(i, *expected(i, t)[:4], sha(expected(i, t)[4]), t or "") for i, t, *_ in texts]
    columns = ("id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored")
    assert sorted([tuple(r[c] for c in columns) for r in got], key=repr) == sorted(want, key=repr)
    assert {"plain", "psm", "spm"} == {r["form"] for r in got}


def test_whole_outputs_with_a_share(spark, texts):
    got = fim.fill_in_middle(table(spark, texts), share=40).select("doc_id", "form", "output").collect()
    want = [(i, expected(i, t, 40)[1], expected(i, t, 40)[4]) for i, t, *_ in texts]
    assert sorted([tuple(r) for r in got], key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert fim.fill_in_middle(table(spark, [])).count() == 0


def test_job_over_the_table(spark, sf01, docs):
    got = {r["doc_id"]: tuple(r)[1:] for r in fim.fill_in_middle_job(spark, sf01).collect()}
    want = {r["doc_id"]: (*expected(r["doc_id"], r["text"])[:4], sha(expected(r["doc_id"], r["text"])[4]),
                          sha(r["text"] or "")) for r in docs.select("doc_id", "text").collect()}
    assert got == want


def test_one_exchange_moves_the_texts(spark, docs):
    plan = fim.restored_pieces(fim.middle_pieces(docs))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
