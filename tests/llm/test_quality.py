"""Quality counts against plain Python, and boilerplate lines of a host."""

import re

from pricetide.llm.line_frequency import drop_rejected, quality_verdicts
from tests.llm.conftest import by_row

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {p + k for own in places.values() if len(own) > 1 for p in own for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_equal_plain_python(docs, odd_docs):
    for table in (docs, odd_docs):
        expected = sorted([(r.doc_id, *counted(r.text)) for r in table.select("doc_id", "text").collect()], key=repr)
        found = quality_verdicts(table)
        assert by_row(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      "base_failed") == expected
        assert found.where("base_failed and kept").count() == 0
    assert quality_verdicts(odd_docs.limit(0)).count() == 0


def test_documents_of_boilerplate_go(spark):
    """Pages made up for the test: thirty of one host are mostly the same menu, one has a text of its own."""
    menu = "\n".join(f"Menu entry {i} leads to the page of number {i}" for i in range(8))
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, "host", menu + "\nsmall rest " + str(i)) for i in range(30)]
    rows += [(100, "host", menu.upper() + "\n" + own(100)), (101, "other", menu + "\n" + own(101)[:400]), (102, None, own(102))]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id: r.kept for r in quality_verdicts(table).collect()}
    assert not any(kept[i] for i in range(30)) and kept[100] and kept[101] and kept[102]
    assert sorted(r.doc_id for r in drop_rejected(table).collect()) == [100, 101, 102]


def test_common_lines_count_in_hosts_of_any_size(spark):
    """A host made up for the test: 25 of its 3,000 documents share a passage, which is under one in a hundred."""
    passage = " ".join(f"shared{k}" for k in range(12))
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, "host", own(i) + ("\n" + passage if i < 25 else "")) for i in range(3000)]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r.doc_id: r.n_boilerplate_words for r in found.where("n_boilerplate_words > 0").collect()} == dict.fromkeys(range(25), 12)


def test_repeated_boilerplate_counts_every_time(spark):
    """Pages made up for the test: of 100 words, a menu line that comes four times and other menu lines leave 25."""
    line = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    menu = [line("top", 10), line("side", 20), line("foot", 15)]
    page = "\n".join([menu[0], menu[1], menu[0].upper(), line("own", 25), menu[0], menu[2], "  " + menu[0]])
    rows = [(i, "host", "\n".join(menu)) for i in range(25)] + [(100, "host", page)]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, source string, text string")).where("doc_id = 100").first()
    assert (found.n_words, found.n_boilerplate_words, found.base_failed, found.kept) == (100, 75, False, False)


def test_kept_texts_lose_their_boilerplate_lines(spark):
    """Pages made up for the test: a menu stands before, between and behind the lines of their own."""
    own = lambda i, part: " ".join(f"word{i}{part}{k}" for k in range(40))
    text = lambda i: f"Home and  News\n\n {own(i, 'a')} \nhome AND news\nAbout us\n{own(i, 'b')}\n\nabout us "
    rows = [(i, "host", text(i), i) for i in range(25)] + [(50, "other", text(50), 50), (51, "host", own(51, "a") + "\n\n" + own(51, "b"), 51)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, kept long")
    found = drop_rejected(table)
    assert found.columns == table.columns
    expected = [(i, f"\n {own(i, 'a')} \n{own(i, 'b')}\n", i) for i in range(25)] + [(r[0], r[2], r[3]) for r in rows[25:]]
    assert by_row(found, "doc_id", "text", "kept") == sorted(expected, key=repr)


def test_verdicts_apply_to_rows(spark):
    """Rows made up for the test: a clean and a short text under one id, and both without an id."""
    clean = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(1, "host", clean("a")), (1, "host", "short"), (None, "host", clean("b")), (None, "host", "short too")]
    found = drop_rejected(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert by_row(found, "doc_id", "text") == sorted([(1, clean("a")), (None, clean("b"))], key=repr)


def test_documents_without_an_id_count_each(spark):
    """Pages made up for the test: 25 without an id share a line, and 25 copies of one page share another."""
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(None, "host", f"{own(i)}\nshared by pages") for i in range(25)] + [(1, "host", f"{own('y')}\nonly here")] * 25
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert by_row(found, "doc_id", "n_boilerplate_words") == sorted([(None, 3)] * 25 + [(1, 0)] * 25, key=repr)
