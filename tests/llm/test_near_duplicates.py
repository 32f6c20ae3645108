"""Near-duplicate components against all pairs of full shingle sets."""

import random
import re

from pricetide.llm import near_duplicates as nd
from tests.llm.conftest import by_row

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = WORD.findall((text or "").translate(UPPER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    """Expected rows from a comparison of every two documents that share a shingle."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    having = {}
    for i, own in enumerate(sets):
        partners = {j for s in own for j in having.get(s, ())}
        for j in partners:
            common = len(own & sets[j])
            if 100 * common >= 75 * (len(own) + len(sets[j]) - common):
                root[find(i)] = find(j)
        for s in own:
            having.setdefault(s, []).append(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted([(d, len(s), least.get(find(i)), d == least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))],
                  key=repr)


COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def test_components_equal_all_pairs(docs, odd_docs):
    for table in (docs, odd_docs):
        rows = [tuple(r) for r in table.select("doc_id", "text").collect()]
        assert by_row(nd.near_duplicates(table), *COLUMNS) == components(rows)


def test_group_of_near_copies_and_chains(spark, monkeypatch):
    """Copies of one text with other words changed in each, and texts that drift word by word."""
    monkeypatch.setattr(nd, "BLOCK", 64)
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    rows = []
    for i in range(300):
        own = list(base)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    drifting = [f"d{i}" for i in range(120)]
    for i in range(40):
        drifting[3 * i:3 * i + 3] = [f"n{i}a", f"n{i}b", f"n{i}c"]
        rows.append((1000 - i, " ".join(drifting)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_row(nd.near_duplicates(table), *COLUMNS) == components(rows)
    kept = nd.keep_one_of_each(table)
    assert kept.count() == len({r[2] for r in components(rows)})


def test_one_row_stays_of_repeated_rows(odd_docs):
    kept = nd.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.where("doc_id = 4").count() == 1 and kept.where("text = 'one two three'").count() == 1
    assert nd.near_duplicates(odd_docs.limit(0)).count() == 0


def test_rows_without_or_with_repeated_ids_stay(spark):
    """Rows made up for the test: unique texts without an id or under one id, and copies without an id."""
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("d")), (None, text("c"))]
    kept = nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_row(kept, "doc_id", "text") == sorted([rows[0], rows[1], rows[3], rows[4]], key=repr)
