"""Small tables of odd rows, and the session of the other tests."""

from __future__ import annotations

import os

import pytest

from tests.conftest import spark

#: Texts made up for the tests: null, empty, blank, tiny, non-ASCII, repeated and very long ones.
ODD_TEXTS = [None, "", " \n\t ", "a", "Été à Paris,\tça va ?", "x" * 5000, "one two three", "one two three",
             "\n".join(["same line here"] * 40), "日本語 テスト 文字 です 。", " ".join(f"w{i % 977}" for i in range(20000)),
             "tab\x0bvertical\x0cfeed\r\nend", "a\u00a0b \u2581 c  d   e", "\U0001f600 smile \u0130stanbul ſecret K"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with repeated rows, a null id and an extra column whose name clashes with results."""
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 4 == 3 else "src", i, "clash") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[4], (None, "text without an id", "en", "src", 1, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, spans string")


@pytest.fixture(scope="session")
def docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def by_row(df, *cols):
    """Rows as a sorted list of tuples, nulls first."""
    return sorted([tuple(r[c] for c in cols) for r in df.select(*cols).collect()], key=repr)
