"""Top products against the products of all pairs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.llm import top_products as tp

SCHEMA = "vec_id long, embedding array<double>, rank int, score string"


def brute_force(rows, k, step):
    """(query, rank, id, score) of every query, from all pairs."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in whole:
        if q % step == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(spark, rows, k=4, step=3):
    got = tp.top_products(spark.createDataFrame(rows, SCHEMA), F.pmod("id", F.lit(step)) == 0, k)
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    return sorted(tuple(r) for r in got.collect())


def made(n, seed, width=6):
    """Vectors made up for the test: lengths over three orders of magnitude, a third of them equal, some close."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, width)) * rng.lognormal(0, 1.5, size=(n, 1))
    rows[: n // 3] = rows[0]
    rows[n // 3: n // 2] = rows[n // 3] * rng.uniform(0.9, 1.1, size=(n // 2 - n // 3, 1)) + rng.normal(size=(n // 2 - n // 3, width)) / 50
    return [(i * 7 % n if math.gcd(7, n) == 1 else i, [float(x) for x in v], 1, "clash") for i, v in enumerate(rows)]


@pytest.mark.parametrize("seed", [0, 1])
def test_equals_all_pairs_in_small_blocks_and_buckets(spark, monkeypatch, seed):
    """Many blocks, buckets and a short head, so that every kind of pruning takes place."""
    monkeypatch.setattr(tp, "HEAD_ROWS", 12)
    monkeypatch.setattr(tp, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(tp, "BUCKET_ROWS", 16)
    rows = made(300, seed)
    assert found(spark, rows) == brute_force(rows, 4, 3)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1, "a"), (3, None, 1, "a"), (6, [None, 1.0], 1, "a"), (9, [float("nan"), 1.0], 1, "a"),
            (12, [float("inf"), 1.0], 1, "a"), (None, [5.0, 5.0], 1, "a"), (15, [0.0, 0.0], 1, "a"),
            (18, [-1.0, -1.0], 1, "a"), (1, [1.0, 0.5, 9.0], 1, "a"), (2, [], 1, "a"), (4, [1e5, -1e5], None, None),
            (5, [1.0, 0.5], 1, "a"), (-3, [0.3, 0.2], 1, "a")]
    assert found(spark, rows) == brute_force(rows, 4, 3)


def test_few_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(3, [1.0], 1, "a")]) == []
    assert found(spark, [(3, [1.0], 1, "a"), (4, [-2.0], 1, "a")]) == [(3, 1, 4, -64 * 128)]


def test_repeated_rows_count_each_time(spark):
    rows = [(3, [1.0], 1, "a"), (4, [2.0], 1, "a"), (4, [2.0], 1, "a"), (5, [1.0], 1, "a")]
    assert [r[2] for r in found(spark, rows)] == [4, 4, 5]


def test_job_over_the_table(spark, sf01):
    table = spark.read.parquet(os.path.join(sf01, "embeddings.parquet"))
    rows = [(r["vec_id"], list(r["embedding"])) for r in table.collect()]
    assert sorted(tuple(r) for r in tp.top_products_job(spark, sf01).collect()) == brute_force(rows, 20, 20)
