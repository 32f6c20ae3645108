"""Scores over stored backtest predictions against their SQL statements."""

from __future__ import annotations

import pytest
from pricetide.plans import evaluation as jobs
from tests.oracle import run_sql

KEYS = ["series_id", "training_run_id", "model_name"]


@pytest.mark.parametrize("q", [0.1, 0.9])
def test_conformal_bands_rank_within_tolerance(spark, sf01, q):
    """The returned residual's rank is within 1% of n of the exact rank ceil(q n)."""
    import math
    got = {(r.series_id, r.model_name): r for r in jobs.conformal_bands_job(spark, sf01).collect()}
    res = run_sql(sf01, "SELECT series_id, model_name, actual - p50 AS r FROM backtest_preds "
                        "WHERE actual IS NOT NULL AND p50 IS NOT NULL")
    assert len(got) == res.groupby(["series_id", "model_name"]).ngroups
    for (sid, model), grp in res.groupby(["series_id", "model_name"]):
        values = sorted(grp["r"].tolist())
        n = len(values)
        value = got[(sid, model)].lower if q == 0.1 else got[(sid, model)].upper
        exact = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)
