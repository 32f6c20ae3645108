"""Calendar, splits, baselines and auction queries against their SQL statements."""

from __future__ import annotations

import os

import pytest

from pricetide.operators import calendar
from pricetide.plans import bronze
from pricetide.plans import silver as silver_jobs
from tests.oracle import assert_same, run_sql

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_calendar_features(spark, scale):
    d = _dir(scale)
    assert_same(silver_jobs.calendar_features_job(spark, d), run_sql(d, calendar.CALENDAR_FEATURES_SQL),
                ["series_id", "ts"])


@pytest.mark.parametrize("scale", SCALES)
def test_local_day_bounds(spark, scale):
    d = _dir(scale)
    assert_same(silver_jobs.local_day_bounds_job(spark, d), run_sql(d, calendar.LOCAL_DAY_BOUNDS_SQL),
                ["series_id", "day"])


def test_dst_day_lengths(spark):
    """Spring-forward days have 23 hours and fall-back days 25 in Madrid."""
    d = _dir("sf0.1")
    rows = {(r.series_id, str(r.day)): r.n_hours for r in silver_jobs.local_day_bounds_job(spark, d)
            .where("series_id = 'mkt-main'").collect()}
    assert rows[("mkt-main", "2026-03-29")] == 23
    assert rows[("mkt-main", "2025-10-26")] == 25
    assert rows[("mkt-main", "2026-03-30")] == 24


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_chunks(spark, scale):
    d = _dir(scale)
    assert_same(bronze.backfill_chunks_job(spark, d), run_sql(d, calendar.backfill_chunks_sql("2026-03-31")),
                ["series_id", "chunk_no"])
