"""Horizon, baselines, clock ranges and market context against their SQL statements."""

from __future__ import annotations

import os

import pytest

from pricetide.operators import  reports, utility
from pricetide.plans import defaults
from pricetide.plans import reports as report_jobs
from tests.oracle import assert_same, run_sql

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_cheap_hour_ranges(spark, scale):
    d = _dir(scale)
    assert_same(report_jobs.cheap_hour_ranges_job(spark, d), run_sql(d, utility.CHEAP_HOUR_RANGES_SQL),
                ["run_id", "day"])


def test_hour_ranges_rendering(spark):
    from pyspark.sql import functions as F
    from pricetide.functions.labels import hour_ranges
    df = spark.createDataFrame([([2, 3, 7],), ([],), ([5],), ([0, 1, 2, 3],), ([1, 3, 5, 6],)], "h array<int>")
    got = [r[0] for r in df.select(hour_ranges(F.col("h"))).collect()]
    assert got == ["02:00–04:00, 07:00", "—", "05:00", "00:00–04:00", "01:00, 03:00, 05:00–07:00"]


@pytest.mark.parametrize("scale", SCALES)
def test_market_context(spark, scale):
    d = _dir(scale)
    assert_same(report_jobs.market_context_job(spark, d),
                run_sql(d, reports.market_context_sql(defaults.MARKET_START, defaults.MARKET_END)),
                ["series_id", "ts"])
