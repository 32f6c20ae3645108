"""Reports against their SQL statements."""

from __future__ import annotations

import os

import pytest

from pricetide.operators import reports
from pricetide.plans import reports as jobs
from tests.oracle import assert_same, run_sql

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("day", ["2026-03-25", "2026-03-29", "2026-04-01"])
def test_day_ahead_report(spark, scale, day):
    d = _dir(scale)
    assert_same(jobs.day_ahead_report_job(spark, d, day), run_sql(d, reports.day_ahead_report_sql(day)),
                ["series_id", "ts"])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("day", ["2026-03-26", "2026-04-01"])
def test_week_ahead_report(spark, scale, day):
    d = _dir(scale)
    assert_same(jobs.week_ahead_report_job(spark, d, day), run_sql(d, reports.week_ahead_report_sql(day)),
                ["series_id", "day"])


@pytest.mark.parametrize("scale", SCALES)
def test_performance_report(spark, scale):
    d = _dir(scale)
    assert_same(jobs.performance_report_job(spark, d), run_sql(d, reports.PERFORMANCE_REPORT_SQL),
                ["series_id", "model_name"])


@pytest.mark.parametrize("scale", SCALES)
def test_status_report(spark, scale):
    d = _dir(scale)
    assert_same(jobs.status_report_job(spark, d), run_sql(d, reports.STATUS_REPORT_SQL), ["series_id"])
