"""Published forecasts and saved models against actual prices, and gaps of history."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pricetide.operators import readings
from pricetide.sources.tables import SCHEMAS


def at(hour, day=29, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def readings_of(spark, rows):
    """Readings of one series made up for the test: (metric, ts, value, batch)."""
    return spark.createDataFrame([(i, "s", m, ts, v, b, ts) for i, (m, ts, v, b) in enumerate(rows)],
                                 SCHEMAS["grid_readings"])


def test_gaps_at_ends_after_revisions_and_across_the_clock_change(spark):
    """Values revised to null are gaps, half an hour fills an hour, and the hour skipped by clocks is none."""
    rows = [("pvpc", at(h), 1.0, 1) for h in range(0, 5)] + [("pvpc", at(0), None, 2), ("pvpc", at(4), None, 2)]
    rows += [("spot", at(1), 1.0, 1), ("spot", at(5, minute=30), 2.0, 1), ("demand_actual_mw", at(3), None, 1)]
    got = sorted(tuple(r)[1:] for r in readings.refetch_gaps(readings_of(spark, rows)).collect())
    assert got == [("demand_actual_mw", at(3), at(3), 1), ("pvpc", at(0), at(0), 1), ("pvpc", at(4), at(4), 1),
                   ("spot", at(2), at(4), 3)]
