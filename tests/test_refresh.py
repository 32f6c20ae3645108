"""Recomputing touched hours from the bronze log."""

from __future__ import annotations

import datetime as dt

from pricetide.sources import sinks
from pricetide.sources.tables import layer_scan
from pricetide.streaming import refresh


def test_touched_hours_are_recomputed_from_their_months_only(spark, tmp_path):
    """The newest landing counts, null or repeated ones too; the log is moved once and other months are not read."""
    at = lambda month, hour, minute=0: dt.datetime(2026, month, 5, hour, minute)
    log = [("a", "pvpc", at(1, 3), 10.0, 1, 1), ("a", "pvpc", at(1, 3), 12.0, 2, 2), ("a", "pvpc", at(1, 3), 12.0, 2, 2),
           ("a", "pvpc", at(1, 3, 30), 14.0, 1, 3), ("a", "spot", at(1, 3), 5.0, 1, 4), ("a", "spot", at(1, 3), None, 3, 5),
           ("a", "pvpc", at(1, 4), 99.0, 1, 6), ("b", "pvpc", at(1, 3), 99.0, 1, 7), ("a", "pvpc", at(2, 3), 99.0, 1, 8),
           (None, "pvpc", at(1, 3), 99.0, 1, 9), ("a", "pvpc", None, 99.0, 1, 10)]
    rows = spark.createDataFrame(log, "series_id string, metric string, ts timestamp, value double, batch_seq long, row_id long")
    sinks.append(sinks.with_month(rows), str(tmp_path), refresh.LOG_PARTITIONS, refresh.LOG_CLUSTER)
    touched = spark.createDataFrame([("a", "2026-01", at(1, 3)), (None, "2026-01", at(1, 3)), ("a", None, None)],
                                    "series_id string, month string, hour timestamp")
    found = refresh.recomputed_hours(layer_scan(spark, str(tmp_path), refresh.BRONZE_SCHEMA), touched)
    assert [tuple(r) for r in found.collect()] == [("a", at(1, 3), 13.0, None, None, None)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    scanned = plan[:plan.index("FileScan")]
    assert "month" in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert scanned.count("Exchange hashpartitioning") == 1 and "hashpartitioning(series_id" in scanned
