"""The daily cycle: take in payloads, publish the next forecast, show tomorrow from the stored runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators.reports import day_ahead_report
from pricetide.plans import defaults
from pricetide.plans.bronze import tables
from pricetide.plans.ingest import ingestion_events, refreshed_tables
from pricetide.plans.publish import prepare, publish
from pricetide.session import lake_dir
from pricetide.sources import sinks
from pricetide.sources.tables import SCHEMAS, layer_scan


def daily_job(spark: SparkSession, tables_dir: str, publish_day: str = defaults.PUBLISH_DAY,
              as_of: str = defaults.AS_OF, lake: str | None = None) -> DataFrame:
    """Refresh the tables, publish, and report the day after ``publish_day`` for every series.

    Everything is stored under ``lake``: refreshed bronze, silver and feature
    tables, the quarantine, source health, forecast runs, and the events of all
    runs, failed ones included.  Series that are not published now show the run
    that covers the day already, from the landed tables or from an earlier
    cycle in the same lake.
    """
    t = tables(spark, tables_dir)
    root = lake or lake_dir(spark, "daily")
    series = t.series_catalog.select("series_id").distinct()
    ingestions = os.path.join(root, "ingestion_events")
    sinks.append(ingestion_events(series, as_of, "started"), ingestions)
    try:
        fresh = refreshed_tables(t, root)
    except Exception as err:
        sinks.append(ingestion_events(series, as_of, "failed", str(err)), ingestions)
        raise
    sinks.append(ingestion_events(series, as_of, "succeeded"), ingestions)

    prepared = prepare(fresh, publish_day, as_of, root)
    published = publish(prepared, publish_day, root).select(
        "run_id", "ts", F.col("risk_level").alias("_risk"), F.col("model_version_id").alias("_version"), "serving_mode")
    points, events = [t.__getattr__(name).unionByName(layer_scan(spark, os.path.join(root, name), SCHEMAS[name]))
                      for name in ("forecast_points", "run_events")]
    tomorrow = str(dt.date.fromisoformat(publish_day) + dt.timedelta(days=1))
    report = day_ahead_report(points, events, fresh.grid_readings, prepared.tables.series_catalog, tomorrow)
    new = F.col("serving_mode").isNotNull()
    return report.join(published, ["run_id", "ts"], "left").select(
        "series_id", "ts", "run_id", new.alias("is_new"), "p10", "p50", "p90",
        F.coalesce("_risk", "risk_level").alias("risk_level"), "is_best", "is_worst", "prior_pvpc", "prior_spot",
        F.when(new, F.col("_version")).otherwise(F.col("model_version_id")).alias("model_version_id"),
        F.coalesce("serving_mode", "lineage").alias("lineage"))
