"""Report and ledger jobs over stored runs, versions and forecast points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricetide.operators import ledger, reports, utility
from pricetide.operators.silver import build_silver
from pricetide.plans import defaults
from pricetide.plans.bronze import tables
from pricetide.session import lake_dir
from pricetide.sources import sinks

POINT_COLUMNS = ("point_id", "run_id", "series_id", "ts", "p10", "p50", "p90")


def risk_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return utility.risk_levels(t.forecast_points, t.run_events)


def forecast_utility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return utility.forecast_utility(t.forecast_points, t.series_catalog)


def daily_bands_job(spark: SparkSession, tables_dir: str, from_day: str | None = None) -> DataFrame:
    t = tables(spark, tables_dir)
    return utility.daily_bands(t.forecast_points, t.run_events, t.series_catalog, from_day)


def day_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return utility.day_kpis(t.forecast_points, t.series_catalog)


def best_worst_hours_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    t = tables(spark, tables_dir)
    return utility.best_worst_hours(t.forecast_points, t.series_catalog, n)


def cheap_hour_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return utility.cheap_hour_ranges(t.forecast_points, t.series_catalog)


def run_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the events to the run ledger and derive each run's state from it."""
    t = tables(spark, tables_dir)
    path = lake_dir(spark, "run_events")
    sinks.append(t.run_events, path, ("run_kind",))
    return ledger.run_ledger(spark.read.schema(t.run_events.schema).parquet(path))


def latest_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ledger.latest_runs(t.run_events, t.model_versions)


def current_champion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.current_champion(tables(spark, tables_dir).model_versions)


def champion_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the decisions to the decision log and replay it."""
    t = tables(spark, tables_dir)
    path = lake_dir(spark, "model_decisions")
    sinks.append(t.model_versions, path)
    return ledger.champion_history(spark.read.schema(t.model_versions.schema).parquet(path))


def covering_run_job(spark: SparkSession, tables_dir: str, from_day: str = defaults.COVER_FROM,
                     to_day: str = defaults.COVER_TO) -> DataFrame:
    t = tables(spark, tables_dir)
    return ledger.covering_runs(t.run_events, t.series_catalog, from_day, to_day)


def run_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ledger.run_lineage(t.run_events, t.model_versions)


def replace_run_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all forecast points grouped by run, write them again, read all back."""
    points = tables(spark, tables_dir).forecast_points.select(*POINT_COLUMNS)
    path = lake_dir(spark, "forecast_points")
    sinks.replace_run_rows(points, path)
    return sinks.overwrite_and_read(points, path, ("run_id",)).select(*POINT_COLUMNS)


def day_ahead_report_job(spark: SparkSession, tables_dir: str, day: str = defaults.REPORT_DAY) -> DataFrame:
    t = tables(spark, tables_dir)
    return reports.day_ahead_report(t.forecast_points, t.run_events, t.grid_readings, t.series_catalog, day)


def week_ahead_report_job(spark: SparkSession, tables_dir: str,
                          from_day: str = defaults.REPORT_DAY) -> DataFrame:
    t = tables(spark, tables_dir)
    return reports.week_ahead_report(t.forecast_points, t.run_events, t.series_catalog, from_day)


def performance_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return reports.performance_report(t.run_events, t.backtest_preds, t.model_versions, t.series_catalog)


def status_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return reports.status_report(t.series_catalog, t.run_events, t.model_versions)


def market_context_job(spark: SparkSession, tables_dir: str, start: str = defaults.MARKET_START,
                       end: str = defaults.MARKET_END) -> DataFrame:
    t = tables(spark, tables_dir)
    # Only the readings of the asked hours take part in the current-row selection and the join.
    asked = (F.col("ts") >= F.lit(start).cast("timestamp")) & (
        F.col("ts") < F.lit(end).cast("timestamp") + F.expr("INTERVAL 1 HOUR"))
    hours = build_silver(t.grid_readings.where(asked), t.weather_obs.where(asked))
    return reports.market_context(hours, t.generation_daily, t.series_catalog, start, end)
