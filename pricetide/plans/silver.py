"""Silver and gold jobs: hourly tables, the feature table and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import calendar, features, impute, serving, silver, splits
from pricetide.operators.weather import MEASURES
from pricetide.plans import defaults
from pricetide.plans.bronze import tables
from pricetide.session import lake_dir
from pricetide.sources import sinks
from pricetide.sources.tables import Tables

SILVER_TABLES = {
    "silver_prices": ("pvpc_eur_mwh", "spot_eur_mwh"),
    "silver_demand": ("demand_actual_mw", "demand_forecast_mw"),
    "silver_weather": MEASURES,
}


def silver_frame(t: Tables) -> DataFrame:
    """The silver hourly table; the job's written copy when it made one."""
    if "silver" in t.derived:
        return t.derived["silver"]
    return silver.build_silver(t.grid_readings, t.weather_obs)


def share_silver(t: Tables) -> DataFrame:
    """Write the silver table once for a job whose branches all start from it.

    Later ``silver_frame`` calls of the job read the written table, so the
    current-row selection over the raw readings runs once per job rather than
    once per branch.
    """
    if "silver" not in t.derived:
        t.derived["silver"] = sinks.stage(silver_frame(t), lake_dir(t.spark, "silver_hourly"))
    return t.derived["silver"]


def feature_frame(t: Tables) -> DataFrame:
    return features.build_features(silver_frame(t), t.generation_daily, t.holiday_days, t.series_catalog)


def feature_table(spark: SparkSession, t: Tables) -> DataFrame:
    """The training table written once under the shared folder and read back.

    Jobs that read the features from several branches (forecasts, backtests,
    models) start from the written table, so the bronze-to-gold pipeline runs
    once per job instead of once per branch.
    """
    return sinks.stage(feature_frame(t), lake_dir(spark, "gold_training"))


def build_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver prices, demand and weather partitioned by series and month.

    The hourly table is computed once and written; the three silver tables are
    projections of it (each keeps the hours where one of its columns is set),
    and the result is the wide table read back.  Series share folders by
    ``sinks.by_series_and_month``.
    """
    t = tables(spark, tables_dir)
    wide = share_silver(t)
    for name, cols in SILVER_TABLES.items():
        part = wide.where(F.greatest(*[F.col(c).isNotNull() for c in cols]))
        sinks.overwrite_partitions(sinks.by_series_and_month(part.select("series_id", "ts", *cols)), lake_dir(spark, name),
                                   sinks.SERIES_MONTH)
    return wide.select(*silver.SILVER_COLUMNS)


def build_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the gold training table partitioned by series and month and read it back."""
    t = tables(spark, tables_dir)
    path = lake_dir(spark, "gold_training")
    gold = sinks.overwrite_and_read(sinks.by_series_and_month(feature_frame(t)), path, sinks.SERIES_MONTH)
    return gold.select(*features.FEATURE_COLUMNS)


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return calendar.calendar_features(t.grid_readings, t.series_catalog, t.holiday_days)


def local_day_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return calendar.local_day_bounds(t.grid_readings, t.series_catalog)


def chronological_split_job(spark: SparkSession, tables_dir: str, test_days: int = splits.TEST_DAYS,
                            val_days: int = splits.VAL_DAYS, min_rows: int = splits.MIN_ROWS) -> DataFrame:
    return splits.chronological_split(feature_frame(tables(spark, tables_dir)), test_days, val_days, min_rows)


def feature_matrix_job(spark: SparkSession, tables_dir: str, min_rows: int = splits.MIN_ROWS) -> DataFrame:
    labelled = splits.label_splits(feature_frame(tables(spark, tables_dir)), min_rows=min_rows)
    return splits.feature_matrix(labelled)


def history_coverage_job(spark: SparkSession, tables_dir: str, lookback_days: int = 730) -> DataFrame:
    t = tables(spark, tables_dir)
    return splits.history_coverage(t.grid_readings, t.series_catalog, lookback_days)


def cascade_impute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.cascade_impute(silver_frame(tables(spark, tables_dir)))


def sequence_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.sequence_samples(impute.cascade_impute(silver_frame(tables(spark, tables_dir))))


def context_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.context_window(silver_frame(tables(spark, tables_dir)))


def forecast_spine_job(spark: SparkSession, tables_dir: str, publish_day: str = defaults.PUBLISH_DAY,
                       hours: int = 168) -> DataFrame:
    return serving.forecast_spine(tables(spark, tables_dir).series_catalog, publish_day, hours)


def future_covariates_job(spark: SparkSession, tables_dir: str,
                          publish_day: str = defaults.PUBLISH_DAY) -> DataFrame:
    t = tables(spark, tables_dir)
    return serving.future_covariates(t.grid_readings, t.weather_obs, t.series_catalog, publish_day)


def serving_snapshot_frame(t: Tables, publish_day: str) -> DataFrame:
    cov = serving.future_covariates(t.grid_readings, t.weather_obs, t.series_catalog, publish_day)
    return serving.serving_snapshot(silver_frame(t), cov, t.generation_daily, t.holiday_days,
                                    t.series_catalog)


def serving_snapshot_job(spark: SparkSession, tables_dir: str,
                         publish_day: str = defaults.PUBLISH_DAY) -> DataFrame:
    """Last 504 history hours plus 168 future hours per series, features recomputed."""
    return serving_snapshot_frame(tables(spark, tables_dir), publish_day)
