"""Evaluation jobs over stored backtest predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import evaluation
from pricetide.operators.calendar import with_series_zone
from pricetide.plans.bronze import tables
from pricetide.session import lake_dir
from pricetide.sources import sinks
from pricetide.sources.tables import Tables

BOARD_COLUMNS = ("series_id", "training_run_id", "model_name", "slice_name", "n_pairs", "mae", "rmse",
                 "smape", "pinball_p10", "pinball_p50", "pinball_p90", "coverage_p10_p90", "hit_rate")


def zoned_preds(t: Tables) -> DataFrame:
    return with_series_zone(t.backtest_preds, t.series_catalog)


def leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every model of every run; results replace each run's earlier rows."""
    board = evaluation.leaderboard(zoned_preds(tables(spark, tables_dir)))
    path = lake_dir(spark, "backtest_results")
    return sinks.overwrite_and_read(board, path, ("training_run_id",)).select(*BOARD_COLUMNS)


def calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.calibration(tables(spark, tables_dir).backtest_preds)


def cheapest_hit_rate_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return evaluation.cheapest_hit_rate(zoned_preds(tables(spark, tables_dir)), n)


def latest_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.latest_curve(tables(spark, tables_dir).backtest_preds)


def promotion_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    board = evaluation.leaderboard(zoned_preds(tables(spark, tables_dir)))
    return evaluation.promotion_gate(board)


def conformal_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.conformal_bands(tables(spark, tables_dir).backtest_preds)
