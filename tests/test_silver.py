"""Bronze, silver and gold tables against their SQL statements."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pricetide.operators import features, generation, readings, silver, weather
from pricetide.plans import bronze
from pricetide.plans import silver as silver_jobs
from pricetide.sources.tables import SCHEMAS
from tests.oracle import assert_same, run_sql

SCALES = ["sf0.001", "sf0.01"]


def _dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_resample(spark, scale):
    d = _dir(scale)
    assert_same(bronze.hourly_resample_job(spark, d), run_sql(d, readings.HOURLY_RESAMPLE_SQL),
                ["series_id", "metric", "ts"])


@pytest.mark.parametrize("scale", SCALES)
def test_revision_audit(spark, scale):
    d = _dir(scale)
    assert_same(bronze.revision_audit_job(spark, d), run_sql(d, readings.REVISION_AUDIT_SQL),
                ["series_id", "metric"])


@pytest.mark.parametrize("kind", ["archive", "forecast"])
def test_weather_hourly(spark, sf01, kind):
    assert_same(bronze.weather_hourly_job(spark, sf01, kind),
                run_sql(sf01, weather.WEATHER_HOURLY_SQL.format(kind=kind)), ["series_id", "ts"])


@pytest.mark.parametrize("scale", SCALES)
def test_generation_mix_pivot(spark, scale):
    d = _dir(scale)
    assert_same(bronze.generation_mix_pivot_job(spark, d), run_sql(d, generation.GENERATION_MIX_PIVOT_SQL),
                ["series_id", "day"])


@pytest.mark.parametrize("scale", SCALES)
def test_build_silver(spark, scale):
    d = _dir(scale)
    assert_same(silver_jobs.build_silver_job(spark, d), run_sql(d, silver.BUILD_SILVER_SQL), ["series_id", "ts"])


@pytest.mark.parametrize("scale", SCALES)
def test_build_features(spark, scale):
    d = _dir(scale)
    assert_same(silver_jobs.build_features_job(spark, d), run_sql(d, features.BUILD_FEATURES_SQL),
                ["series_id", "ts"])


def test_keyed_upsert_is_the_current_table(spark, sf01):
    assert_same(bronze.keyed_upsert_readings_job(spark, sf01), run_sql(sf01, readings.KEYED_UPSERT_SQL),
                ["series_id", "metric", "ts"])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hourly", [readings.grid_hourly_wide, readings.hourly_resample])
def test_readings_are_dealt_once_and_not_sorted_before(spark, hourly):
    above, _, below = _plan(hourly(spark.createDataFrame([], SCHEMAS["grid_readings"]))).partition("Exchange")
    assert "Sort" in above and "Sort" not in below and "Exchange" not in below


def test_weather_is_dealt_once_and_not_sorted_before(spark, sf01):
    above, _, below = _plan(bronze.weather_hourly_job(spark, sf01, "archive")).partition("Exchange")
    assert "Sort" in above and "Sort" not in below and "Exchange" not in below


def test_newest_reading_of_an_hour_wins_whole(spark):
    rows = [(1, "a", "pvpc", 0, 10.0, 1), (2, "a", "pvpc", 15, 30.0, 1), (3, "a", "pvpc", 15, 50.0, 2), (4, "a", "spot", 15, 7.0, 1),
            (5, "a", "spot", 15, None, 1), (6, "a", "pvpc", 60, 5.0, 1), (7, "b", "pvpc", 0, 1.0, 1)]
    grid = spark.createDataFrame(rows, "reading_id long, series_id string, metric string, minute long, value double, batch_seq long")
    grid = grid.withColumn("ts", F.timestamp_seconds(F.col("minute") * 60))
    got = readings.grid_hourly_wide(grid).select("series_id", F.hour("ts"), "pvpc_eur_mwh", "spot_eur_mwh").collect()
    assert sorted(map(tuple, got)) == [("a", 0, 30.0, None), ("a", 1, 5.0, None), ("b", 0, 1.0, None)]
