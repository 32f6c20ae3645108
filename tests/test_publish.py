"""Published forecasts: champions, fallbacks, stored runs and explanations."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pricetide.plans import defaults as d
from pricetide.plans import daily

WINDOW = (d.PUBLISH_DAY, d.AS_OF, d.RECONCILE_START, d.RECONCILE_END)


@pytest.fixture(scope="module")
def altered(tmp_path_factory):
    """The tables with one series each uncatalogued, without prices, and with a champion whose saving broke off."""
    source, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), tmp_path_factory.mktemp("altered")
    champions = """(SELECT series_id, arg_max(version_id, ROW(decided_at, version_id)) AS v FROM '{}/model_versions.parquet'
                    WHERE decision = 'promoted' GROUP BY ALL ORDER BY series_id)""".format(source)
    series = [r[0] for r in duckdb.sql(f"SELECT series_id FROM {champions} LIMIT 3").fetchall()]
    kept = {"series_catalog": f"series_id <> '{series[0]}'", "grid_readings": f"series_id <> '{series[1]}' OR metric <> 'pvpc'",
            "model_coefficients": f"""NOT (feature = 'intercept' AND quantile = 0.9 AND horizon_bucket = 'days_4_7' AND version_id
                                      IN (SELECT v FROM {champions} WHERE series_id = '{series[2]}'))""",
            "feed_payloads": f"series_id <> '{series[1]}'"}
    for name in os.listdir(source):
        table = name.removesuffix(".parquet")
        if table in kept:
            duckdb.sql(f"COPY (FROM '{source}/{name}' WHERE {kept[table]}) TO '{folder}/{name}' (FORMAT parquet)")
        else:
            os.symlink(os.path.join(source, name), folder / name)
    return str(folder), series


def test_daily_cycle_twice(spark, altered, tmp_path):
    """Running again in the same lake gives the same rows, and one stored run for each series."""
    tables, (uncatalogued, blocked, broken) = altered
    lake = str(tmp_path)
    first = daily.daily_job(spark, tables, lake=lake).toPandas()
    second = daily.daily_job(spark, tables, lake=lake).toPandas()
    order = ["series_id", "ts"]
    pd.testing.assert_frame_equal(first.sort_values(order, ignore_index=True), second.sort_values(order, ignore_index=True))
    shown = first.groupby("series_id").agg(is_new=("is_new", "all"), lineage=("lineage", "first"), n=("ts", "size"))
    assert shown.loc[uncatalogued].tolist() == [True, "champion", 24]
    assert shown.loc[broken].tolist() == [True, "heuristic-fallback", 24]
    assert blocked not in shown.index or not shown.loc[blocked].is_new
    events = spark.read.parquet(f"{lake}/run_events").toPandas()
    assert not events.duplicated("event_id").any()
    assert set(events[events.series_id == blocked].event) == {"started", "failed"}
    assert set(events[events.series_id == broken].detail.dropna()) == {"champion model unavailable"}
    stored = spark.read.parquet(f"{lake}/forecast_points")
    assert stored.groupBy("series_id").agg(F.count("*").alias("n"), F.countDistinct("ts").alias("hours")).where(
        "n <> 168 OR hours <> 168").count() == 0
