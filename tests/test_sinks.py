"""Partitioned writes: dynamic overwrite, per-run replacement and hot partition values."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pricetide.session import configure
from pricetide.sources import sinks


def _files(path: str, part: str) -> int:
    return len([f for f in os.listdir(os.path.join(path, part)) if f.endswith(".parquet")])


def test_overwrite_replaces_only_written_partitions(spark):
    path = tempfile.mkdtemp(prefix="sinks-")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sinks.overwrite_partitions(first, path, ("k",))
    sinks.overwrite_partitions(spark.createDataFrame([("b", 3)], "k string, v int"), path, ("k",))
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect())
    assert got == [("a", 1), ("b", 3)]


def test_more_series_do_not_make_more_folders(spark):
    path = tempfile.mkdtemp(prefix="series-")
    rows = spark.range(300).selectExpr("concat('s', id) AS series_id", "timestamp'2026-01-05' + make_dt_interval(40 * (id % 2)) AS ts", "id AS v")
    stored = sinks.overwrite_and_read(sinks.by_series_and_month(rows), path, sinks.SERIES_MONTH)
    assert sorted(r.v for r in stored.collect()) == list(range(300))
    assert stored.select("series_id", "series_group").distinct().count() == 300
    assert stored.select(*sinks.SERIES_MONTH).distinct().count() <= 2 * sinks.SERIES_GROUPS


def test_replace_run_rows_rewrites_one_run(spark):
    path = tempfile.mkdtemp(prefix="runs-")
    rows = spark.createDataFrame([(1, 10.0), (1, 11.0), (2, 20.0)], "run_id long, p50 double")
    sinks.replace_run_rows(rows, path)
    sinks.replace_run_rows(spark.createDataFrame([(1, 12.0)], "run_id long, p50 double"), path)
    assert sorted(r.p50 for r in sinks.read_run(spark, path, 1).collect()) == [12.0]
    assert sorted(r.p50 for r in sinks.read_run(spark, path, 2).collect()) == [20.0]


def test_empty_batch_clears_its_run(spark):
    path = tempfile.mkdtemp(prefix="runs-")
    rows = spark.createDataFrame([(1, 10.0), (2, 20.0)], "run_id long, p50 double")
    sinks.replace_run_rows(rows, path)
    sinks.replace_run_rows(rows.where("run_id = 0"), path, run_ids=(1,))
    assert sinks.read_run(spark, path, 1).count() == 0
    assert [r.p50 for r in sinks.read_run(spark, path, 2).collect()] == [20.0]


def test_hot_partition_value_is_split_over_writers(spark):
    configure(spark)
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        path = tempfile.mkdtemp(prefix="hot-")
        # Nine rows in ten share one partition value.
        df = (spark.range(0, 300000, 1, 4)
              .select(F.when(F.col("id") % 10 < 9, F.lit("hot")).otherwise(F.lit("cold")).alias("k"),
                      "id", F.rand(7).alias("v")))
        sinks.overwrite_partitions(df, path, ("k",))
        assert _files(path, "k=hot") > 1
        assert spark.read.parquet(path).count() == 300000
        assert spark.read.parquet(path).select("id").distinct().count() == 300000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
