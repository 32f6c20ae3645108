"""Bronze jobs: landed readings, payload parsing, auction files and backfill plans.

Each job takes a Spark session and the folder of landed tables and returns a
DataFrame; jobs that persist state write under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.operators import calendar, generation, readings, weather
from pricetide.plans import defaults
from pricetide.session import configure, lake_dir
from pricetide.sources import auction, payloads, sinks
from pricetide.sources.tables import Tables, layer_scan

CURRENT_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType()),
    T.StructField("batch_seq", T.LongType()), T.StructField("reading_id", T.LongType()),
    T.StructField("series_group", T.IntegerType()), T.StructField("month", T.StringType())])


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, tables_dir)


def hourly_resample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.hourly_resample(tables(spark, tables_dir).grid_readings)


def weather_hourly_job(spark: SparkSession, tables_dir: str, kind: str = "archive") -> DataFrame:
    return weather.weather_hourly(tables(spark, tables_dir).weather_obs, kind)


def generation_mix_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generation.generation_mix_pivot(tables(spark, tables_dir).generation_daily)


def revision_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.revision_audit(tables(spark, tables_dir).grid_readings)


def keyed_upsert_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold every landing batch into a bronze current table, one batch range at a time.

    The landed rows are merged in two halves by batch number, each rewrite
    replacing only the partitions by series and month that the half touches; the second
    half is then merged again to show the merge is idempotent.  The result is
    the current table read back.
    """
    t = tables(spark, tables_dir)
    cols = ["series_id", "metric", "ts", "value", "batch_seq", "reading_id"]
    grid = t.grid_readings.select(*cols)
    path = lake_dir(spark, "bronze_grid_current")
    middle = grid.agg(F.percentile_approx("batch_seq", 0.5)).first()[0]
    halves = ((grid.where(F.col("batch_seq") <= F.lit(middle)),
               grid.where(F.col("batch_seq") > F.lit(middle)))
              if middle is not None else (grid,))
    for batch in (*halves, halves[-1]):
        upsert_readings(spark, path, batch)
    return layer_scan(spark, path, CURRENT_SCHEMA).select(*cols)


def upsert_readings(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge a batch into the current table at ``path``, rewriting touched partitions only."""
    touched = sinks.by_series_and_month(batch).select(*sinks.SERIES_MONTH).distinct()
    current = layer_scan(spark, path, CURRENT_SCHEMA).join(touched, list(sinks.SERIES_MONTH), "left_semi")
    merged = readings.keyed_upsert(current.drop(*sinks.SERIES_MONTH), batch)
    staged = lake_dir(spark, "staging_grid_current")
    sinks.by_series_and_month(merged).write.parquet(staged)
    sinks.overwrite_partitions(layer_scan(spark, staged, CURRENT_SCHEMA), path, sinks.SERIES_MONTH)


def parse_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.parse_prices(tables(spark, tables_dir).feed_payloads)


def parse_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.parse_demand(tables(spark, tables_dir).feed_payloads)


def parse_generation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.parse_generation(tables(spark, tables_dir).feed_payloads)


def parse_weather_job(spark: SparkSession, tables_dir: str, from_day: str | None = None) -> DataFrame:
    return payloads.parse_weather(tables(spark, tables_dir).feed_payloads, from_day)


def payload_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected payloads, written to a quarantine table and read back."""
    rejects = payloads.payload_rejects(tables(spark, tables_dir).feed_payloads)
    path = lake_dir(spark, "quarantine_payloads")
    return sinks.overwrite_and_read(rejects, path, ("feed",))


def parse_auction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return auction.parse_auction(tables(spark, tables_dir).auction_lines)


def auction_hourly_job(spark: SparkSession, tables_dir: str, per_hour: int = 4) -> DataFrame:
    t = tables(spark, tables_dir)
    return auction.auction_hourly(auction.parse_auction(t.auction_lines), t.series_catalog, per_hour)


def backfill_chunks_job(spark: SparkSession, tables_dir: str, end_day: str = defaults.BACKFILL_END,
                        days: int = 14) -> DataFrame:
    return calendar.backfill_chunks(tables(spark, tables_dir).series_catalog, end_day, days)
