"""Streaming refresh of bronze and silver from landed files.

Both streams read landed Parquet files with a declared schema and process
them with ``foreachBatch``.  State is kept as append-only logs partitioned by
``month``: each micro-batch appends its newest readings to the
bronze log and appends recomputed hourly values for exactly the series and
hours it touched to the silver log, tagged with the micro-batch id.  Readers
take the newest version per key.

Nothing is ever rewritten or deleted, so a micro-batch replayed after a
failure, a file landed twice or files arriving out of order all converge to
the batch result (newest landing wins; identical copies collapse), and the
stream checkpoint lets a restart resume with the files not yet processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.operators.readings import GRID_METRICS, grid_hourly_wide
from pricetide.sources import payloads, sinks
from pricetide.sources.tables import SCHEMAS, layer_scan

BRONZE_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType()),
    T.StructField("batch_seq", T.LongType()), T.StructField("row_id", T.LongType()),
    T.StructField("month", T.StringType())])
SILVER_SCHEMA = T.StructType(
    [T.StructField("series_id", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in GRID_METRICS.values()]
    + [T.StructField("epoch", T.LongType()), T.StructField("month", T.StringType())])
SILVER_GRID_COLUMNS = ("series_id", "ts", *GRID_METRICS.values())
# Logs are laid out by month only: a micro-batch adds a few files per touched
# month rather than one per (series, month), which keeps the file count of a
# long-running stream independent of the number of series.  Rows are spread
# over tasks by (month, series) so one busy month is not written by one task.
# Readers prune by month and semi-join the touched series.
LOG_PARTITIONS = ("month",)
LOG_CLUSTER = ("month", "series_id")


def current_bronze(log: DataFrame) -> DataFrame:
    """Newest landing per (series_id, metric, ts) of a bronze log, taken whole."""
    newest = F.max_by(F.struct("value", "batch_seq", "row_id"), F.struct("batch_seq", "row_id"))
    return (log.groupBy("series_id", "metric", "ts", "month").agg(newest.alias("w"))
            .select("series_id", "metric", "ts", "w.value", "w.batch_seq", "w.row_id", "month"))


def current_silver(log: DataFrame) -> DataFrame:
    """Latest recomputation per (series_id, ts) of a silver log."""
    latest = F.max_by(F.struct(*GRID_METRICS.values()), F.col("epoch"))
    return (log.groupBy("series_id", "ts").agg(latest.alias("w"))
            .select("series_id", "ts", *[F.col(f"w.{c}").alias(c) for c in GRID_METRICS.values()]))


def append_bronze(bronze_path: str, batch: DataFrame) -> DataFrame:
    """Append a micro-batch's newest rows to the bronze log; return touched series and hours.

    Callers persist the micro-batch (its size is bounded by the trigger), so
    the touched keys are taken from it without a second pass over the files.
    """
    sinks.append(current_bronze(sinks.with_month(batch)), bronze_path, LOG_PARTITIONS, LOG_CLUSTER)
    return (sinks.with_month(batch)
            .select("series_id", "month", F.date_trunc("hour", "ts").alias("hour")).distinct())


def recomputed_hours(log: DataFrame, touched: DataFrame) -> DataFrame:
    """Current hourly values of the touched series and hours, from a bronze log.

    Months without a touched hour are not read.  The rest of the log is dealt
    once by series and hour, never by series and month, so that a task holds
    few readings at a time however long or often a series was landed.
    """
    months = [r[0] for r in touched.select("month").distinct().collect()]
    hours = touched.select("series_id", F.col("hour").alias("ts"))
    readings = log.where(F.col("month").isin(months)).withColumnRenamed("row_id", "reading_id")
    return grid_hourly_wide(readings).join(hours, ["series_id", "ts"], "left_semi")


def append_silver(spark: SparkSession, bronze_path: str, silver_path: str, touched: DataFrame,
                  epoch_id: int) -> None:
    """Recompute the touched hours from the whole bronze log and append them."""
    hourly = recomputed_hours(layer_scan(spark, bronze_path, BRONZE_SCHEMA), touched)
    sinks.append(sinks.with_month(hourly).withColumn("epoch", F.lit(epoch_id).cast("long")), silver_path,
                 LOG_PARTITIONS, LOG_CLUSTER)


def _run(stream: DataFrame, fold, state_dir: str) -> None:
    query = (stream.writeStream.foreachBatch(fold)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_refresh(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 200) -> DataFrame:
    """Fold landed grid-reading files into bronze and hourly silver; returns current silver.

    Running again with the same ``state_dir`` resumes from the checkpoint and
    processes only files not seen before.
    """
    bronze_path = os.path.join(state_dir, "bronze_grid")
    silver_path = os.path.join(state_dir, "silver_grid_hourly")

    def fold(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("series_id", "metric", "ts", "value", "batch_seq",
                            F.col("reading_id").alias("row_id")).where(F.col("metric").isin(*GRID_METRICS))
        rows.persist()
        try:
            touched = append_bronze(bronze_path, rows).persist()
            append_silver(spark, bronze_path, silver_path, touched, epoch_id)
            touched.unpersist()
        finally:
            rows.unpersist()

    stream = (spark.readStream.schema(SCHEMAS["grid_readings"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    _run(stream, fold, state_dir)
    return current_silver(layer_scan(spark, silver_path, SILVER_SCHEMA))


def payload_stream_ingest(spark: SparkSession, landing_dir: str, state_dir: str,
                          files_per_batch: int = 200) -> DataFrame:
    """Parse landed grid payload files into current hourly price and demand values.

    Unusable payloads are appended to a quarantine log; parsed values go to
    the bronze log, where the payload with the highest batch_seq (then
    payload_id) wins per (series_id, metric, ts).
    """
    bronze_path = os.path.join(state_dir, "bronze_grid")
    quarantine = os.path.join(state_dir, "quarantine")

    def fold(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            prices = payloads.parse_prices(batch).select(
                "series_id", "metric", "ts", F.col("price_eur_mwh").alias("value"), "batch_seq",
                F.col("payload_id").alias("row_id"))
            demand = payloads.parse_demand(batch).select(
                "series_id", "metric", "ts", F.col("value_mw").alias("value"), "batch_seq",
                F.col("payload_id").alias("row_id"))
            sinks.append(payloads.payload_rejects(batch), quarantine, ("feed",))
            append_bronze(bronze_path, prices.unionByName(demand))
        finally:
            batch.unpersist()

    stream = (spark.readStream.schema(SCHEMAS["feed_payloads"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    _run(stream, fold, state_dir)
    cur = current_bronze(layer_scan(spark, bronze_path, BRONZE_SCHEMA))
    return cur.select("series_id", "metric", "ts", "value", "batch_seq", F.col("row_id").alias("payload_id"))


# Reference SQL (DuckDB) of the streams' final state, stated over the whole tables.
def incremental_refresh_sql() -> str:
    from pricetide.operators.silver import SILVER_SQL_CTE
    return f"WITH {SILVER_SQL_CTE} SELECT * FROM grid_h"


def payload_stream_ingest_sql() -> str:
    return f"""
WITH pr AS ({payloads.PARSE_PRICES_SQL}),
de AS ({payloads.PARSE_DEMAND_SQL}),
u AS (SELECT series_id, metric, ts, price_eur_mwh AS value, batch_seq, payload_id FROM pr
      UNION ALL SELECT series_id, metric, ts, value_mw, batch_seq, payload_id FROM de)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, metric, ts ORDER BY batch_seq DESC, payload_id DESC) AS rn
    FROM u) WHERE rn = 1
"""
