"""Writers for lake tables: partitioned overwrite, per-run replacement, append.

Overwrites are dynamic: only the partitions present in the written batch are
replaced, so rewriting one run or one month never touches the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.sources.tables import layer_scan

#: Folders that the series of a table are spread over; a table written with another number has to be written anew.
SERIES_GROUPS = 16
SERIES_MONTH = ("series_group", "month")


def with_month(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the ``month`` partition column (yyyy-MM of the UTC instant)."""
    return df.withColumn("month", F.date_format(ts, "yyyy-MM"))


def by_series_and_month(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the partition columns ``SERIES_MONTH``: the group of the series and the month of the instant.

    All rows of a series are in one group, so that the number of folders and
    files grows with the length of history but not with the number of series.
    """
    return with_month(with_series_group(df), ts)


def with_series_group(df: DataFrame) -> DataFrame:
    """Add the ``series_group`` partition column, a hash of the series."""
    return df.withColumn("series_group", F.pmod(F.hash("series_id"), F.lit(SERIES_GROUPS)))


def clustered(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Group rows by ``cols`` for a partitioned write without a skewed writer.

    The rebalance hint shuffles by ``cols`` like ``repartition`` does, but
    adaptive execution may split an oversized shuffle partition into
    advisory-sized pieces and merge small ones, so no single task writes a
    hot key alone.
    """
    return df.hint("rebalance", *cols)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: tuple[str, ...]) -> None:
    """Replace the partitions present in ``df``; other partitions stay untouched.

    Rows are rebalanced by the partition columns first: each partition
    directory receives one file per write instead of one per task, while a
    partition value that holds a large share of the rows (a feed, a source
    name, a run kind) is split by adaptive execution over several writers
    instead of funnelling through one task.
    """
    (clustered(df, partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def append(df: DataFrame, path: str, partition_cols: tuple[str, ...] = (),
           cluster_cols: tuple[str, ...] | None = None) -> None:
    """Append rows; earlier files are never rewritten.

    Partitioned appends are rebalanced first (by the partition columns unless
    ``cluster_cols`` names a finer key), so a write adds one file per touched
    partition, or a few when a large partition is split over tasks.
    """
    if partition_cols:
        (clustered(df, cluster_cols or partition_cols).write.mode("append")
         .partitionBy(*partition_cols).parquet(path))
    else:
        df.write.mode("append").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a partitioned table back; filters on partition columns prune directories."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_run_rows(df: DataFrame, path: str, run_col: str = "run_id", run_ids: tuple[int, ...] = ()) -> None:
    """Store rows grouped by run so that writing a run again replaces its rows.

    ``run_ids`` names the runs being written; those without rows in ``df`` read
    back empty afterwards.
    """
    overwrite_partitions(df, path, (run_col,))
    if run_ids:
        filled = {r[0] for r in df.where(F.col(run_col).isin(*run_ids)).select(run_col).distinct().collect()}
        for run_id in sorted({*run_ids} - filled):
            df.where(F.lit(False)).drop(run_col).write.mode("overwrite").parquet(f"{path}/{run_col}={run_id}")


def read_run(spark: SparkSession, path: str, run_id: int, run_col: str = "run_id") -> DataFrame:
    """Rows of one run; the filter on the partition column scans only its folder."""
    return spark.read.parquet(path).where(F.col(run_col) == run_id)


def overwrite_and_read(df: DataFrame, path: str, partition_cols: tuple[str, ...]) -> DataFrame:
    """Write partitions, then read the table back with the writer's schema.

    Reading with the known schema keeps an empty table readable and cuts the
    lineage: later stages start from the written files.
    """
    schema = df.schema
    overwrite_partitions(df, path, partition_cols)
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result once and read it back with its schema.

    For inputs that several branches of a job scan (a model matrix, exploded
    training samples): the plan that makes them runs once, and each branch
    starts from the written files instead of recomputing shuffles and windows.
    The folder is not partitioned, so its file count does not grow with the
    number of series.
    """
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Append the rows whose key the table does not have yet, so that a repeated write adds nothing."""
    known = layer_scan(df.sparkSession, path, df.schema).select(key)
    df.join(known, key, "left_anti").select(*df.columns).write.mode("append").parquet(path)
