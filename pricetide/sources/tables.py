"""Declared schemas and readers for the landed tables.

Tables are read with an explicit schema, never inferred, so that a missing
column or a type drift fails loudly at the scan and Catalyst can prune columns
and push filters into the Parquet reader.  A dataset that does not exist yet
reads as a typed empty frame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
_TS, _DATE, _B = T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "grid_readings": _schema(
        ("reading_id", _L), ("series_id", _S), ("metric", _S), ("ts", _TS),
        ("value", _D), ("batch_seq", _L), ("loaded_at", _TS)),
    "weather_obs": _schema(
        ("obs_id", _L), ("series_id", _S), ("hub", _S), ("ts", _TS), ("kind", _S),
        ("issued_at", _TS), ("temperature_c", _D), ("relative_humidity_pct", _D),
        ("wind_speed_kmh", _D), ("shortwave_radiation_wm2", _D)),
    "generation_daily": _schema(
        ("gen_id", _L), ("series_id", _S), ("day", _DATE), ("technology", _S),
        ("generation_type", _S), ("generation_mwh", _D), ("share", _D), ("batch_seq", _L)),
    "auction_lines": _schema(
        ("line_id", _L), ("series_id", _S), ("file_name", _S), ("line_no", _I), ("line", _S)),
    "feed_payloads": _schema(
        ("payload_id", _L), ("series_id", _S), ("feed", _S), ("hub", _S),
        ("batch_seq", _L), ("landed_at", _TS), ("body", _S)),
    "series_catalog": _schema(
        ("series_id", _S), ("display_name", _S), ("region", _S), ("tz", _S),
        ("hubs", T.ArrayType(_S)), ("target_metric", _S), ("created_at", _TS), ("notes", _S)),
    "holiday_days": _schema(("day", _DATE), ("region", _S), ("label", _S)),
    "run_events": _schema(
        ("event_id", _L), ("run_id", _L), ("series_id", _S), ("run_kind", _S), ("event", _S),
        ("at", _TS), ("model_version_id", _L), ("serving_mode", _S), ("target_start", _TS),
        ("target_end", _TS), ("publish_day", _DATE), ("detail", _S)),
    "model_versions": _schema(
        ("version_id", _L), ("series_id", _S), ("training_run_id", _L), ("version", _S),
        ("model_type", _S), ("created_at", _TS), ("decision", _S), ("decided_at", _TS),
        ("metrics", T.MapType(_S, _D))),
    "forecast_points": _schema(
        ("point_id", _L), ("run_id", _L), ("series_id", _S), ("ts", _TS),
        ("p10", _D), ("p50", _D), ("p90", _D)),
    "backtest_preds": _schema(
        ("pred_id", _L), ("training_run_id", _L), ("series_id", _S), ("model_name", _S),
        ("origin", _TS), ("ts", _TS), ("actual", _D), ("p10", _D), ("p50", _D), ("p90", _D)),
    "model_coefficients": _schema(
        ("coef_id", _L), ("version_id", _L), ("horizon_bucket", _S), ("quantile", _D),
        ("feature", _S), ("coefficient", _D)),
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table under a tables folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema; absent reads as empty."""
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def layer_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written dataset with a declared schema; absent reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Tables:
    """Lazy access to the landed tables of one folder, read once per name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        # Tables a job derived and wrote once, for its other branches to read.
        self.derived: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same folder with some tables read from elsewhere; nothing derived is carried over."""
        other = Tables(self.spark, self.root)
        other._cache = self._cache | tables
        return other
