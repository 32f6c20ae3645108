"""Weather observations: current row per hub and hour, then the hub average."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("temperature_c", "relative_humidity_pct", "wind_speed_kmh", "shortwave_radiation_wm2")


def current_weather(obs: DataFrame, kind: str = "archive") -> DataFrame:
    """One row per series, hub and hour of a kind: latest issue, then highest id.

    Rows are dealt by series and hour, which the mean over hubs needs as well.
    """
    winner = F.max_by(F.struct(*MEASURES), F.struct("issued_at", "obs_id"))
    return (obs.where(F.col("kind") == kind).repartition("series_id", "ts")
            .groupBy("ts", "series_id", "hub").agg(winner.alias("w"))
            .select("series_id", "hub", "ts", *[F.col(f"w.{m}").alias(m) for m in MEASURES]))


def weather_hourly(obs: DataFrame, kind: str = "archive") -> DataFrame:
    """Unweighted mean over hubs of non-null measures, per series and hour."""
    cur = current_weather(obs, kind)
    return (cur.groupBy("series_id", "ts")
            .agg(*[F.avg(m).alias(m) for m in MEASURES],
                 F.count(F.lit(1)).alias("n_hubs")))


# Reference SQL (DuckDB) of the hub average; {kind} is the observation kind.
WEATHER_HOURLY_SQL = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, hub, ts
                                     ORDER BY issued_at DESC, obs_id DESC) AS rn
        FROM weather_obs WHERE kind = '{kind}') WHERE rn = 1)
SELECT series_id, ts, avg(temperature_c) AS temperature_c,
       avg(relative_humidity_pct) AS relative_humidity_pct, avg(wind_speed_kmh) AS wind_speed_kmh,
       avg(shortwave_radiation_wm2) AS shortwave_radiation_wm2, count(*) AS n_hubs
FROM cur GROUP BY ALL
"""
