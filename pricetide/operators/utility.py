"""Per-day views of stored forecast points: risk, cheapness, bands and KPIs.

Points are grouped by run and local day.  Ranks use windows over
``(run_id, day)`` (at most 25 rows each), and per-day lists are built from
those bounded groups only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import timeops as tt
from pricetide.functions.labels import (HEURISTIC_WIDTH_PER_SPREAD, RISK_HIGH_HEURISTIC,
                                        RISK_HIGH_MODEL, hour_ranges, risk_level)
from pricetide.functions.numeric import round_half_up
from pricetide.operators.calendar import with_series_zone

FALLBACK_MODE = "heuristic-fallback"


def published_runs(events: DataFrame) -> DataFrame:
    """Forecast runs with a published event; the latest such event of each run."""
    pub = events.where((F.col("run_kind") == "forecast") & (F.col("event") == "published"))
    latest = F.max_by(F.struct("at", "serving_mode", "model_version_id", "target_start", "target_end"),
                      F.struct("at", "event_id"))
    return (pub.groupBy("series_id", "run_id").agg(latest.alias("p"))
            .select("series_id", "run_id", F.col("p.at").alias("published_at"), "p.serving_mode",
                    "p.model_version_id", "p.target_start", "p.target_end"))


def point_days(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Forecast points with the series zone, local day and local hour."""
    z = with_series_zone(points, catalog)
    return z.withColumn("day", tt.local_day("ts", "tz")).withColumn("hour", tt.local_hour("ts", "tz"))


def risk_levels(points: DataFrame, events: DataFrame) -> DataFrame:
    """Risk of every stored point by the rule of the model that made its run."""
    modes = published_runs(events).select("run_id", "serving_mode")
    width = F.col("p90") - F.col("p10")
    risk = (F.when(F.col("serving_mode") == FALLBACK_MODE,
                   risk_level(width / HEURISTIC_WIDTH_PER_SPREAD, RISK_HIGH_HEURISTIC))
            .otherwise(risk_level(width, RISK_HIGH_MODEL)))
    return points.join(modes, "run_id", "left").select(
        "point_id", "run_id", "series_id", "ts", "serving_mode", risk.alias("risk_level"))


def forecast_utility(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cheapness score, savings against the day mean and rank flags per point."""
    d = point_days(points, catalog)
    wd = Window.partitionBy("run_id", "day")
    hi, lo, mean = F.max("p50").over(wd), F.min("p50").over(wd), F.avg("p50").over(wd)
    cheap = F.row_number().over(wd.orderBy("p50", "ts"))
    dear = F.row_number().over(wd.orderBy(F.col("p50").desc(), "ts"))
    return d.select(
        "point_id", "run_id", "series_id", "ts",
        (100.0 * (hi - F.col("p50")) / (hi - lo + 1e-6)).alias("cheapness_score"),
        (mean - F.col("p50")).alias("savings_vs_daily_mean"),
        (cheap <= 2).alias("is_cheapest_2h"), (cheap <= 4).alias("is_cheapest_4h"),
        (dear <= 2).alias("is_peak_risk"))


def daily_bands(points: DataFrame, events: DataFrame, catalog: DataFrame,
                from_day: str | None = None) -> DataFrame:
    """Per run and local day: mean bands, p50 range, modal risk, cheapness, savings."""
    util = forecast_utility(points, catalog)
    risk = risk_levels(points, events).select("point_id", "risk_level")
    d = point_days(points, catalog).select("point_id", "day", "p10", "p50", "p90")
    rows = d.join(util.drop("ts"), "point_id").join(risk, "point_id")
    if from_day is not None:
        rows = rows.where(F.col("day") >= F.lit(from_day).cast("date"))
    return rows.groupBy("run_id", "series_id", "day").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg("p10").alias("p10_mean"), F.avg("p50").alias("p50_mean"), F.avg("p90").alias("p90_mean"),
        F.min("p50").alias("p50_min"), F.max("p50").alias("p50_max"),
        F.mode("risk_level", deterministic=True).alias("risk_mode"),
        F.avg("cheapness_score").alias("cheapness_mean"),
        F.sum("savings_vs_daily_mean").alias("savings_sum"))


def day_kpis(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean, min and max price, best and worst local hour and possible saving."""
    d = point_days(points, catalog)
    g = d.groupBy("run_id", "series_id", "day").agg(
        F.avg("p50").alias("mean_p50"), F.min("p50").alias("min_p50"), F.max("p50").alias("max_p50"),
        F.min_by("hour", F.struct("p50", "ts")).alias("best_hour"),
        F.min_by("hour", F.struct((-F.col("p50")).alias("n"), "ts")).alias("worst_hour"))
    saving = F.when(F.col("max_p50") > 0,
                    round_half_up(100.0 * (F.col("max_p50") - F.col("min_p50")) / F.col("max_p50"), 0))
    return g.select("run_id", "series_id", "day", "mean_p50", "min_p50", "max_p50",
                    F.col("best_hour").cast("int"), F.col("worst_hour").cast("int"),
                    saving.cast("int").alias("saving_pct"))


def best_worst_hours(points: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """The n cheapest and n dearest instants of each run's local days, in price order."""
    d = point_days(points, catalog)
    wd = Window.partitionBy("run_id", "day")
    ranked = d.select("run_id", "series_id", "day", "ts", "p50",
                      F.row_number().over(wd.orderBy("p50", "ts")).alias("_rb"),
                      F.row_number().over(wd.orderBy(F.col("p50").desc(), "ts")).alias("_rw"))
    g = ranked.where((F.col("_rb") <= n) | (F.col("_rw") <= n)).groupBy("run_id", "series_id", "day").agg(
        F.sort_array(F.collect_list(F.when(F.col("_rb") <= n, F.struct("_rb", "ts")))).alias("_b"),
        F.sort_array(F.collect_list(F.when(F.col("_rw") <= n, F.struct("_rw", "ts")))).alias("_w"))
    return g.select("run_id", "series_id", "day",
                    F.transform("_b", lambda s: s["ts"]).alias("best"),
                    F.transform("_w", lambda s: s["ts"]).alias("worst"))


def cheap_hour_ranges(points: DataFrame, catalog: DataFrame, n: int = 4) -> DataFrame:
    """The day's n cheapest local hours rendered as merged clock ranges."""
    d = point_days(points, catalog)
    wd = Window.partitionBy("run_id", "day")
    ranked = d.withColumn("_r", F.row_number().over(wd.orderBy("p50", "ts")))
    g = ranked.groupBy("run_id", "series_id", "day").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("_r") <= n, F.col("hour")))))
        .alias("hours"))
    return g.select("run_id", "series_id", "day", hour_ranges(F.col("hours")).alias("ranges"))


# Reference SQL (DuckDB) of the per-day views of stored forecast points.
POINTS_CTE = """
pub AS (
    SELECT run_id, arg_max_null(serving_mode, ROW("at", event_id)) AS serving_mode FROM run_events
    WHERE run_kind = 'forecast' AND event = 'published' GROUP BY run_id),
pd AS (
    SELECT p.*, timezone(coalesce(c.tz, 'Europe/Madrid'), p.ts)::DATE AS day,
           hour(timezone(coalesce(c.tz, 'Europe/Madrid'), p.ts)) AS hour
    FROM forecast_points p LEFT JOIN series_catalog c USING (series_id)),
risk AS (
    SELECT pd.*, pub.serving_mode,
           CASE WHEN pub.serving_mode = 'heuristic-fallback' THEN
                    CASE WHEN (p90 - p10) / 2.05 < 18 THEN 'low' WHEN (p90 - p10) / 2.05 < 30 THEN 'medium'
                         ELSE 'high' END
                ELSE CASE WHEN p90 - p10 < 18 THEN 'low' WHEN p90 - p10 < 34 THEN 'medium' ELSE 'high' END
           END AS risk_level
    FROM pd LEFT JOIN pub USING (run_id)),
util AS (
    SELECT risk.*,
           100 * (max(p50) OVER d - p50) / (max(p50) OVER d - min(p50) OVER d + 0.000001) AS cheapness_score,
           avg(p50) OVER d - p50 AS savings_vs_daily_mean,
           row_number() OVER (PARTITION BY run_id, day ORDER BY p50, ts) AS rc,
           row_number() OVER (PARTITION BY run_id, day ORDER BY p50 DESC, ts) AS rd
    FROM risk WINDOW d AS (PARTITION BY run_id, day))
"""

RISK_LEVELS_SQL = f"WITH {POINTS_CTE} SELECT point_id, run_id, series_id, ts, serving_mode, risk_level FROM risk"

FORECAST_UTILITY_SQL = f"""
WITH {POINTS_CTE}
SELECT point_id, run_id, series_id, ts, cheapness_score, savings_vs_daily_mean,
       rc <= 2 AS is_cheapest_2h, rc <= 4 AS is_cheapest_4h, rd <= 2 AS is_peak_risk
FROM util
"""

DAILY_BANDS_SQL = f"""
WITH {POINTS_CTE},
counts AS (SELECT run_id, day, risk_level, count(*) AS n FROM util GROUP BY ALL),
modes AS (
    SELECT run_id, day, risk_level AS risk_mode FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, day ORDER BY n DESC, risk_level) AS rn
        FROM counts) WHERE rn = 1)
SELECT u.run_id, any_value(series_id) AS series_id, u.day, count(*) AS n_hours, avg(p10) AS p10_mean,
       avg(p50) AS p50_mean, avg(p90) AS p90_mean, min(p50) AS p50_min, max(p50) AS p50_max,
       any_value(m.risk_mode) AS risk_mode, avg(cheapness_score) AS cheapness_mean,
       sum(savings_vs_daily_mean) AS savings_sum
FROM util u JOIN modes m USING (run_id, day) GROUP BY u.run_id, u.day
"""

DAY_KPIS_SQL = f"""
WITH {POINTS_CTE}
SELECT run_id, any_value(series_id) AS series_id, day, avg(p50) AS mean_p50, min(p50) AS min_p50,
       max(p50) AS max_p50, CAST(arg_min(hour, ROW(p50, ts)) AS INT) AS best_hour,
       CAST(arg_min(hour, ROW(-p50, ts)) AS INT) AS worst_hour,
       CASE WHEN max(p50) > 0 THEN CAST(floor(100 * (max(p50) - min(p50)) / max(p50) + 0.5 + 1e-6) AS INT)
       END AS saving_pct
FROM pd GROUP BY run_id, day
"""

BEST_WORST_HOURS_SQL = f"""
WITH {POINTS_CTE}
SELECT run_id, any_value(series_id) AS series_id, day,
       list(ts ORDER BY rc) FILTER (WHERE rc <= 3) AS best,
       list(ts ORDER BY rd) FILTER (WHERE rd <= 3) AS worst
FROM util GROUP BY run_id, day
"""

CHEAP_HOUR_RANGES_SQL = f"""
WITH {POINTS_CTE},
h AS (SELECT run_id, any_value(series_id) AS series_id, day,
             list_sort(list_distinct(list(hour) FILTER (WHERE rc <= 4))) AS hours
      FROM util GROUP BY run_id, day),
runs AS (
    SELECT run_id, series_id, day, hours,
           [i FOR i IN range(1, len(hours) + 1) IF i = 1 OR hours[i] <> hours[i - 1] + 1] AS starts
    FROM h)
SELECT run_id, series_id, day,
       CASE WHEN len(hours) = 0 THEN '—' ELSE array_to_string(
           [CASE WHEN hours[st] = hours[coalesce(starts[k + 1] - 1, len(hours))]
                 THEN lpad(CAST(hours[st] AS VARCHAR), 2, '0') || ':00'
                 ELSE lpad(CAST(hours[st] AS VARCHAR), 2, '0') || ':00–'
                      || lpad(CAST(hours[coalesce(starts[k + 1] - 1, len(hours))] + 1 AS VARCHAR), 2, '0') || ':00'
            END FOR st, k IN starts], ', ') END AS ranges
FROM runs
"""
