"""Local calendar attributes, holidays and local day bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import timeops as tt


def with_series_zone(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach each series' time zone and region (Madrid when not catalogued).

    The catalog has one row per series, so the join never multiplies rows;
    AQE broadcasts it when its measured size allows.
    """
    zones = catalog.select("series_id", F.col("tz").alias("_tz"), F.col("region").alias("_region"))
    return (df.join(zones, "series_id", "left")
            .withColumn("tz", tt.series_tz(F.col("_tz")))
            .withColumn("region", F.col("_region"))
            .drop("_tz", "_region"))


def calendar_columns(df: DataFrame, ts: str = "ts", tz: str = "tz") -> DataFrame:
    """Add local day, hour, weekday (Sunday 0), month, ISO week and weekend."""
    wall = tt.local_wall(F.col(ts), F.col(tz))
    dow = F.dayofweek(wall) - 1
    return df.select(
        "*",
        F.to_date(wall).alias("day"),
        F.hour(wall).alias("hour_of_day"),
        dow.alias("day_of_week"),
        F.month(wall).alias("month_of_year"),
        F.weekofyear(wall).alias("week_of_year"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def flag_holidays(df: DataFrame, holidays: DataFrame, day: str = "day",
                  region: str = "region") -> DataFrame:
    """``is_holiday``: the local day is listed nationally or for the series' region.

    The holiday table is reduced to distinct days per region and joined twice
    by equality, so a day listed both nationally and regionally or listed twice
    never duplicates rows.
    """
    national = (holidays.where(F.col("region") == "national")
                .select(F.col("day").alias("_hday")).distinct()
                .withColumn("_national", F.lit(True)))
    regional = (holidays.where(F.col("region") != "national")
                .select(F.col("day").alias("_rday"), F.col("region").alias("_rregion")).distinct()
                .withColumn("_regional", F.lit(True)))
    out = (df.join(national, F.col(day) == F.col("_hday"), "left")
           .join(regional, (F.col(day) == F.col("_rday")) & (F.col(region) == F.col("_rregion")), "left"))
    flag = F.coalesce(F.col("_national"), F.lit(False)) | F.coalesce(F.col("_regional"), F.lit(False))
    return out.withColumn("is_holiday", flag).drop("_hday", "_national", "_rday", "_rregion", "_regional")


def calendar_features(grid: DataFrame, catalog: DataFrame, holidays: DataFrame) -> DataFrame:
    """Local calendar attributes of every distinct pvpc instant of every series."""
    instants = grid.where(F.col("metric") == "pvpc").select("series_id", "ts").distinct()
    cal = calendar_columns(with_series_zone(instants, catalog))
    return flag_holidays(cal, holidays).select(
        "series_id", "ts", "day", "hour_of_day", "day_of_week", "month_of_year",
        "week_of_year", "is_weekend", "is_holiday")


def local_day_bounds(grid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Local days of any reading: first and last minute as instants, and length."""
    zoned = with_series_zone(grid.select("series_id", "ts"), catalog)
    days = zoned.select("series_id", "tz", tt.local_day("ts", "tz").alias("day")).distinct()
    start = tt.local_midnight(F.col("day"), F.col("tz"))
    nxt = tt.local_midnight(F.date_add("day", 1), F.col("tz"))
    last_minute = tt.wall_to_instant(F.col("day").cast("timestamp") + F.expr("INTERVAL 23 HOURS 59 MINUTES"),
                                     F.col("tz"))
    return days.select(
        "series_id", "day",
        start.alias("day_start"),
        last_minute.alias("day_end"),
        F.round(tt.hours_between(nxt, start)).cast("int").alias("n_hours"))


def backfill_chunks(catalog: DataFrame, end_day: str, days: int = 14) -> DataFrame:
    """Consecutive fetch chunks from each series' creation day to ``end_day``."""
    z = with_series_zone(catalog.select("series_id", "created_at"), catalog)
    start = tt.local_day("created_at", "tz")
    end = F.lit(end_day).cast("date")
    spans = z.select("series_id", start.alias("_s"), end.alias("_e")).where(F.col("_s") <= F.col("_e"))
    n = F.floor(F.datediff("_e", "_s") / days).cast("int")
    k = spans.select("*", F.explode(F.sequence(F.lit(0), n)).alias("chunk_no"))
    first = F.date_add("_s", F.col("chunk_no") * days)
    return k.select("series_id", F.col("chunk_no").cast("int"), first.alias("chunk_start"),
                    F.least(F.date_add(first, days - 1), F.col("_e")).alias("chunk_end"))


# Reference SQL (DuckDB) of the calendar queries.
CALENDAR_FEATURES_SQL = """
WITH i AS (
    SELECT DISTINCT g.series_id, g.ts, coalesce(c.tz, 'Europe/Madrid') AS tz, c.region
    FROM grid_readings g LEFT JOIN series_catalog c USING (series_id) WHERE g.metric = 'pvpc'),
l AS (SELECT *, timezone(tz, ts) AS lt FROM i)
SELECT series_id, ts, lt::DATE AS day, CAST(hour(lt) AS INT) AS hour_of_day,
       CAST(dayofweek(lt) AS INT) AS day_of_week, CAST(month(lt) AS INT) AS month_of_year,
       CAST(weekofyear(lt) AS INT) AS week_of_year, dayofweek(lt) IN (0, 6) AS is_weekend,
       EXISTS (SELECT 1 FROM holiday_days h WHERE h.day = lt::DATE
               AND (h.region = 'national' OR h.region = l.region)) AS is_holiday
FROM l
"""

LOCAL_DAY_BOUNDS_SQL = """
WITH d AS (
    SELECT DISTINCT g.series_id, coalesce(c.tz, 'Europe/Madrid') AS tz,
           timezone(coalesce(c.tz, 'Europe/Madrid'), g.ts)::DATE AS day
    FROM grid_readings g LEFT JOIN series_catalog c USING (series_id))
SELECT series_id, day, timezone(tz, day::TIMESTAMP) AS day_start,
       timezone(tz, day::TIMESTAMP + INTERVAL 23 HOUR + INTERVAL 59 MINUTE) AS day_end,
       CAST(epoch(timezone(tz, (day + 1)::TIMESTAMP) - timezone(tz, day::TIMESTAMP)) / 3600 AS INT) AS n_hours
FROM d
"""


def backfill_chunks_sql(end_day: str, days: int = 14) -> str:
    return f"""
WITH s AS (
    SELECT series_id, timezone(coalesce(tz, 'Europe/Madrid'), created_at)::DATE AS s,
           DATE '{end_day}' AS e FROM series_catalog)
SELECT series_id, CAST(k AS INT) AS chunk_no, (s + CAST(k * {days} AS INT))::DATE AS chunk_start,
       least((s + CAST(k * {days} + {days - 1} AS INT))::DATE, e) AS chunk_end
FROM s, range(0, 100000) r(k) WHERE s + CAST(k * {days} AS INT) <= e
"""
