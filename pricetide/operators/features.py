"""Gold feature table: calendar, holidays, daily generation, lags and rolling stats.

All positional work uses one window per series ordered by time.  A series'
hourly rows are bounded by its time span (8,760 a year) no matter how often
its readings were landed, so a per-series window stays a small, in-memory
sort even when one series dominates the raw volume; Spark fuses every lag and
rolling column over the same window into a single Window operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.calendar import calendar_columns, flag_holidays, with_series_zone
from pricetide.operators.generation import (GENERATION_MIX_PIVOT_SQL, TECHNOLOGY_COLUMNS,
                                            generation_mix_pivot)
from pricetide.operators.silver import SILVER_SQL_CTE

# Lagged feature columns: (output, source column, rows back).
LAGS = (
    ("pvpc_lag_24h", "pvpc_eur_mwh", 24),
    ("pvpc_lag_168h", "pvpc_eur_mwh", 168),
    ("spot_lag_24h", "spot_eur_mwh", 24),
    ("demand_lag_24h", "demand_actual_mw", 24),
    ("demand_forecast_lag_24h", "demand_forecast_mw", 24),
    ("temperature_lag_24h", "temperature_c", 24),
    ("wind_speed_lag_24h", "wind_speed_kmh", 24),
    ("solar_radiation_lag_24h", "shortwave_radiation_wm2", 24),
)
# Rolling statistics: (prefix, source column).
ROLLING = (("pvpc", "pvpc_eur_mwh"), ("demand", "demand_actual_mw"))
ROLLING_ROWS = 24
ROLLING_MIN = 6
# Rows without these cannot train a model and are dropped as warm-up.
WARMUP_REQUIRED = ("pvpc_eur_mwh", "pvpc_lag_24h", "pvpc_lag_168h", "spot_lag_24h",
                   "pvpc_rolling_mean_24h", "pvpc_rolling_std_24h")

FEATURE_COLUMNS = (
    "series_id", "ts", "day", "pvpc_eur_mwh", "spot_eur_mwh", "demand_actual_mw",
    "demand_forecast_mw", "temperature_c", "relative_humidity_pct", "wind_speed_kmh",
    "shortwave_radiation_wm2", "hour_of_day", "day_of_week", "month_of_year", "week_of_year",
    "is_weekend", "is_holiday", "wind_generation_mwh", "solar_generation_mwh",
    "total_generation_mwh", "wind_share", "solar_share", "pvpc_lag_24h", "pvpc_lag_168h",
    "spot_lag_24h", "demand_lag_24h", "demand_forecast_lag_24h", "temperature_lag_24h",
    "wind_speed_lag_24h", "solar_radiation_lag_24h", "pvpc_rolling_mean_24h",
    "pvpc_rolling_std_24h", "demand_rolling_mean_24h", "demand_rolling_std_24h", "price_regime",
)


def series_window(keys: tuple[str, ...] = ("series_id",), order: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def lag_features(df: DataFrame, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Lags that count rows, as the training table defines them."""
    w = series_window(keys)
    return df.select("*", *[F.lag(src, n).over(w).alias(out) for out, src, n in LAGS])


def rolling_stats(df: DataFrame, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Mean and sample std over the row and the 23 before; null under 6 values."""
    w = series_window(keys).rowsBetween(-(ROLLING_ROWS - 1), 0)
    cols = []
    for prefix, src in ROLLING:
        enough = F.count(src).over(w) >= ROLLING_MIN
        cols.append(F.when(enough, F.avg(src).over(w)).alias(f"{prefix}_rolling_mean_24h"))
        cols.append(F.when(enough, F.stddev_samp(src).over(w)).alias(f"{prefix}_rolling_std_24h"))
    return df.select("*", *cols)


def price_regime(std: Column, mean: Column) -> Column:
    """high-volatility, elevated or normal from the rolling price statistics."""
    return (F.when(std >= 25.0, F.lit("high-volatility"))
            .when(mean >= 100.0, F.lit("elevated"))
            .otherwise(F.lit("normal")))


def generation_shares(df: DataFrame) -> DataFrame:
    """Wind and solar share of total generation; null when the total is 0."""
    total = F.when(F.col("total_generation_mwh") != 0, F.col("total_generation_mwh"))
    return (df.withColumn("wind_share", F.col("wind_generation_mwh") / total)
            .withColumn("solar_share", F.col("solar_generation_mwh") / total))


def attach_daily_generation(hourly: DataFrame, generation: DataFrame) -> DataFrame:
    """Repeat each local day's generation totals on its hours (0 when absent)."""
    daily = generation_mix_pivot(generation)
    out = hourly.join(daily, ["series_id", "day"], "left")
    for col in TECHNOLOGY_COLUMNS.values():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(0.0)))
    return out


def enrich(silver_rows: DataFrame, generation: DataFrame, holidays: DataFrame,
           catalog: DataFrame) -> DataFrame:
    """Calendar, holidays, generation, lags, rolling stats and regime; no rows dropped."""
    zoned = with_series_zone(silver_rows, catalog)
    cal = flag_holidays(calendar_columns(zoned), holidays)
    gen = generation_shares(attach_daily_generation(cal, generation))
    feats = rolling_stats(lag_features(gen))
    feats = feats.withColumn("price_regime",
                             price_regime(F.col("pvpc_rolling_std_24h"), F.col("pvpc_rolling_mean_24h")))
    return feats


def drop_warmup(df: DataFrame) -> DataFrame:
    """Drop rows lacking the target, its lags, the spot lag or price rolling stats."""
    return df.dropna(subset=list(WARMUP_REQUIRED))


def build_features(silver: DataFrame, generation: DataFrame, holidays: DataFrame,
                   catalog: DataFrame) -> DataFrame:
    """The hourly training table: silver rows with a price, enriched, warm-up dropped."""
    priced = silver.where(F.col("pvpc_eur_mwh").isNotNull())
    return drop_warmup(enrich(priced, generation, holidays, catalog)).select(*FEATURE_COLUMNS)


# Reference SQL (DuckDB) of the training table, built on the silver CTE.
FEATURES_SQL_CTE = f"""
{SILVER_SQL_CTE},
gen AS ({GENERATION_MIX_PIVOT_SQL}),
zoned AS (
    SELECT s.*, coalesce(c.tz, 'Europe/Madrid') AS tz, c.region,
           timezone(coalesce(c.tz, 'Europe/Madrid'), s.ts) AS lt
    FROM silver s LEFT JOIN series_catalog c USING (series_id)
    WHERE s.pvpc_eur_mwh IS NOT NULL),
cal AS (
    SELECT z.*, CAST(lt AS DATE) AS day, CAST(hour(lt) AS INT) AS hour_of_day,
           CAST(dayofweek(lt) AS INT) AS day_of_week, CAST(month(lt) AS INT) AS month_of_year,
           CAST(weekofyear(lt) AS INT) AS week_of_year, dayofweek(lt) IN (0, 6) AS is_weekend
    FROM zoned z),
hol AS (
    SELECT cal.*, EXISTS (SELECT 1 FROM holiday_days h WHERE h.day = cal.day
                          AND (h.region = 'national' OR h.region = cal.region)) AS is_holiday
    FROM cal),
withgen AS (
    SELECT hol.*, coalesce(g.wind_generation_mwh, 0) AS wind_generation_mwh,
           coalesce(g.solar_generation_mwh, 0) AS solar_generation_mwh,
           coalesce(g.total_generation_mwh, 0) AS total_generation_mwh
    FROM hol LEFT JOIN gen g USING (series_id, day)),
lagged AS (
    SELECT *,
        wind_generation_mwh / nullif(total_generation_mwh, 0) AS wind_share,
        solar_generation_mwh / nullif(total_generation_mwh, 0) AS solar_share,
        lag(pvpc_eur_mwh, 24) OVER w AS pvpc_lag_24h,
        lag(pvpc_eur_mwh, 168) OVER w AS pvpc_lag_168h,
        lag(spot_eur_mwh, 24) OVER w AS spot_lag_24h,
        lag(demand_actual_mw, 24) OVER w AS demand_lag_24h,
        lag(demand_forecast_mw, 24) OVER w AS demand_forecast_lag_24h,
        lag(temperature_c, 24) OVER w AS temperature_lag_24h,
        lag(wind_speed_kmh, 24) OVER w AS wind_speed_lag_24h,
        lag(shortwave_radiation_wm2, 24) OVER w AS solar_radiation_lag_24h,
        CASE WHEN count(pvpc_eur_mwh) OVER r >= 6 THEN avg(pvpc_eur_mwh) OVER r END AS pvpc_rolling_mean_24h,
        CASE WHEN count(pvpc_eur_mwh) OVER r >= 6 THEN stddev_samp(pvpc_eur_mwh) OVER r END
            AS pvpc_rolling_std_24h,
        CASE WHEN count(demand_actual_mw) OVER r >= 6 THEN avg(demand_actual_mw) OVER r END
            AS demand_rolling_mean_24h,
        CASE WHEN count(demand_actual_mw) OVER r >= 6 THEN stddev_samp(demand_actual_mw) OVER r END
            AS demand_rolling_std_24h
    FROM withgen
    WINDOW w AS (PARTITION BY series_id ORDER BY ts),
           r AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)),
features AS (
    SELECT series_id, ts, day, pvpc_eur_mwh, spot_eur_mwh, demand_actual_mw, demand_forecast_mw,
           temperature_c, relative_humidity_pct, wind_speed_kmh, shortwave_radiation_wm2, hour_of_day,
           day_of_week, month_of_year, week_of_year, is_weekend, is_holiday, wind_generation_mwh,
           solar_generation_mwh, total_generation_mwh, wind_share, solar_share, pvpc_lag_24h,
           pvpc_lag_168h, spot_lag_24h, demand_lag_24h, demand_forecast_lag_24h, temperature_lag_24h,
           wind_speed_lag_24h, solar_radiation_lag_24h, pvpc_rolling_mean_24h, pvpc_rolling_std_24h,
           demand_rolling_mean_24h, demand_rolling_std_24h,
           CASE WHEN pvpc_rolling_std_24h >= 25 THEN 'high-volatility'
                WHEN pvpc_rolling_mean_24h >= 100 THEN 'elevated' ELSE 'normal' END AS price_regime
    FROM lagged
    WHERE pvpc_lag_24h IS NOT NULL AND pvpc_lag_168h IS NOT NULL AND spot_lag_24h IS NOT NULL
      AND pvpc_rolling_mean_24h IS NOT NULL AND pvpc_rolling_std_24h IS NOT NULL)
"""
BUILD_FEATURES_SQL = f"WITH {FEATURES_SQL_CTE} SELECT * FROM features"
