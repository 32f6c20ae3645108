"""Silver hourly table: both prices, both demands and hub-averaged weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.readings import grid_hourly_wide
from pricetide.operators.weather import MEASURES, weather_hourly

SILVER_COLUMNS = (
    "series_id", "ts", "pvpc_eur_mwh", "spot_eur_mwh", "demand_actual_mw", "demand_forecast_mw",
    *MEASURES,
)


def build_silver(grid: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per series and hour with any current grid reading or archive weather.

    Both sides are aggregated on exactly ``(series_id, ts)``, so the full outer
    join reuses their hash partitioning instead of shuffling again.
    """
    grid_h = grid_hourly_wide(grid)
    wx = weather_hourly(weather, "archive").drop("n_hubs")
    joined = grid_h.join(wx, ["series_id", "ts"], "full_outer")
    return joined.select(*SILVER_COLUMNS)


# Reference SQL (DuckDB) of the silver hourly table.
SILVER_SQL_CTE = """
cur_grid AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, metric, ts
                                     ORDER BY batch_seq DESC, reading_id DESC) AS rn
        FROM grid_readings WHERE metric IN ('pvpc', 'spot', 'demand_actual_mw', 'demand_forecast_mw'))
    WHERE rn = 1),
grid_h AS (
    SELECT series_id, date_trunc('hour', ts) AS ts,
           avg(value) FILTER (WHERE metric = 'pvpc') AS pvpc_eur_mwh,
           avg(value) FILTER (WHERE metric = 'spot') AS spot_eur_mwh,
           avg(value) FILTER (WHERE metric = 'demand_actual_mw') AS demand_actual_mw,
           avg(value) FILTER (WHERE metric = 'demand_forecast_mw') AS demand_forecast_mw
    FROM cur_grid GROUP BY ALL),
cur_wx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, hub, ts
                                     ORDER BY issued_at DESC, obs_id DESC) AS rn
        FROM weather_obs WHERE kind = 'archive') WHERE rn = 1),
wx_h AS (
    SELECT series_id, ts, avg(temperature_c) AS temperature_c,
           avg(relative_humidity_pct) AS relative_humidity_pct, avg(wind_speed_kmh) AS wind_speed_kmh,
           avg(shortwave_radiation_wm2) AS shortwave_radiation_wm2
    FROM cur_wx GROUP BY ALL),
silver AS (
    SELECT coalesce(g.series_id, w.series_id) AS series_id, coalesce(g.ts, w.ts) AS ts,
           pvpc_eur_mwh, spot_eur_mwh, demand_actual_mw, demand_forecast_mw,
           temperature_c, relative_humidity_pct, wind_speed_kmh, shortwave_radiation_wm2
    FROM grid_h g FULL OUTER JOIN wx_h w ON g.series_id = w.series_id AND g.ts = w.ts)
"""

BUILD_SILVER_SQL = f"WITH {SILVER_SQL_CTE} SELECT * FROM silver"
