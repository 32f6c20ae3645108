"""Read-side reports over stored tables; nothing here recomputes a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import timeops as tt
from pricetide.functions.labels import RISK_HIGH_MODEL, risk_level
from pricetide.functions.numeric import round_half_up
from pricetide.operators.calendar import with_series_zone
from pricetide.operators.evaluation import leaderboard
from pricetide.operators.generation import generation_mix_pivot
from pricetide.operators.ledger import covering_runs
from pricetide.operators.readings import current_readings
from pricetide.operators.utility import FALLBACK_MODE, point_days, published_runs


def _covering_points(points: DataFrame, events: DataFrame, catalog: DataFrame, day: str) -> DataFrame:
    run = covering_runs(events, catalog, day, day).select("series_id", "run_id")
    return point_days(points.join(run, ["series_id", "run_id"]), catalog)


def day_ahead_report(points: DataFrame, events: DataFrame, grid: DataFrame, catalog: DataFrame,
                     day: str) -> DataFrame:
    """The covering run's points of one local day with risk, ranks, prior prices, lineage."""
    d = _covering_points(points, events, catalog, day).where(F.col("day") == F.lit(day).cast("date"))
    wd = Window.partitionBy("series_id", "run_id")
    ranked = d.select("*", F.row_number().over(wd.orderBy("p50", "ts")).alias("_rb"),
                      F.row_number().over(wd.orderBy(F.col("p50").desc(), "ts")).alias("_rw"),
                      tt.add_hours(F.col("ts"), -24).alias("_prior"))
    near = F.col("ts").between(F.lit(day).cast("timestamp") - F.expr("INTERVAL 2 DAYS"),
                               F.lit(day).cast("timestamp") + F.expr("INTERVAL 2 DAYS"))
    prior = (current_readings(grid.where(F.col("metric").isin("pvpc", "spot") & near))
             .groupBy("series_id", F.col("ts").alias("_prior"))
             .agg(F.max(F.when(F.col("metric") == "pvpc", F.col("value"))).alias("prior_pvpc"),
                  F.max(F.when(F.col("metric") == "spot", F.col("value"))).alias("prior_spot")))
    lineage = published_runs(events).select("run_id", "model_version_id")
    out = ranked.join(prior, ["series_id", "_prior"], "left").join(lineage, "run_id", "left")
    return out.select(
        "series_id", "run_id", "ts", "p10", "p50", "p90",
        risk_level(F.col("p90") - F.col("p10"), RISK_HIGH_MODEL).alias("risk_level"),
        (F.col("_rb") <= 3).alias("is_best"), (F.col("_rw") <= 3).alias("is_worst"),
        "prior_pvpc", "prior_spot", "model_version_id",
        F.when(F.col("model_version_id").isNull(), F.lit(FALLBACK_MODE))
        .otherwise(F.lit("champion")).alias("lineage"))


def week_ahead_report(points: DataFrame, events: DataFrame, catalog: DataFrame, from_day: str) -> DataFrame:
    """Per local day from ``from_day``: bands, modal risk, cheapest and dearest hours."""
    d = _covering_points(points, events, catalog, from_day).where(
        F.col("day") >= F.lit(from_day).cast("date"))
    wd = Window.partitionBy("series_id", "day")
    ranked = d.select("*", risk_level(F.col("p90") - F.col("p10"), RISK_HIGH_MODEL).alias("risk"),
                      F.row_number().over(wd.orderBy("p50", "ts")).alias("_rb"),
                      F.row_number().over(wd.orderBy(F.col("p50").desc(), "ts")).alias("_rw"))

    def hours(rank: str, n: int):
        return F.array_sort(F.collect_list(F.when(F.col(rank) <= n, F.col("hour").cast("int"))))

    def mean_of(rank: str, n: int):
        return round_half_up(F.avg(F.when(F.col(rank) <= n, F.col("p50"))))

    return ranked.groupBy("series_id", "day", "run_id").agg(
        F.avg("p10").alias("p10_mean"), F.avg("p50").alias("p50_mean"), F.avg("p90").alias("p90_mean"),
        F.min("p50").alias("p50_min"), F.max("p50").alias("p50_max"),
        F.mode("risk", deterministic=True).alias("risk_mode"),
        hours("_rb", 2).alias("cheapest_2h"), mean_of("_rb", 2).alias("cheapest_2h_mean"),
        hours("_rb", 4).alias("cheapest_4h"), mean_of("_rb", 4).alias("cheapest_4h_mean"),
        hours("_rw", 2).alias("dearest_2h"))


def latest_training_runs(events: DataFrame) -> DataFrame:
    """Per series, the succeeded training run whose start is newest."""
    tr = events.where(F.col("run_kind") == "training")
    g = tr.groupBy("series_id", "run_id").agg(
        F.max((F.col("event") == "succeeded").cast("int")).alias("_ok"),
        F.max(F.when(F.col("event") == "started", F.col("at"))).alias("_start"))
    return (g.where((F.col("_ok") == 1) & F.col("_start").isNotNull()).groupBy("series_id")
            .agg(F.max_by("run_id", F.struct("_start", "run_id")).alias("training_run_id")))


def performance_report(events: DataFrame, preds: DataFrame, versions: DataFrame,
                       catalog: DataFrame) -> DataFrame:
    """Leaderboard of each series' latest succeeded training run, with its decision."""
    latest = latest_training_runs(events)
    rows = with_series_zone(preds.join(latest, ["series_id", "training_run_id"]), catalog)
    board = leaderboard(rows)
    decision = versions.groupBy("training_run_id").agg(
        F.max_by("decision", "version_id").alias("decision"))
    promoted = F.col("decision") == "promoted"
    champ = versions.groupBy("series_id").agg(
        F.max_by(F.when(promoted, F.col("version_id")),
                 F.when(promoted, F.struct("created_at", "version_id"))).alias("_p"),
        F.max_by("version_id", F.struct("created_at", "version_id")).alias("_n"))
    champ = champ.select("series_id", F.coalesce("_p", "_n").alias("champion_version_id"))
    return (board.join(decision, "training_run_id", "left").join(champ, "series_id", "left")
            .select("series_id", "training_run_id", "model_name", "mae", "rmse", "smape",
                    "coverage_p10_p90", "n_pairs", "decision", "champion_version_id"))


def status_report(catalog: DataFrame, events: DataFrame, versions: DataFrame) -> DataFrame:
    """Latest run of each kind with status, current model and serving mode per series."""
    ev = events.distinct()
    terminal = F.col("event").isin("succeeded", "failed", "published")
    runs = ev.groupBy("series_id", "run_kind", "run_id").agg(
        F.min("at").alias("_first"),
        F.max_by(F.when(terminal, F.col("event")), F.when(terminal, F.struct("at", "event_id"))).alias("_final"),
        F.coalesce(
            F.max_by(F.when(F.col("event") == "published", F.col("serving_mode")),
                     F.when((F.col("event") == "published") & F.col("serving_mode").isNotNull(),
                            F.struct("at", "event_id"))),
            F.max_by("serving_mode", F.when(F.col("serving_mode").isNotNull(), F.struct("at", "event_id")))
        ).alias("_mode"),
        F.max((F.col("event") == "published").cast("int")).alias("_pub"))
    latest = runs.groupBy("series_id", "run_kind").agg(
        F.max_by(F.struct("run_id", F.coalesce("_final", F.lit("running")).alias("status"),
                          "_mode", "_pub"), F.struct("_first", "run_id")).alias("w"))

    def kind(k: str) -> DataFrame:
        return latest.where(F.col("run_kind") == k).select(
            "series_id", F.col("w.run_id").alias(f"{k}_run_id"), F.col("w.status").alias(f"{k}_status"),
            *([F.when(F.col("w._pub") == 1, F.col("w._mode")).alias("_serving")] if k == "forecast" else []))

    promoted = F.col("decision") == "promoted"
    model = versions.groupBy("series_id").agg(
        F.max_by(F.when(promoted, F.struct("version_id", "model_type")),
                 F.when(promoted, F.struct("created_at", "version_id"))).alias("_p"),
        F.max_by(F.struct("version_id", "model_type"), F.struct("created_at", "version_id")).alias("_n"))
    model = model.select("series_id", F.coalesce("_p", "_n").alias("m"))
    base = catalog.select("series_id").distinct()
    out = (base.join(kind("ingestion"), "series_id", "left").join(kind("training"), "series_id", "left")
           .join(kind("forecast"), "series_id", "left").join(model, "series_id", "left"))
    return out.select(
        "series_id", "ingestion_run_id", "ingestion_status", "training_run_id", "training_status",
        "forecast_run_id", "forecast_status", F.col("m.version_id").alias("latest_model_version_id"),
        F.coalesce(F.col("m.model_type"), F.lit(FALLBACK_MODE)).alias("latest_model_type"),
        F.coalesce(F.col("_serving"), F.lit("unavailable")).alias("serving_mode"))


def market_context(silver: DataFrame, generation: DataFrame, catalog: DataFrame,
                   start: str, end: str) -> DataFrame:
    """Hourly prices, demand and weather in [start, end] with the day's generation mix."""
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    hours = with_series_zone(silver.where((F.col("ts") >= s) & (F.col("ts") <= e)), catalog)
    hours = hours.withColumn("day", tt.local_day("ts", "tz"))
    mix = generation_mix_pivot(generation)
    # Days between the local dates of start and end, in each series' zone.
    bounds = with_series_zone(catalog.select("series_id").distinct(), catalog).select(
        "series_id", tt.local_day(s, F.col("tz")).alias("_d0"), tt.local_day(e, F.col("tz")).alias("_d1"))
    mix = (mix.join(bounds, "series_id")
           .where((F.col("day") >= F.col("_d0")) & (F.col("day") <= F.col("_d1"))).drop("_d0", "_d1"))
    return hours.join(mix, ["series_id", "day"], "left").select(
        "series_id", "ts", "pvpc_eur_mwh", "spot_eur_mwh", "demand_actual_mw", "demand_forecast_mw",
        "temperature_c", "wind_speed_kmh", "shortwave_radiation_wm2", "wind_generation_mwh",
        "solar_generation_mwh", "total_generation_mwh")


# Reference SQL (DuckDB) of the reports.
def _covering_cte(day: str) -> str:
    from pricetide.operators.ledger import PUBLISHED_CTE
    return f"""
{PUBLISHED_CTE},
cov AS (
    SELECT p.series_id, arg_max(p.run_id, ROW(p.published_at, p.run_id)) AS run_id
    FROM pubruns p LEFT JOIN series_catalog c USING (series_id)
    WHERE p.target_start <= timezone(coalesce(c.tz, 'Europe/Madrid'), DATE '{day}'::TIMESTAMP)
      AND timezone(coalesce(c.tz, 'Europe/Madrid'), DATE '{day}'::TIMESTAMP) <= p.target_end
    GROUP BY p.series_id),
pts AS (
    SELECT f.*, timezone(coalesce(c.tz, 'Europe/Madrid'), f.ts)::DATE AS day,
           hour(timezone(coalesce(c.tz, 'Europe/Madrid'), f.ts)) AS hour,
           CASE WHEN p90 - p10 < 18 THEN 'low' WHEN p90 - p10 < 34 THEN 'medium' ELSE 'high' END AS risk
    FROM forecast_points f JOIN cov USING (series_id, run_id) LEFT JOIN series_catalog c USING (series_id))
"""


def day_ahead_report_sql(day: str) -> str:
    from pricetide.operators.readings import CURRENT_READINGS_CTE
    return f"""
WITH {_covering_cte(day)},
{CURRENT_READINGS_CTE},
d AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY p50, ts) AS rb,
              row_number() OVER (PARTITION BY series_id ORDER BY p50 DESC, ts) AS rw
    FROM pts WHERE day = DATE '{day}')
SELECT d.series_id, d.run_id, d.ts, p10, p50, p90, risk AS risk_level, rb <= 3 AS is_best, rw <= 3 AS is_worst,
       (SELECT value FROM current_readings r WHERE r.series_id = d.series_id AND r.metric = 'pvpc'
          AND r.ts = d.ts - INTERVAL 24 HOUR) AS prior_pvpc,
       (SELECT value FROM current_readings r WHERE r.series_id = d.series_id AND r.metric = 'spot'
          AND r.ts = d.ts - INTERVAL 24 HOUR) AS prior_spot,
       p.model_version_id,
       CASE WHEN p.model_version_id IS NULL THEN 'heuristic-fallback' ELSE 'champion' END AS lineage
FROM d JOIN pubruns p USING (run_id)
"""


def week_ahead_report_sql(from_day: str) -> str:
    return f"""
WITH {_covering_cte(from_day)},
d AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY p50, ts) AS rb,
              row_number() OVER (PARTITION BY series_id, day ORDER BY p50 DESC, ts) AS rw
    FROM pts WHERE day >= DATE '{from_day}'),
counts AS (SELECT series_id, day, risk, count(*) AS n FROM d GROUP BY ALL),
modes AS (
    SELECT series_id, day, risk AS risk_mode FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, day ORDER BY n DESC, risk) AS rn FROM counts)
    WHERE rn = 1)
SELECT d.series_id, d.day, any_value(run_id) AS run_id, avg(p10) AS p10_mean, avg(p50) AS p50_mean,
       avg(p90) AS p90_mean, min(p50) AS p50_min, max(p50) AS p50_max, any_value(risk_mode) AS risk_mode,
       list_sort(list(CAST(hour AS INT)) FILTER (WHERE rb <= 2)) AS cheapest_2h,
       floor(avg(p50) FILTER (WHERE rb <= 2) * 100 + 0.5 + 1e-6) / 100 AS cheapest_2h_mean,
       list_sort(list(CAST(hour AS INT)) FILTER (WHERE rb <= 4)) AS cheapest_4h,
       floor(avg(p50) FILTER (WHERE rb <= 4) * 100 + 0.5 + 1e-6) / 100 AS cheapest_4h_mean,
       list_sort(list(CAST(hour AS INT)) FILTER (WHERE rw <= 2)) AS dearest_2h
FROM d JOIN modes m USING (series_id, day) GROUP BY d.series_id, d.day
"""


def _performance_sql() -> str:
    from pricetide.operators.evaluation import LEADERBOARD_CTE
    latest = """
tr AS (
    SELECT series_id, run_id, bool_or(event = 'succeeded') AS ok, max("at") FILTER (WHERE event = 'started') AS st
    FROM run_events WHERE run_kind = 'training' GROUP BY ALL),
latest AS (SELECT series_id, arg_max(run_id, ROW(st, run_id)) AS training_run_id FROM tr
           WHERE ok AND st IS NOT NULL GROUP BY series_id)"""
    board = LEADERBOARD_CTE.replace(
        "FROM backtest_preds p LEFT JOIN series_catalog c USING (series_id))",
        "FROM backtest_preds p JOIN latest USING (series_id, training_run_id)"
        " LEFT JOIN series_catalog c USING (series_id))")
    return f"""
WITH {latest},
{board},
dec AS (SELECT training_run_id, arg_max(decision, version_id) AS decision FROM model_versions GROUP BY ALL),
champ AS (
    SELECT series_id, coalesce(arg_max(version_id, ROW(created_at, version_id)) FILTER (WHERE decision = 'promoted'),
                               arg_max(version_id, ROW(created_at, version_id))) AS champion_version_id
    FROM model_versions GROUP BY series_id)
SELECT b.series_id, b.training_run_id, b.model_name, mae, rmse, smape, coverage_p10_p90, n_pairs, dec.decision,
       champ.champion_version_id
FROM board b LEFT JOIN dec USING (training_run_id) LEFT JOIN champ USING (series_id)
"""


PERFORMANCE_REPORT_SQL = _performance_sql()

STATUS_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT * FROM run_events),
runs AS (
    SELECT series_id, run_kind, run_id, min("at") AS first_at,
           coalesce(arg_max(event, ROW("at", event_id)) FILTER (WHERE event IN ('succeeded', 'failed', 'published')),
                    'running') AS status,
           CASE WHEN bool_or(event = 'published') THEN coalesce(
               arg_max(serving_mode, ROW("at", event_id)) FILTER (WHERE event = 'published'
                                                                AND serving_mode IS NOT NULL),
               arg_max(serving_mode, ROW("at", event_id))) END AS mode
    FROM ev GROUP BY ALL),
latest AS (
    SELECT series_id, run_kind, arg_max(run_id, ROW(first_at, run_id)) AS run_id,
           arg_max(status, ROW(first_at, run_id)) AS status, arg_max_null(mode, ROW(first_at, run_id)) AS mode
    FROM runs GROUP BY ALL),
model AS (
    SELECT series_id,
           coalesce(arg_max(version_id, ROW(created_at, version_id)) FILTER (WHERE decision = 'promoted'),
                    arg_max(version_id, ROW(created_at, version_id))) AS vid
    FROM model_versions GROUP BY series_id)
SELECT c.series_id, i.run_id AS ingestion_run_id, i.status AS ingestion_status, t.run_id AS training_run_id,
       t.status AS training_status, f.run_id AS forecast_run_id, f.status AS forecast_status,
       m.vid AS latest_model_version_id, coalesce(v.model_type, 'heuristic-fallback') AS latest_model_type,
       coalesce(f.mode, 'unavailable') AS serving_mode
FROM (SELECT DISTINCT series_id FROM series_catalog) c
LEFT JOIN latest i ON i.series_id = c.series_id AND i.run_kind = 'ingestion'
LEFT JOIN latest t ON t.series_id = c.series_id AND t.run_kind = 'training'
LEFT JOIN latest f ON f.series_id = c.series_id AND f.run_kind = 'forecast'
LEFT JOIN model m ON m.series_id = c.series_id
LEFT JOIN model_versions v ON v.version_id = m.vid
"""


def market_context_sql(start: str, end: str) -> str:
    from pricetide.operators.generation import GENERATION_MIX_PIVOT_SQL
    from pricetide.operators.silver import SILVER_SQL_CTE
    return f"""
WITH {SILVER_SQL_CTE},
gen AS ({GENERATION_MIX_PIVOT_SQL}),
h AS (
    SELECT s.*, coalesce(c.tz, 'Europe/Madrid') AS tz, timezone(coalesce(c.tz, 'Europe/Madrid'), s.ts)::DATE AS day
    FROM silver s LEFT JOIN series_catalog c USING (series_id)
    WHERE s.ts BETWEEN TIMESTAMPTZ '{start}+00' AND TIMESTAMPTZ '{end}+00')
SELECT h.series_id, h.ts, pvpc_eur_mwh, spot_eur_mwh, demand_actual_mw, demand_forecast_mw, temperature_c,
       wind_speed_kmh, shortwave_radiation_wm2, g.wind_generation_mwh, g.solar_generation_mwh,
       g.total_generation_mwh
FROM h LEFT JOIN gen g ON g.series_id = h.series_id AND g.day = h.day
     AND g.day BETWEEN timezone(h.tz, TIMESTAMPTZ '{start}+00')::DATE AND timezone(h.tz, TIMESTAMPTZ '{end}+00')::DATE
"""
