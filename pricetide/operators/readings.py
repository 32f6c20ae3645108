"""Grid readings: current-row selection, hourly values and revision statistics.

A landed reading is identified by ``(series_id, metric, ts)``.  The current
reading is the one from the newest landing batch (ties to the highest
``reading_id``) and is taken whole, so a later null revision replaces an
earlier number.  For current readings and hourly values, rows are dealt once by
series and hour: selecting the newest and averaging the hour need no further
shuffle, no task sorts the rows that it scans, and the hours of a series that is
landed many times are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import timeops as tt

READING_KEY = ("series_id", "metric", "ts")
GRID_METRICS = {
    "pvpc": "pvpc_eur_mwh",
    "spot": "spot_eur_mwh",
    "demand_actual_mw": "demand_actual_mw",
    "demand_forecast_mw": "demand_forecast_mw",
}


def newest(*cols: str) -> Column:
    """Ordering key of landings: newest batch first, then highest id."""
    return F.struct(*[F.col(c) for c in cols])


def dealt_by_hour(rows: DataFrame) -> DataFrame:
    """Add the ``hour`` of ``ts`` and bring the rows of a series and hour together."""
    return rows.withColumn("hour", F.date_trunc("hour", "ts")).repartition("series_id", "hour")


def current_readings(grid: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per reading key: the newest landing, taken whole.

    ``extra_keys`` are columns functionally dependent on the key that callers
    want carried through the grouping; ``hour``, the hour of ``ts``, is always
    there to ask for.
    """
    winner = F.max_by(F.struct("value", "batch_seq", "reading_id"),
                      newest("batch_seq", "reading_id"))
    # Grouping sorts by its keys in turn, which is cheapest when the first tells most rows apart.
    keys = dict.fromkeys(["ts", "hour", *READING_KEY, *extra_keys])
    return (dealt_by_hour(grid).groupBy(*keys).agg(winner.alias("w"))
            .select(*READING_KEY, *extra_keys, "w.value", "w.batch_seq", "w.reading_id"))


def keyed_upsert(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a landed batch into the current table; the newest whole row wins.

    Associative, commutative and idempotent: merging in any order or grouping,
    or merging a table with itself, gives the same result.
    """
    cols = ["series_id", "metric", "ts", "value", "batch_seq", "reading_id"]
    return current_readings(current.select(*cols).unionByName(batch.select(*cols)))


def hourly_resample(grid: DataFrame) -> DataFrame:
    """Mean of non-null current values per series, metric and hour.

    Hours without a current reading get no row; ``n_values`` counts the
    non-null values averaged.
    """
    cur = current_readings(grid, ("hour",))
    return (cur.groupBy("series_id", "metric", F.col("hour").alias("ts"))
            .agg(F.avg("value").alias("value"), F.count("value").alias("n_values")))


def grid_hourly_wide(grid: DataFrame) -> DataFrame:
    """Hourly means of the four model metrics as columns, one row per hour.

    Conditional averages replace a pivot, so no pass over the data is needed
    to discover metric values and other metrics are dropped at the scan.
    """
    cur = current_readings(grid.where(F.col("metric").isin(list(GRID_METRICS))), ("hour",))
    aggs = [F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(c)
            for m, c in GRID_METRICS.items()]
    return cur.groupBy("series_id", F.col("hour").alias("ts")).agg(*aggs)


def revision_audit(grid: DataFrame) -> DataFrame:
    """Per series and metric: how many keys were revised and by how much.

    The first landing is the oldest batch (lowest id on ties) and the current
    one the newest; a key is revised when their values differ, null against a
    number included.
    """
    per_key = (grid.groupBy(*READING_KEY).agg(
        F.min_by("value", newest("batch_seq", "reading_id")).alias("first_value"),
        F.max_by("value", newest("batch_seq", "reading_id")).alias("current_value")))
    first, cur = F.col("first_value"), F.col("current_value")
    revised = ~first.eqNullSafe(cur)
    return (per_key.groupBy("series_id", "metric").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(revised, 1)).alias("n_revised"),
        F.count(F.when(cur.isNull() & first.isNotNull(), 1)).alias("n_to_null"),
        F.max(F.when(revised, F.abs(cur - first))).alias("max_abs_change")))


# Reference SQL (DuckDB, session zone UTC) stating the same results over the
# landed tables registered as views; used by the tests as an oracle.
CURRENT_READINGS_CTE = """
current_readings AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, metric, ts
                                     ORDER BY batch_seq DESC, reading_id DESC) AS rn
        FROM grid_readings) WHERE rn = 1)
"""

HOURLY_RESAMPLE_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT series_id, metric, date_trunc('hour', ts) AS ts, avg(value) AS value, count(value) AS n_values
FROM current_readings GROUP BY ALL
"""

KEYED_UPSERT_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT series_id, metric, ts, value, batch_seq, reading_id FROM current_readings
"""

REVISION_AUDIT_SQL = """
WITH k AS (
    SELECT series_id, metric, ts,
           first(value ORDER BY batch_seq ASC, reading_id ASC) AS first_value,
           first(value ORDER BY batch_seq DESC, reading_id DESC) AS current_value
    FROM grid_readings GROUP BY ALL)
SELECT series_id, metric, count(*) AS n_keys,
       count(*) FILTER (WHERE first_value IS DISTINCT FROM current_value) AS n_revised,
       count(*) FILTER (WHERE current_value IS NULL AND first_value IS NOT NULL) AS n_to_null,
       max(abs(current_value - first_value)) FILTER (WHERE first_value IS DISTINCT FROM current_value)
           AS max_abs_change
FROM k GROUP BY ALL
"""


def refetch_gaps(grid: DataFrame) -> DataFrame:
    """Runs of hours without a value, per series and metric, between the first and last reading.

    Each hour with a value is followed by the next one; the hours before the
    first and after the last reading close the range, so that values revised to
    null at its ends are found too.
    """
    hours = hourly_resample(grid).select("series_id", "metric", "ts", "value")
    ends = (hours.groupBy("series_id", "metric").agg(F.min("ts").alias("_a"), F.max("ts").alias("_b"))
            .select("series_id", "metric", F.explode(F.array(tt.add_hours("_a", -1), tt.add_hours("_b", 1))).alias("ts")))
    filled = hours.where(F.col("value").isNotNull()).select("series_id", "metric", "ts").unionByName(ends)
    following = F.lead("ts").over(Window.partitionBy("series_id", "metric").orderBy("ts"))
    return (filled.withColumn("_next", following)
            .withColumn("n_hours", F.round(tt.hours_between(F.col("_next"), F.col("ts"))).cast("long") - 1)
            .where(F.col("n_hours") > 0)
            .select("series_id", "metric", tt.add_hours("ts", 1).alias("gap_start"),
                    tt.add_hours("_next", -1).alias("gap_end"), "n_hours"))


REFETCH_GAPS_SQL = f"""
WITH {CURRENT_READINGS_CTE},
hours AS (SELECT series_id, metric, date_trunc('hour', ts) AS ts, avg(value) AS value FROM current_readings GROUP BY ALL),
every AS (SELECT series_id, metric, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts
          FROM (SELECT series_id, metric, min(ts) AS a, max(ts) AS b FROM hours GROUP BY ALL)),
missing AS (
    SELECT e.*, row_number() OVER (PARTITION BY series_id, metric ORDER BY ts) AS rn
    FROM every e LEFT JOIN hours h USING (series_id, metric, ts) WHERE h.value IS NULL)
SELECT series_id, metric, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS n_hours
FROM missing GROUP BY series_id, metric, ts - to_hours(rn)
"""
