"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("grid_readings", "weather_obs", "generation_daily", "auction_lines", "feed_payloads",
          "series_catalog", "holiday_days", "run_events", "model_versions", "model_coefficients", "forecast_points",
          "backtest_preds")


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.floating, float)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sort_key(row: tuple, key_idx: list[int]):
    return tuple((v is None, str(v)) for v in (row[i] for i in key_idx))


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-6) -> None:
    """Rows match one to one by key and every value matches within ``tol``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert set(cols) == set(expected.columns), (cols, list(expected.columns))
    g, e = _rows(got, cols), _rows(expected, cols)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs sql {len(e)}"
    kidx = [cols.index(k) for k in key]
    g.sort(key=lambda r: _sort_key(r, kidx))
    e.sort(key=lambda r: _sort_key(r, kidx))
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ; first: spark={bad[0][0]} sql={bad[0][1]} cols={cols}"
