"""Daily generation mix: label normalisation and the wind/solar/total pivot."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Technology labels of the generation feed that the features use, as
# published by the grid operator (NFC form), and the column each becomes.
TECHNOLOGY_COLUMNS = {
    "Eólica": "wind_generation_mwh",
    "Solar fotovoltaica": "solar_generation_mwh",
    "Generación total": "total_generation_mwh",
}


@pandas_udf(T.StringType())
def _nfc(labels: pd.Series) -> pd.Series:
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalize_label(col: Column) -> Column:
    """Trimmed, Unicode NFC form of a label (Spark has no built-in NFC)."""
    return _nfc(F.trim(col))


def current_generation(gen: DataFrame) -> DataFrame:
    """Current row per series, day and normalised label: newest batch, then id."""
    labelled = gen.withColumn("label", normalize_label(F.col("technology")))
    winner = F.max_by(F.struct("generation_mwh", "generation_type", "share"),
                      F.struct("batch_seq", "gen_id"))
    return (labelled.groupBy("series_id", "day", "label").agg(winner.alias("w"))
            .select("series_id", "day", "label", "w.*"))


def generation_mix_pivot(gen: DataFrame) -> DataFrame:
    """One row per series and day with wind, solar and total MWh (0 if absent)."""
    cur = current_generation(gen)
    aggs = [F.coalesce(F.sum(F.when(F.col("label") == label, F.col("generation_mwh"))),
                       F.lit(0.0)).alias(col)
            for label, col in TECHNOLOGY_COLUMNS.items()]
    return cur.groupBy("series_id", "day").agg(*aggs)


# Reference SQL (DuckDB) of the daily pivot.
GENERATION_MIX_PIVOT_SQL = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, nfc_normalize(trim(technology)) AS label,
               row_number() OVER (PARTITION BY series_id, day, nfc_normalize(trim(technology))
                                  ORDER BY batch_seq DESC, gen_id DESC) AS rn
        FROM generation_daily) WHERE rn = 1)
SELECT series_id, day,
       coalesce(sum(generation_mwh) FILTER (WHERE label = 'Eólica'), 0) AS wind_generation_mwh,
       coalesce(sum(generation_mwh) FILTER (WHERE label = 'Solar fotovoltaica'), 0) AS solar_generation_mwh,
       coalesce(sum(generation_mwh) FILTER (WHERE label = 'Generación total'), 0) AS total_generation_mwh
FROM cur GROUP BY ALL
"""
