"""Labels derived from forecast numbers: risk, horizon buckets, clock ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width thresholds of the risk label: under LOW is low, under the model's high
# threshold is medium, else high.  The heuristic forecast judges its spread
# against 30; learned models judge p90 - p10 against 34.
RISK_LOW = 18.0
RISK_HIGH_HEURISTIC = 30.0
RISK_HIGH_MODEL = 34.0
# p90 - p10 of the heuristic is (0.9 + 1.15) times its spread.
HEURISTIC_WIDTH_PER_SPREAD = 2.05


def risk_level(width: Column, high: float = RISK_HIGH_MODEL) -> Column:
    """low / medium / high from a band width or spread."""
    return (F.when(width < RISK_LOW, F.lit("low"))
            .when(width < high, F.lit("medium"))
            .otherwise(F.lit("high")))


def step_label(step: Column) -> Column:
    """H+000 style label of a forecast step."""
    return F.format_string("H+%03d", step)


def horizon_bucket(step: Column) -> Column:
    """day_1 for the first 24 steps, days_2_3 up to step 71, else days_4_7."""
    return (F.when(step < 24, F.lit("day_1"))
            .when(step < 72, F.lit("days_2_3"))
            .otherwise(F.lit("days_4_7")))


def hour_ranges(hours: Column) -> Column:
    """Render sorted distinct hours as merged clock ranges.

    [2, 3, 7] gives ``02:00–04:00, 07:00``; an empty list gives ``—``.  A run
    starts wherever an hour does not follow its predecessor; each run ends
    just before the next run's start (or at the last hour).
    """
    h = hours
    n = F.size(h)
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & ((i == 1) | (F.try_element_at(h, i) != F.try_element_at(h, F.greatest(i - 1, F.lit(1))) + 1)),
    )

    def render(start_pos: Column, k: Column) -> Column:
        next_start = F.try_element_at(starts, k + 2)
        end_pos = F.coalesce(next_start - 1, n)
        a = F.try_element_at(h, start_pos)
        b = F.try_element_at(h, end_pos)
        single = F.format_string("%02d:00", a)
        ranged = F.format_string("%02d:00–%02d:00", a, b + 1)
        return F.when(a == b, single).otherwise(ranged)

    rendered = F.array_join(F.transform(starts, render), ", ")
    return F.when(n == 0, F.lit("—")).otherwise(rendered)
