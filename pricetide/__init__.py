"""pricetide: Spark-native analytics for hourly electricity-price series.

Bronze feeds (grid readings, weather, generation, auction files, landed API
payloads) become silver hourly tables and a gold feature table; on top of
those sit a no-training heuristic forecast, rolling-origin backtests, model
scoring and promotion, source health, and day-ahead / week-ahead reports.
Every operator is a ``DataFrame -> DataFrame`` function keyed by
``series_id`` so that many series run in one Spark job.
"""

__version__ = "0.1.0"
