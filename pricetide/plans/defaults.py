"""Default parameters of the scheduled jobs.

Jobs that need a calendar anchor (a publish day, an as-of instant, a report
day) take it as an argument; these defaults describe the daily run after the
close of 2026-03-31 local time, the last complete day of the landed history.
"""

PUBLISH_DAY = "2026-03-31"            # forecasts start at the following local midnight
REPORT_DAY = "2026-04-01"             # day-ahead / week-ahead report day
AS_OF = "2026-03-31 22:00:00"         # health as of local midnight (UTC instant)
RECONCILE_START = "2026-03-18"
RECONCILE_END = "2026-03-31"
MARKET_START = "2026-03-24 23:00:00"  # last seven local days, as UTC instants
MARKET_END = "2026-03-31 21:00:00"
DRIVER_ORIGIN = "2026-03-24 23:00:00"  # explain the last week of history
COVER_FROM = "2026-03-14"
COVER_TO = "2026-04-07"
BACKFILL_END = "2026-03-31"
