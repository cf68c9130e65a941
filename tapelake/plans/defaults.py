"""Default dates and date ranges for the plans."""

from datetime import date

from tapelake.functions.times import DateRange

REPORT_PERIOD = DateRange(date(2025, 12, 22), date(2026, 1, 11))
BACKFILL_PERIOD = DateRange(date(2025, 12, 29), date(2026, 1, 4))
# Exclusive cutoff for model training data and for the initial load of the keyed trade table.
LAST_WEEK_START = date(2026, 1, 12)
# Start dates of the incremental batches for the running hourly rollup.
INCREMENT_STARTS = (date(2026, 1, 17), date(2026, 1, 18))
