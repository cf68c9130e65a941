"""Timestamp parsing, formatting and bucketing.

All timestamps are UTC wall-clock values (``timestamp_ntz``). Nothing here depends on the session
time zone, so results are the same on every cluster and across daylight saving changes.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_STRICT_TIME = rf"^{_DATE}T\d\d:\d\d:\d\d\.\d{{1,3}}(?:Z|[+-]\d\d(?:\d\d)?)\z"
_FULL_TIME = rf"^{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
_ISO_TIME = (
    rf"^({_DATE})"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def utc_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def period_start(time: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window that contains ``time``.

    Spark's tumbling window needs only integer arithmetic. Like any time window, it drops rows with
    a null timestamp, and each ``select`` or ``groupBy`` supports only one window duration.
    """
    return F.window(time, f"{duration // MICROSECOND} microseconds")["start"]


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour, aliased as ``hour_ts``."""
    return period_start(time, HOUR).alias("hour_ts")


def day_of(time: Column | str) -> Column:
    """Truncate a timestamp to the day, aliased as ``day_ts``."""
    return period_start(time, DAY).alias("day_ts")


def periods_between(start: Column, end: Column, duration: timedelta) -> Column:
    """Return the number of whole periods between two timestamps."""
    return F.call_function("div", end - start, interval(duration))


def period_number(time: Column, duration: timedelta) -> Column:
    """Return the sequential index of the period, counted from Monday, 1 January of year 1."""
    return periods_between(utc_literal(datetime.min), time, duration)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return periods_between(start, end, MICROSECOND) / 1e6


def from_instant(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return utc_literal(EPOCH) + interval(MICROSECOND) * F.unix_micros(instant)


def to_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware ``timestamp`` watermarks require."""
    return F.timestamp_micros(periods_between(utc_literal(EPOCH), time, MICROSECOND))


def strict_time(text: Column) -> Column:
    """Read ``2026-01-02T03:04:05.678Z``; anything else, or an impossible time, gives null.

    The fraction has one to three digits and the zone is ``Z``, ``+05`` or ``+0530``.
    """
    return F.when(text.rlike(_STRICT_TIME), from_instant(text.try_cast("timestamp")))


def lenient_time(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and offset, defaulting to UTC."""

    def extract_group(group: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _ISO_TIME, group)
        return F.when(extracted == "", default).otherwise(extracted)

    defaults = ("", "00", "00", "00", "0", "Z")
    parts = [
        extract_group(group, default) for group, default in enumerate(defaults, start=1)
    ]
    parsed = F.format_string("%sT%s:%s:%s.%s%s", *parts).try_cast("timestamp")
    return F.coalesce(
        strict_time(text), F.when(text.rlike(_ISO_TIME), from_instant(parsed))
    )


def full_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, requiring seconds and allowing up to six fractional digits."""
    return F.when(text.rlike(_FULL_TIME), lenient_time(text))


def event_text(time: Column) -> Column:
    """Write a time like ``2026-01-02T03:04:05.678Z``, cut to milliseconds."""
    return _format_iso_timestamp(time, fraction_digits=3)


def file_stamp(time: Column) -> Column:
    """Format a timestamp like ``20260102T030405678901Z``, so string order is chronological."""
    return F.translate(_format_iso_timestamp(time, fraction_digits=6), "-:.", "")


def _format_iso_timestamp(time: Column, fraction_digits: int) -> Column:
    # Avoid date_format: it uses the session time zone and shifts timestamps in the spring DST gap.
    text = time.cast("string")
    date_part = text.substr(1, 10)
    time_part = text.substr(12, 8)
    fraction = F.rpad(text.substr(21, fraction_digits), fraction_digits, "0")
    return F.concat(date_part, F.lit("T"), time_part, F.lit("."), fraction, F.lit("Z"))


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``. Defaults to all dates."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The date range {self.first} to {self.last} ends before it starts."
            )

    def covers(self, time: str) -> Column:
        """Return a predicate that checks whether the column ``time`` falls in the range."""
        return (F.col(time) >= utc_literal(self.first)) & (
            F.col(time) < utc_literal(self.last) + interval(DAY)
        )

    def days(self) -> list[date]:
        """Return every date in the range."""
        return [
            self.first + offset * DAY
            for offset in range((self.last - self.first).days + 1)
        ]


ALL_DATES = DateRange()
