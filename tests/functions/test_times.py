"""Test that timestamps are parsed, formatted and bucketed in UTC in any session time zone."""

from datetime import date, datetime, timedelta

import pytest

from tapelake.functions import times
from tapelake.functions.times import DateRange
from tests.support import evaluate_expression

BASE_TIMESTAMP = datetime(2026, 1, 2, 3, 4, 5, 678000)
# This local time does not exist in the test session's time zone because of DST.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

STRICT_AND_LENIENT_CASES = {
    "2026-01-02T03:04:05.678Z": BASE_TIMESTAMP,
    "2026-01-02T03:04:05.6Z": BASE_TIMESTAMP.replace(microsecond=600000),
    "2026-01-02T03:04:05.678+05": BASE_TIMESTAMP - timedelta(hours=5),
    "2026-01-02T03:04:05.678-0330": BASE_TIMESTAMP + timedelta(hours=3.5),
    "2025-03-09T02:30:00.000Z": DST_GAP_TIMESTAMP,
}
LENIENT_ONLY_CASES = {
    "2026-01-02T03:04:05Z": BASE_TIMESTAMP.replace(microsecond=0),
    "2026-01-02T03:04:05.678901Z": BASE_TIMESTAMP.replace(microsecond=678901),
    "2026-01-02T03:04:05.678+05:30": BASE_TIMESTAMP - timedelta(hours=5.5),
    "2026-01-02 03:04:05.678": BASE_TIMESTAMP,
    "2025-03-09T02:30": DST_GAP_TIMESTAMP,
    "2026-01-02": datetime(2026, 1, 2),
}
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026",
    "2026-1-2",
    "2026-02-30T00:00:00.000Z",
    "2026-01-02T25:00",
]


def test_strict_time_accepts_only_producer_format(spark):
    assert evaluate_expression(
        spark, times.strict_time, list(STRICT_AND_LENIENT_CASES)
    ) == list(STRICT_AND_LENIENT_CASES.values())
    assert set(
        evaluate_expression(
            spark, times.strict_time, [*LENIENT_ONLY_CASES, *UNPARSEABLE_TIMESTAMPS]
        )
    ) == {None}


def test_lenient_time_accepts_iso_8601(spark):
    valid_cases = STRICT_AND_LENIENT_CASES | LENIENT_ONLY_CASES
    assert evaluate_expression(spark, times.lenient_time, list(valid_cases)) == list(
        valid_cases.values()
    )
    assert set(
        evaluate_expression(spark, times.lenient_time, UNPARSEABLE_TIMESTAMPS)
    ) == {None}


def test_formatting_truncates_and_pads_without_rounding(spark):
    timestamps = [datetime(2026, 1, 2, 23, 59, 59, 999999), DST_GAP_TIMESTAMP]
    event_texts = evaluate_expression(
        spark, times.event_text, timestamps, "timestamp_ntz"
    )
    file_stamps = evaluate_expression(
        spark, times.file_stamp, timestamps, "timestamp_ntz"
    )
    assert event_texts == ["2026-01-02T23:59:59.999Z", "2025-03-09T02:30:00.000Z"]
    assert file_stamps == ["20260102T235959999999Z", "20250309T023000000000Z"]


def test_hour_of_truncates_to_start_of_hour(spark):
    timestamps = [
        datetime(2026, 1, 2, 3),
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    hours = evaluate_expression(spark, times.hour_of, timestamps, "timestamp_ntz")
    assert hours == [ts.replace(minute=0, second=0) for ts in timestamps]


def test_timestamp_ntz_round_trips_through_instant(spark):
    timestamps = [BASE_TIMESTAMP, DST_GAP_TIMESTAMP, datetime(1900, 1, 1)]

    def round_trip(ts):
        return times.from_instant(times.to_instant(ts))

    assert (
        evaluate_expression(spark, round_trip, timestamps, "timestamp_ntz")
        == timestamps
    )


def test_date_range_includes_entire_last_day(spark):
    date_range = DateRange(date(2026, 1, 2), date(2026, 1, 3))
    one_microsecond = timedelta(microseconds=1)
    start = datetime(2026, 1, 2)
    end = datetime(2026, 1, 4)
    timestamps = [start - one_microsecond, start, end - one_microsecond, end]
    in_range = evaluate_expression(
        spark, lambda _: date_range.covers("input"), timestamps, "timestamp_ntz"
    )
    assert in_range == [False, True, True, False]
    assert date_range.days() == [date_range.first, date_range.last]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before it starts"):
        DateRange(date(2026, 1, 3), date(2026, 1, 2))
