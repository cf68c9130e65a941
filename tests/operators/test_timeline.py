"""Tests for time-sliced window aggregates and as-of joins against brute-force results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tapelake.operators import timeline
from tapelake.operators.asof import asof_join
from tapelake.operators.timeline import (
    Timeline,
    aggregate_after,
    before,
    detect_hot_keys,
    aggregate_up_to,
)
from tests.support import assert_same_rows, time_at, make_dataframe, tick, trade, values

SPAN = timedelta(minutes=5)


@pytest.fixture(scope="module")
def points():
    """Return (user, time, volume) tuples with a hot key, a null key and times on and off slice boundaries."""
    rng = random.Random(3)
    users = [1, 1, 1, 2, 3, None]
    events = {
        (
            rng.choice(users),
            time_at(seconds=20 * rng.randint(0, 90), microseconds=offset),
        )
        for offset in [0, 0, 0, 1, -1] * 40
    }
    return [
        (user, time, float(rng.randint(-9, 99)))
        for user, time in sorted(events, key=str)
    ]


@pytest.fixture(scope="module")
def rows(spark, points):
    trades = [trade(time, user_id=user, volume=volume) for user, time, volume in points]
    return make_dataframe(spark, "trades", trades).select(
        "user_id", "event_ts", "volume"
    )


@pytest.fixture(scope="module", params=["all", "the busiest", "none"])
def sliced(request, rows):
    slicing_modes = {
        "all": True,
        "the busiest": detect_hot_keys(rows, ["user_id"], 50),
        "none": False,
    }
    return Timeline(["user_id"], "event_ts", sliced=slicing_modes[request.param])


def test_scan_aggregates_preceding_and_following_rows(points, rows, sliced):
    volume_col = F.col("volume")
    result = sliced.scan(
        rows,
        high=before(F.max, volume_col),
        total=aggregate_up_to(F.sum, volume_col),
        low=aggregate_after(F.min, volume_col),
    )
    expected = []
    for user, time, volume in points:
        preceding = [v for u, t, v in points if u == user and t < time]
        following = [v for u, t, v in points if u == user and t > time]
        aggregates = (
            max(preceding, default=None),
            sum(preceding) + volume,
            min(following, default=None),
        )
        expected.append((user, time, volume, *aggregates))
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    ("aggregate", "by_hand", "include_start"),
    [(F.sum, sum, False), (F.sum, sum, True), (F.min, min, True)],
    ids=["open sum", "closed sum", "closed minimum"],
)
def test_trailing_windows(points, rows, sliced, aggregate, by_hand, include_start):
    def get_window_volumes(user, end):
        start = end - SPAN if include_start else end - SPAN + timedelta(microseconds=1)
        return [v for u, t, v in points if u == user and start <= t <= end]

    expected = [
        (user, time, volume, by_hand(get_window_volumes(user, time)))
        for user, time, volume in points
    ]
    trailing = sliced.trailing(rows, SPAN, include_start, volume=aggregate)
    assert_same_rows(trailing.collect(), expected)


def test_rows_with_same_timestamp_have_same_trailing_sum(spark):
    trades = make_dataframe(
        spark,
        "trades",
        [trade(time_at(minutes=minute)) for minute in (0, 0, 4, 4, 5, 5)],
    )
    trailing = Timeline(["user_id"], "event_ts").trailing(
        trades, SPAN, False, volume=F.sum
    )
    assert values(trailing, "trailing_volume") == [4.0, 4.0, 8.0, 8.0, 8.0, 8.0]


def test_trailing_sum_keeps_precision_after_large_value_leaves_window(spark):
    trades = make_dataframe(
        spark, "trades", [trade(volume=1e30), trade(time_at(minutes=6), volume=0.1)]
    )
    trailing = Timeline(["user_id"], "event_ts").trailing(
        trades, SPAN, True, volume=F.sum
    )
    assert values(trailing, "trailing_volume") == [0.1, 1e30]


def test_hot_key_count_is_bounded(rows, monkeypatch):
    monkeypatch.setattr(timeline, "_MOST_CROWDED_KEYS", 3)
    hot_key_rows = rows.filter(detect_hot_keys(rows, ["user_id"], crowd=1))
    assert set(values(hot_key_rows, "user_id")) == {1}


@pytest.mark.parametrize("seconds", [20, 60, 150, 7200])
def test_asof_join_matches_latest_record_within_tolerance(spark, points, rows, seconds):
    tolerance = timedelta(seconds=seconds)
    price_by_time = {time: price for _, time, price in points[::12]}
    ticks = make_dataframe(
        spark, "price_ticks", [tick(*item) for item in price_by_time.items()]
    )
    duplicated_rows = rows.unionByName(rows)
    joined = asof_join(
        duplicated_rows,
        ticks.select("event_ts", "last_price"),
        "event_ts",
        tolerance,
        "fact",
    )

    def get_latest_price(time):
        return price_by_time.get(
            max(
                (t for t in price_by_time if time - tolerance <= t <= time),
                default=None,
            )
        )

    expected = [(time, get_latest_price(time)) for _, time, _ in points * 2]
    assert_same_rows(joined.select("event_ts", "fact.last_price").collect(), expected)
