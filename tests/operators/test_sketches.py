"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from math import isfinite

import pytest
from pyspark.sql import functions as F

from tapelake.functions.times import DAY, DateRange, interval, utc_literal
from tapelake.operators import sketches
from tapelake.plans import users as plans
from tests.support import NOON, run_sql, read_table_rows, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    exact = sorted(run_sql(data_dir, "exact_active_users")[1])
    estimated = values(plans.approx_active_users(spark, data_dir))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_daily_sketches_have_bounded_size_and_merge_over_date_range(spark):
    # Each of four days has 100,000 users, half of whom also traded the day before.
    day = F.floor(F.col("id") / 100_000)
    trades = spark.range(400_000).select(
        (F.col("id") - 50_000 * day).alias("user_id"),
        (utc_literal(NOON) + interval(DAY) * day).alias("event_ts"),
    )
    daily_sketches = sketches.daily_user_sketches(trades)
    range_estimate = sketches.estimate_distinct_users(
        daily_sketches, DateRange(date(2026, 1, 3), date(2026, 1, 4))
    )
    assert range_estimate.first().users == pytest.approx(150_000, rel=0.05)
    assert max(len(row.sketch) for row in daily_sketches.collect()) < 17_000


def test_notional_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    country_by_user = dict(
        tuple(row.values()) for row in read_table_rows(data_dir, "user_registry")
    )
    notionals_by_country = defaultdict(list)
    for row in read_table_rows(data_dir, "trades"):
        user_id = row["user_id"]
        notional = row["notional"]
        if user_id in country_by_user and notional is not None and isfinite(notional):
            notionals_by_country[country_by_user[user_id]].append(notional)

    actual = plans.approx_notional_quantiles(spark, data_dir).collect()
    assert sorted(row.country_code for row in actual) == sorted(notionals_by_country)
    for country, count, *estimates in actual:
        sorted_notionals = sorted(notionals_by_country[country])
        tolerance = 0.001 * count + 1
        assert count == len(sorted_notionals)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(sorted_notionals, estimate) + 1
            max_rank = bisect_right(sorted_notionals, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_finds_heavy_hitters_among_low_frequency_users(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 200 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    )
    heavy_hitters = sketches.find_heavy_hitters(
        spark.range(200_000).select(user_id.alias("user_id"))
    )
    assert values(heavy_hitters) == [(-1, 1000, 200_000)]
