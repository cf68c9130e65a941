"""Tests that bin-based quantiles match the results of a full sort."""

import math
import random
import statistics

import pytest

from tapelake.operators.quantiles import (
    lower_medians,
    medians,
    percentile_rank,
    values_at_ranks,
)
from tests.support import NOON, make_dataframe, tick, values

_rng = random.Random(5)
GROUPS = {
    "single": [0.25],
    "pair": [1.0, 2.0],
    "all equal": [0.4] * 50,
    "both signs": [-3.0, -1e-300, 0.0, 0.0, 1e-300, 5.0, -3.0000001, -3.0000002],
    "neighbouring doubles": [1.0 + step * 2**-52 for step in range(41)] + [1.000001],
    "all magnitudes": [10.0**power for power in range(-300, 301, 7)],
    None: [_rng.gauss(0.4, 1e-6) for _ in range(400)],
}


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [
        tick(NOON, price, quote_symbol=name)
        for name in GROUPS
        for price in GROUPS[name]
    ]
    return make_dataframe(spark, "price_ticks", rows)


@pytest.mark.parametrize(
    ("operator", "by_hand"),
    [(medians, statistics.median), (lower_medians, statistics.median_low)],
)
def test_medians_are_exact(ticks, operator, by_hand):
    result = operator(ticks, ["quote_symbol"], "last_price")
    expected = {name: by_hand(prices) for name, prices in GROUPS.items()}
    assert dict(values(result, "quote_symbol", "median")) == expected


@pytest.mark.parametrize("bin_width", [1e-9, 50.0])
def test_percentiles_are_independent_of_bin_width(ticks, bin_width):
    percents = (1, 37, 99, 100)
    ranks = {f"p{percent}": percentile_rank(percent) for percent in percents}
    result = values_at_ranks(ticks, ["quote_symbol"], "last_price", ranks, bin_width)
    assert result.count() == len(GROUPS)
    for name, count, *percentiles in result.collect():
        sorted_prices = sorted(GROUPS[name])
        assert count == len(sorted_prices)
        assert percentiles == [
            sorted_prices[math.ceil(p * count / 100) - 1] for p in percents
        ]
