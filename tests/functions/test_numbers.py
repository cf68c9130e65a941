"""Test numeric string parsing, non-finite values and rounding to cents."""

import math

from pyspark.sql import functions as F

from tapelake.functions import numbers
from tests.support import evaluate_expression


def test_numeric_text_accepts_whitespace_signs_and_exponents(spark):
    valid_cases = {"1.5": 1.5, " 1.5\n": 1.5, "-.5": -0.5, "+2.": 2.0, "25E-2": 0.25}
    valid_cases |= {"inf": math.inf, "-Infinity": -math.inf}
    assert evaluate_expression(spark, numbers.numeric_text, list(valid_cases)) == list(
        valid_cases.values()
    )
    assert all(
        map(
            math.isnan,
            evaluate_expression(spark, numbers.numeric_text, ["NaN", "nan", "-nan"]),
        )
    )


def test_numeric_text_returns_null_for_invalid_input(spark):
    texts = [None, "", " ", "n/a", "0,25", "1d", "1.5f", "0x1p3", "1 2", "1e", "."]
    assert set(evaluate_expression(spark, numbers.numeric_text, texts)) == {None}


def test_finite_and_positive_exclude_nan_and_infinity(spark):
    inputs = [1e-300, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    finite = evaluate_expression(
        spark, lambda _: numbers.is_finite("input"), inputs, "double"
    )
    positive = evaluate_expression(
        spark, lambda _: numbers.is_positive("input"), inputs, "double"
    )
    assert finite == [True, True, True, False, False, False, None]
    assert positive == [True, False, False, False, False, False, None]


def test_half_a_cent_is_rounded_away_from_zero(spark):
    prices = [2.675, -2.675, 1.005, 0.004999, 1e9]
    notionals = evaluate_expression(
        spark, lambda p: numbers.notional_in_cents(p, F.lit(1.0)), prices, "double"
    )
    assert notionals == [2.68, -2.68, 1.01, 0.0, None]
