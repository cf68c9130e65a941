"""Predicates and conversions for numbers that may be null, non-finite or stored as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts Java literals such as "1d" and "0x1p3", which are not valid prices.
_NUMERIC_TEXT = (
    r"(?iU)^\s*(?:[+-](?=nan))?"
    r"([+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?)|nan)\s*\z"
)


def is_finite(name: str) -> Column:
    """Check that a column is neither infinite nor NaN, which Spark orders above infinity."""
    return (F.col(name) > -math.inf) & (F.col(name) < math.inf)


def is_positive(name: str) -> Column:
    """Check that a column is finite and positive. Supports Parquet predicate pushdown."""
    return (F.col(name) > 0.0) & (F.col(name) < math.inf)


def numeric_text(text: Column) -> Column:
    """Parse ``text`` as a double, or return null. Trims whitespace and accepts NaN and Infinity."""
    return F.regexp_extract(text, _NUMERIC_TEXT, 1).try_cast("double")


def sum_or_zero(name: str) -> Column:
    """Sum a column, keeping its name and returning zero if there are no values."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def notional_in_cents(price: Column, volume: Column) -> Column:
    """Return price times volume to two decimal places, rounding half away from zero.

    Uses decimal arithmetic because 2.675 as a double is just below the rounding midpoint.
    Returns null if either factor is a billion or more.
    """
    product = price.try_cast("decimal(18,9)") * volume.try_cast("decimal(18,9)")
    return F.round(product, 2).cast("double")
