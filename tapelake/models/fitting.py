"""Least-squares fitting and error metrics, each computed in a single Spark aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge_weights(target: Column, x1: Column, x2: Column, penalty: float) -> Column:
    """Return an aggregate expression for the ridge weights of ``target`` on two features.

    The two-feature normal equations have a closed-form solution, so any number of groups can be
    fitted in one pass. ``penalty`` shrinks the weights towards zero when data is scarce. Weights
    are rounded so the result does not depend on the order in which partitions are summed.
    """

    def sum_product(left: Column, right: Column) -> Column:
        return F.coalesce(F.sum(left * right), F.lit(0.0))

    gram_11 = sum_product(x1, x1) + penalty
    gram_22 = sum_product(x2, x2) + penalty
    gram_12 = sum_product(x1, x2)
    x1_dot_target = sum_product(x1, target)
    x2_dot_target = sum_product(x2, target)
    determinant = gram_11 * gram_22 - gram_12 * gram_12
    numerators = (
        x1_dot_target * gram_22 - x2_dot_target * gram_12,
        x2_dot_target * gram_11 - x1_dot_target * gram_12,
    )
    weights = (
        F.round(F.try_divide(numerator, determinant), 6) for numerator in numerators
    )
    return F.array(*(F.coalesce(weight, F.lit(0.0)) for weight in weights))


def bounded_log_ratio(price: Column, base: Column, limit: float) -> Column:
    """Return ``ln(price / base)``, or null if its magnitude exceeds ``limit`` (an outlier price)."""
    log_ratio = F.log(price) - F.log(base)
    return F.when(F.abs(log_ratio) <= limit, log_ratio)


def compute_holdout_errors(
    df: DataFrame, actual_column: str, **prediction_columns: str
) -> DataFrame:
    """Return one row with the MAE, median absolute error and RMSE of each prediction column."""
    metrics = [F.count("*").alias("row_count")]
    for name, column in prediction_columns.items():
        error = F.abs(F.col(column) - F.col(actual_column))
        metrics += [
            F.avg(error).alias(f"{name}_mean_error"),
            F.percentile_approx(error, 0.5).alias(f"{name}_median_error"),
            F.sqrt(F.avg(error * error)).alias(f"{name}_rms_error"),
        ]
    return df.agg(*metrics)
