"""As-of join: match each left row to the latest right row at or before its timestamp."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import fits_single_partition
from tapelake.functions.times import interval, period_number
from tapelake.operators.frames import union_by_name
from tapelake.operators.timeline import (
    BUCKET_WIDTH,
    Timeline,
    profile_key_skew,
    aggregate_up_to,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    ts_col: str,
    tolerance: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the latest ``right`` row at or before each ``left`` row as the struct ``output_col``.

    The struct is null if the match is older than ``tolerance``. ``right`` must be unique on
    ``ts_col``. Matching runs on distinct timestamps in minute buckets, and skewed buckets are
    subdivided. Left rows that share a timestamp are only co-located in the final equi-join, where
    adaptive query execution handles the skew.
    """
    bucket = period_number(F.col(ts_col), BUCKET_WIDTH).alias("_minute")
    bucketed = right.select("*", bucket)
    probes = (
        left.select(ts_col)
        .distinct()
        .select(ts_col, bucket, F.lit(True).alias("_is_probe"))
    )
    events = union_by_name(
        [bucketed, _forward_fill_buckets(bucketed, ts_col, tolerance), probes]
    )

    right_row = F.when(
        F.col("_is_probe").isNull(), F.struct(ts_col, *right.drop(ts_col).columns)
    )
    is_skewed, size = (
        (False, 0)
        if fits_single_partition(events)
        else profile_key_skew(events, ["_minute"])
    )
    timeline = Timeline(["_minute"], ts_col, sliced=is_skewed, size=size)
    matches = timeline.scan(events, **{output_col: aggregate_up_to(F.max, right_row)})
    in_tolerance = F.col(output_col)[ts_col] >= F.col(ts_col) - interval(tolerance)
    return left.join(
        matches.filter(F.col("_is_probe") & in_tolerance).select(ts_col, output_col),
        ts_col,
        "left",
    )


def _forward_fill_buckets(
    df: DataFrame, ts_col: str, tolerance: timedelta
) -> DataFrame:
    """Copy each bucket's last row to the later buckets where it could be the as-of match."""
    bucket = F.col("_minute")
    max_offset = tolerance // BUCKET_WIDTH + 1
    last_values = [
        F.max_by(name, ts_col).alias(name) for name in df.columns if name != "_minute"
    ]
    last_per_bucket = df.groupBy(bucket).agg(*last_values)
    bucket_window = Window.partitionBy(F.floor(bucket / max_offset)).orderBy(bucket)
    end_bucket = F.coalesce(F.lead(bucket).over(bucket_window), bucket + max_offset)
    return (
        last_per_bucket.withColumn("_furthest", end_bucket)
        .withColumn("_minute", F.explode(F.sequence(bucket + 1, "_furthest")))
        .drop("_furthest")
    )
