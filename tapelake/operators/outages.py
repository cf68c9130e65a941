"""Incremental tracking of consecutive fetch failures across batches of polls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.operators.frames import null_safe_join
from tapelake.operators.timeline import (
    HOT_KEY_THRESHOLD,
    Timeline,
    aggregate_after,
    profile_key_skew,
)

FEED_KEYS = ("collector_id", "exchange")
FAILURES_TO_ALERT = 3


def _expand_runs_to_polls(open_runs: DataFrame) -> DataFrame:
    """Expand each open run into up to three failed polls, weighting the third to cover the rest."""
    run_length = F.col("failed_polls")
    position = F.col("place")
    triggers_alert = position == FAILURES_TO_ALERT
    positions = F.sequence(F.lit(1), F.least(run_length, F.lit(FAILURES_TO_ALERT)))
    return open_runs.withColumn("place", F.explode(positions)).select(
        *FEED_KEYS,
        F.when(triggers_alert, F.col("alerted_at"))
        .otherwise(F.col("started_at"))
        .alias("polled_at"),
        F.lit(False).alias("is_new"),
        F.col("first_poll_id").alias("poll_id"),
        F.lit(False).alias("fetch_ok"),
        F.when(triggers_alert, run_length - (FAILURES_TO_ALERT - 1))
        .otherwise(1)
        .alias("weight"),
    )


def failures(
    polls: DataFrame,
    open_runs: DataFrame | None = None,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return failed polls with ``recovery`` set to the feed's next successful poll, if any.

    ``open_runs`` holds unresolved failure runs carried over from earlier batches.
    """
    order_cols = ("polled_at", F.lit(True).alias("is_new"), "poll_id")
    events = polls.select(*FEED_KEYS, *order_cols, "fetch_ok", F.lit(1).alias("weight"))
    if open_runs is not None:
        events = events.unionByName(_expand_runs_to_polls(open_runs))
    success = F.when(F.col("fetch_ok"), F.struct("polled_at", "poll_id"))
    hot_keys, size = profile_key_skew(polls, FEED_KEYS, hot_key_threshold)
    timeline = Timeline(
        FEED_KEYS, "polled_at", ties=["is_new", "poll_id"], sliced=hot_keys, size=size
    )
    return timeline.scan(events, recovery=aggregate_after(F.min, success)).filter(
        ~F.col("fetch_ok")
    )


def find_failure_runs(failed_polls: DataFrame) -> DataFrame:
    """Aggregate ``failures`` to one row per run. ``alerted_at`` is null below the alert threshold.

    Only a run's first three polls are ranked, and tasks drop the others before the shuffle.
    """
    run_keys = [*FEED_KEYS, "recovery"]
    position = F.col("place")
    run_window = Window.partitionBy(*run_keys).orderBy("polled_at", "is_new", "poll_id")
    run_starts = (
        failed_polls.withColumn("place", F.row_number().over(run_window))
        .filter(position <= FAILURES_TO_ALERT)
        .groupBy(*run_keys)
        .agg(
            F.min_by("poll_id", position).alias("first_poll_id"),
            F.min("polled_at").alias("started_at"),
            F.max(F.when(position == FAILURES_TO_ALERT, F.col("polled_at"))).alias(
                "alerted_at"
            ),
        )
    )
    run_lengths = failed_polls.groupBy(*run_keys).agg(
        F.sum("weight").alias("failed_polls")
    )
    return null_safe_join(run_starts, run_lengths, run_keys).select(
        "first_poll_id",
        *FEED_KEYS,
        "started_at",
        "alerted_at",
        "failed_polls",
        F.col("recovery.polled_at").alias("recovered_at"),
    )
