"""Streaming jobs for raw files arriving in the landing zone."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.functions.paths import matches_glob
from tapelake.functions.times import HOUR
from tapelake.jobs.bronze import IngestResult, IngestOptions, ingest
from tapelake.lake import Lake
from tapelake.operators import cleaning, rollups
from tapelake.operators.ingest import DEFAULT_PATTERN
from tapelake.operators.records import parse_records
from tapelake.schemas import TRADE_FIELDS
from tapelake.sources.landing import Landing
from tapelake.sources.tables import Batch
from tapelake.streaming.sinks import for_each_batch, start_overwrite_sink

LIVE_HOURLY = "live_hourly"


def start_ingest(
    lake: Lake,
    landing: Landing,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    pattern: str = DEFAULT_PATTERN,
    report: Callable[[IngestResult], None] = lambda result: None,
) -> StreamingQuery:
    """Ingest new files into bronze with the same rules, counts and journal as the batch job.

    The source emits each file once, so a skipped file never blocks later ones. ``report`` is
    called with the counts for each micro-batch.
    """

    def ingest_batch(files: DataFrame, _: Batch) -> None:
        report(ingest(lake, landing.each_once(files), IngestOptions(pattern)))

    return for_each_batch(
        landing.stream(lake.spark, files_per_batch), lake, "ingest", ingest_batch, every
    )


def start_hourly_rollup(
    lake: Lake,
    files: DataFrame,
    every: timedelta | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> StreamingQuery:
    """Maintain the gold table ``LIVE_HOURLY`` so it matches a full rebuild from all files so far.

    The state stores sums computed before price imputation, so earlier hours are restated when
    the mean price changes.
    """

    def finalize_rollup(totals_df: DataFrame) -> DataFrame:
        imputed_df = cleaning.impute_totals(totals_df).filter(
            F.col("price_sum").isNotNull()
        )
        measures = ("avg_price", "total_volume", "total_notional", "tx_count")
        return rollups.figures(imputed_df).select(
            F.col("period_ts").alias("hour_ts"), *measures
        )

    matching_df = files.filter(matches_glob(F.col("file_name"), pattern))
    records_df = parse_records(matching_df, TRADE_FIELDS, lake.member_names)
    return start_overwrite_sink(
        cleaning.aggregate_before_imputation(records_df, HOUR),
        lake,
        LIVE_HOURLY,
        every,
        finalize_rollup,
    )
