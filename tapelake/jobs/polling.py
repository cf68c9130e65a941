"""Jobs that write exchange polls to the landing zone and validate collectors."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapelake.lake import Lake
from tapelake.operators import polls as poll_operators
from tapelake.schemas import ASSET_SYMBOL
from tapelake.sources.exports import new_run_id
from tapelake.sources.landing import read_bundles, write_bundle
from tapelake.sources.tables import WriteResult

_ENVELOPE_FIELDS = (
    "exchange string, url string, event_ts string, "
    "parsed struct<last_price: double, quote_symbol: string, parse_error: string>"
)


@dataclass(frozen=True)
class DeliveryResult:
    """The output path and fetch counts of an envelope bundle."""

    path: str
    scanned: int
    succeeded: int
    failed: int


@dataclass(frozen=True)
class ValidationResult:
    """Validation write results and exit code: 2 if any collector ended on a failure, else 0."""

    records: WriteResult
    summary: WriteResult
    exit_code: int


def deliver_envelopes(
    polls: DataFrame,
    landing_dir: str,
    exchanges: Iterable[str] | None = None,
    asset_symbol: str = ASSET_SYMBOL,
) -> DeliveryResult:
    """Write one envelope per poll, including failed fetches, to a new bundle in ``landing_dir``."""
    if exchanges is not None:
        polls = polls.filter(
            F.col("exchange").isin(poll_operators.validate_exchanges(exchanges))
        )
    observation = Observation()
    envelopes = poll_operators.build_envelopes(polls, asset_symbol)
    observed = envelopes.observe(observation, *poll_operators.fetch_count_aggregates())
    path = write_bundle(observed, landing_dir, f"polls__{new_run_id()}")
    return DeliveryResult(path, **observation.get)


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read the bundles under ``path`` and return each raw envelope with its parsed fields."""
    envelope_struct = F.from_json("envelope", _ENVELOPE_FIELDS)
    parsed = read_bundles(spark, path).withColumn("inner", envelope_struct)
    fields = ("inner.exchange", "inner.url", "inner.event_ts", "inner.parsed.*")
    return parsed.select("poll_id", "file_name", *fields, "envelope")


def validate_polls(lake: Lake, polls: DataFrame) -> ValidationResult:
    """Publish a validation record for each poll and a summary of each collector's iterations."""
    records = lake.audit("poll_validation")
    summary = lake.audit("poll_iterations")
    records_result = records.replace(poll_operators.build_validation_records(polls))
    summary_result = summary.replace(
        poll_operators.summarize_validation(records.read())
    )
    max_exit_code = summary.read().agg(F.max("exit_code")).first()[0]
    return ValidationResult(records_result, summary_result, max_exit_code or 0)
