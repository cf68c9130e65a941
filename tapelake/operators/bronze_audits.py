"""Audits of bronze files: date partitioning, duplicate content and silver validation outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.functions.json_values import parse_json_object, with_json_text
from tapelake.operators.cleaning import (
    VALIDATION_FIELDS,
    is_envelope,
    is_tick,
    is_trade,
)
from tapelake.operators.frames import with_columns_no_pushdown
from tapelake.operators.ingest import with_file_date
from tapelake.operators.narrowing import semi_join
from tapelake.operators.polls import with_parsed_response
from tapelake.operators.records import parse_records
from tapelake.schemas import PARSED_RESPONSE_FIELDS


def find_misplaced_files(bronze: DataFrame) -> DataFrame:
    """Return files stored in a different date folder than ingestion would assign."""
    misplaced = with_file_date(bronze).filter(
        F.col("file_date") != F.col("folder_date")
    )
    return misplaced.select(
        "file_path",
        "folder_date",
        F.col("file_date").alias("expected_date"),
        "date_source",
    )


def find_user_files(
    bronze: DataFrame, users: DataFrame, id_field: str = "user_id"
) -> DataFrame:
    """Return metadata of files whose ``id_field`` (a JSON number or string) is in ``users``."""
    user_id = parse_json_object(F.col("json_text"), {id_field: "string"})[id_field]
    files = with_columns_no_pushdown(
        with_json_text(repartition_if_small(bronze), "content"), owner=user_id
    )
    user_keys = users.select(F.col("user_id").cast("string").alias("owner"))
    return semi_join(files.drop("content", "json_text"), user_keys, ["owner"]).drop(
        "owner"
    )


def find_reparse_mismatches(bronze: DataFrame) -> DataFrame:
    """Return envelopes whose stored fields differ from a fresh parse of their raw response."""
    suffixes = dict(
        zip(PARSED_RESPONSE_FIELDS, ("price", "quote", "error"), strict=True)
    )
    stored_names = {column: f"stored_{suffix}" for column, suffix in suffixes.items()}
    replayed_names = {
        column: f"replayed_{suffix}" for column, suffix in suffixes.items()
    }
    records = parse_records(
        bronze, ("schema_version", "exchange", *PARSED_RESPONSE_FIELDS, "response")
    )
    envelopes = records.filter(
        is_envelope() & F.col("exchange").isNotNull()
    ).withColumnsRenamed(stored_names)
    reparsed = with_parsed_response(
        envelopes, F.col("response"), F.get_json_object("content", "$.response")
    )
    mismatches = reparsed.filter(
        F.struct(*stored_names.values()) != F.struct(*PARSED_RESPONSE_FIELDS)
    )
    return mismatches.withColumnsRenamed(replayed_names).select(
        "file_path", "exchange", *stored_names.values(), *replayed_names.values()
    )


def find_duplicate_contents(bronze: DataFrame) -> DataFrame:
    """Return each duplicated content hash in bronze with its earliest file.

    Silver does not deduplicate, so these records are overcounted in gold. Only hashes are
    shuffled, after partial aggregation within each task.
    """
    return (
        bronze.groupBy(F.sha2("content", 256).alias("content_sha256"))
        .agg(
            F.count("*").alias("file_count"),
            F.min(F.struct("modified_at", "file_path")).alias("first"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .filter(F.col("file_count") > 1)
        .select(
            "content_sha256",
            "file_count",
            F.col("first.file_path").alias("first_path"),
            F.col("first.modified_at").alias("first_modified_at"),
            "last_modified_at",
        )
    )


def count_daily_file_outcomes(bronze: DataFrame) -> DataFrame:
    """Count the files in each date folder classified as trades, ticks, both or rejected.

    ``trade_count + tick_count - both_count + rejected_count`` always equals ``file_count``.
    """
    records = parse_records(bronze, (*VALIDATION_FIELDS, "price"))
    return records.groupBy("folder_date").agg(
        F.count("*").alias("file_count"),
        F.count_if(is_trade()).alias("trade_count"),
        F.count_if(is_tick()).alias("tick_count"),
        F.count_if(is_trade() & is_tick()).alias("both_count"),
        F.count_if(~is_trade() & ~is_tick()).alias("rejected_count"),
        F.count_if(is_trade() & F.col("price").isNull()).alias("unpriced_count"),
    )
