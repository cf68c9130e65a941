"""Landing-to-bronze ingestion: file validation, date partitioning and name collision handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small, checkpoint_lookup
from tapelake.functions.json_values import (
    parse_json_object,
    parse_json_value,
    with_json_text,
)
from tapelake.functions.paths import date_partition_path, matches_glob, with_suffix
from tapelake.functions.times import lenient_time
from tapelake.operators.frames import top_n_rows, with_columns_no_pushdown
from tapelake.operators.narrowing import semi_join
from tapelake.schemas import ASSET_SYMBOL

DEFAULT_PATTERN = f"{ASSET_SYMBOL.lower()}_*.json"

# File listing metadata. If both values are unchanged, the content is assumed to be unchanged.
LISTING_COLUMNS = ["file_name", "modified_at"]

_COLLISION_SUFFIX = r"_[0-9a-f]{32}(?=\.json\z)"


def with_file_date(files: DataFrame) -> DataFrame:
    """Add ``is_json``, ``file_date`` and ``date_source``.

    The date comes from the record's ``event_ts``, falling back to the modification time if that
    is not an ISO 8601 string. Any single JSON value is valid, since bronze stores raw records.
    """
    json_text = F.col("json_text")
    record = F.col("record")
    json_df = with_json_text(repartition_if_small(files), "content")
    parsed = json_df.withColumn(
        "record", parse_json_object(json_text, {"event_ts": "string"})
    )
    timestamped = parsed.withColumn("event_time", lenient_time(record["event_ts"]))
    event_time = F.col("event_time")
    return with_columns_no_pushdown(
        timestamped,
        is_json=F.when(
            record.isNull(), parse_json_value(json_text).isNotNull()
        ).otherwise(True),
        file_date=F.coalesce(event_time, "modified_at").cast("date"),
        date_source=F.when(event_time.isNull(), "modified_at").otherwise("event_ts"),
    ).drop("json_text", "record", "event_time")


def route(files: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Return landing files matching ``pattern`` with an ``accepted`` flag and target partition."""
    accepted = F.col("is_json")
    return with_file_date(
        files.filter(matches_glob(F.col("file_name"), pattern))
    ).select(
        *files.columns,
        accepted.alias("accepted"),
        F.when(accepted, F.col("date_source")).alias("date_source"),
        F.when(accepted, F.col("file_date")).alias("folder_date"),
        F.when(accepted, date_partition_path(F.col("file_date"))).alias("folder"),
    )


def content_digest() -> Column:
    """Return the content's SHA-256 digest. The name and digest together identify a landing file."""
    return F.unhex(F.sha2("content", 256)).alias("digest")


def with_ingested_flag(files: DataFrame, history: DataFrame | None) -> DataFrame:
    """Add ``digest`` and ``is_taken``, true if the same name and digest were already ingested."""
    files = files.select("*", content_digest())
    if history is None:
        return files.withColumn("is_taken", F.lit(False))
    flags = history.groupBy("file_name", "digest").agg(
        F.bool_or("accepted").alias("is_taken")
    )
    name_matches = checkpoint_lookup(semi_join(flags, files, ["file_name"]))
    return files.join(name_matches, ["file_name", "digest"], "left").fillna(
        {"is_taken": False}
    )


def apply_file_limit(routed: DataFrame, limit: int, count_skipped: bool) -> DataFrame:
    """Return the first ``limit`` files by name.

    Unless ``count_skipped`` is set, rejected files do not count toward the limit, so a backlog of
    them cannot starve valid files.
    """
    counted = routed if count_skipped else routed.filter("accepted")
    top_files = counted.select("file_name").orderBy("file_name").limit(limit)
    cutoff_name = top_files.agg(
        F.when(F.count("*") == limit, F.max("file_name"))
    ).scalar()
    return routed.filter(F.coalesce(F.col("file_name") <= cutoff_name, F.lit(True)))


def with_outcomes(routed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add ``status``, ``name_clash`` and a ``stored_name`` that avoids overwriting bronze files.

    Only the few colliding paths are joined back, which avoids shuffling file contents. The
    collision suffix is derived from listing metadata, so it is deterministic across task retries.
    """
    name = F.col("file_name")
    accepted = F.col("accepted")
    has_collision = F.col("file_path").isNotNull()
    path = F.concat("folder", F.lit("/"), name)
    target_paths = routed.select(path.alias("file_path"))
    collisions = checkpoint_lookup(bronze.select("file_path").intersect(target_paths))
    new_name = with_suffix(
        name, F.md5(F.concat(name, F.col("modified_at").cast("string")))
    )
    return routed.join(collisions, F.col("file_path") == path, "left").select(
        *routed.columns,
        F.when(accepted, "moved").otherwise("skipped").alias("status"),
        F.when(accepted, has_collision).alias("name_clash"),
        F.when(accepted, F.when(has_collision, new_name).otherwise(name)).alias(
            "stored_name"
        ),
    )


def to_journal_rows(outcomes: DataFrame) -> DataFrame:
    """Select each file's ingest outcome for the journal, excluding its content."""
    outcome_cols = ("status", "date_source", "folder", "name_clash", "stored_name")
    return outcomes.select(
        "file_name", *outcome_cols, "folder_date", "modified_at", "ingest_number"
    )


def to_bronze_rows(outcomes: DataFrame) -> DataFrame:
    """Project accepted files to the bronze schema."""
    return outcomes.filter("accepted").select(
        F.concat_ws("/", "folder", "stored_name").alias("file_path"),
        "folder_date",
        "modified_at",
        "content",
        F.col("file_name").alias("landing_name"),
        "ingest_number",
    )


def plan_landing_cleanup(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each landing file's cleanup ``action`` and minimum matching ``bronze_path``.

    The action is ``archive`` if bronze has the same content under the same name, with or without
    a collision suffix. It is ``keep_changed`` if only the name matches, and ``keep_new``
    otherwise. Digests are shuffled instead of file contents.
    """
    stored_name = F.substring_index("file_path", "/", -1)
    names = F.array(
        stored_name,
        F.regexp_replace(stored_name, _COLLISION_SUFFIX, ""),
        "landing_name",
    )
    bronze_by_name = bronze.select(
        "*", F.explode(F.array_distinct(names)).alias("file_name")
    )
    name_matches = (
        semi_join(
            bronze_by_name.select("file_name", "file_path", content_digest()),
            files,
            ["file_name"],
        )
        .groupBy("file_name", F.col("digest").alias("held_digest"))
        .agg(F.min("file_path").alias("file_path"))
    )
    path = F.min(F.when(F.col("digest") == F.col("held_digest"), F.col("file_path")))
    keep_action = F.when(F.count("file_path") > 0, "keep_changed").otherwise("keep_new")
    return (
        files.select(*LISTING_COLUMNS, content_digest())
        .join(name_matches, "file_name", "left")
        .groupBy(*LISTING_COLUMNS, "digest")
        .agg(
            F.nvl2(path, F.lit("archive"), keep_action).alias("action"),
            path.alias("bronze_path"),
        )
    )


def count_ingest_outcomes(routed: DataFrame) -> DataFrame:
    """Return a single row with the ``scanned``, ``moved`` and ``skipped`` file counts."""
    return routed.agg(
        F.count("*").alias("scanned"),
        F.count_if("accepted").alias("moved"),
        F.count_if(~F.col("accepted")).alias("skipped"),
    )


def preview_ingest(
    files: DataFrame, limit: int, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Route the first ``limit`` matching files by name and include their ``position``."""
    matching = files.filter(matches_glob(F.col("file_name"), pattern))
    return route(top_n_rows(matching, ["file_name"], limit), pattern)


def find_ineligible_files(
    files: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return landing files that cannot be ingested, each with the first applicable ``reason``."""
    content = F.col("content")
    reason = (
        F.when(~matches_glob(F.col("file_name"), pattern), "other_name")
        .when(F.col("is_json"), None)
        .when(content.isNull(), "unreadable")
        .when(content.rlike(r"^[ \t\r\n]*\z"), "empty")
        .otherwise("invalid_json")
    )
    size = F.octet_length(content).cast("bigint").alias("content_bytes")
    ineligible = with_file_date(files).filter(reason.isNotNull())
    return ineligible.select("file_name", "modified_at", size, reason.alias("reason"))
