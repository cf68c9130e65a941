"""Convert raw documents to token ids: filter, remove boilerplate, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return their input columns. See the operators' docstrings for the handling of nulls, empty
and long texts, ties, duplicate rows and empty tables. Extra columns pass through unchanged, even
if an operator adds a column with the same name.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.llm import quality
from tapelake.llm.frames import reliable_checkpoint
from tapelake.llm.line_dedup import drop_template_lines
from tapelake.llm.mixing import mix_sources
from tapelake.llm.near_dedup import drop_near_duplicates
from tapelake.llm.queries import MIX_SETTINGS, round_trip_with_digests, read_table
from tapelake.llm.words import WORD_PATTERN
from tapelake.session import new_scratch_path

_STAGE_COLUMNS = ("doc_id", "text", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty) or come from a bad source."""
    return _apply_preserving_columns(
        docs,
        lambda df: quality.evaluate_rules(quality.compute_quality_metrics(df)).filter(
            "kept"
        ),
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first line matching each recurring template, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those with no lines removed are unchanged.
    """

    def clean(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_removed_lines") == 0
        cleaned_df = drop_template_lines(df, keep_first=True)
        if "n_chars" in df.columns:
            new_length = F.length("text").cast(df.schema["n_chars"].dataType)
            length = F.when(is_unchanged, F.col("n_chars")).otherwise(new_length)
            cleaned_df = cleaned_df.withColumn("n_chars", length)
        return cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))

    return _apply_preserving_columns(docs, clean)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of documents sharing 80% of their five-word shingles."""
    return _apply_preserving_columns(docs, drop_near_duplicates)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the source mix in training order. Each document is sampled at most twice."""

    def mix(df: DataFrame) -> DataFrame:
        return reliable_checkpoint(mix_sources(df, **MIX_SETTINGS).documents()).orderBy(
            "position"
        )

    return _apply_preserving_columns(docs, mix)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    return round_trip_with_digests(docs).select(
        "doc_id", "source", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with pass-through columns temporarily renamed to avoid collisions."""
    temp_names = [
        name if name in _STAGE_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
