"""Queries that run the corpus operators with production settings on a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns digests in place of large output values.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.llm import byte_bpe, html_extraction, language_id, mixing, quality
from tapelake.llm.embedding_dedup import find_near_duplicate_vectors
from tapelake.llm.frames import reliable_checkpoint
from tapelake.llm.line_dedup import drop_template_lines
from tapelake.llm.near_dedup import find_near_duplicate_groups
from tapelake.llm.pieces import vocabulary_path
from tapelake.llm.substring_dedup import remove_duplicate_substrings
from tapelake.llm.token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024
MIX_SETTINGS = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and group at a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that mark up their article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.learn_weights(pages)
    )
    length = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", length.alias("n_chars"))


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents, and duplicate long lines."""
    cleaned = drop_template_lines(
        read_table(spark, data_dir, "documents"), passage_tokens=50
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return per-document statistics."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.stop - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (n_removed + F.octet_length("kept_bytes")).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(docs, vocabulary_path(TOKENIZER_FILE))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and document and host filter results."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return quality.evaluate_rules(
        reliable_checkpoint(quality.compute_quality_metrics(docs).drop("text"))
    ).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "host_failure_rate", "host_rejected"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = language_id.train(docs.filter(~F.col("held_out")))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = round_trip_with_digests(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), **MIX_SETTINGS
    ).report()


def round_trip_with_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``, adding ``n_tokens`` and digests of the ids and decoded bytes."""
    return byte_bpe.round_trip(docs, vocabulary_path(RANKS_FILE)).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(_join_token_ids(F.col("token_ids")), 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read a query's DuckDB reference implementation from ``sql/<name>.sql``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _join_token_ids(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), " ")
