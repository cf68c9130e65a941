"""Rule-based quality filtering for documents and the hosts they come from.

A host with mostly low-quality content is rejected along with all its documents, including those
that pass the rules. Its failure rate is first shrunk towards the mean across hosts using a beta
prior fitted to the corpus, so that a small host is not rejected for a few bad documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.llm import tasks
from tapelake.llm.frames import reliable_checkpoint, with_struct_fields
from tapelake.llm.words import word_byte_mask, mix64, window_hashes, word_hashes
from tapelake.operators.hot_keys import unique_column_name, join_lookup

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
# Minimum and maximum strength of the prior, as document pseudo-counts.
_PRIOR_STRENGTHS = (5.0, 1000.0)


@dataclass(frozen=True)
class Rules:
    """Quality thresholds for documents and their hosts."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    mean_word_lengths: tuple[float, float] = (2.0, 30.0)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure predicates for the length and repetition rules, keyed by rule name."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return every rule's failure predicate on the metric columns, keyed by rule name."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_lengths
        max_dup_lines = self.max_duplicate_line_share * F.col("n_lines")
        return self.base_failures() | {
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines") > max_dup_lines,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def compute_quality_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the metric columns used by the quality rules, computed over each full text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences
    of ``#*$%&|<>``), ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line)
    and ``n_repeat_words`` (words covered by a repeated 5-gram). All are 0 for a null or empty text.
    Existing columns with the same names are overwritten.
    """
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    schema = ", ".join(f"{name} long" for name in metric_names)
    metrics_udf = tasks.make_arrow_udf(docs.sparkSession, _compute_text_counts, schema)
    return with_struct_fields(
        repartition_if_small(docs), metrics_udf(tasks.to_utf8(text_column))
    )


def evaluate_rules(
    metrics: DataFrame,
    rules: Rules = Rules(),
    id_column: str = "doc_id",
    host_column: str = "source",
) -> DataFrame:
    """Apply ``rules`` to the output of ``compute_quality_metrics`` and add the result columns.

    ``failed_rules`` lists the rules that a document fails, and ``base_failed`` is true if it is too
    short or repetitive. ``host_failure_rate`` and ``host_rejected`` come from ``evaluate_hosts``. A
    document is ``kept`` if it passes every rule and its host is not rejected. A value exactly at a
    threshold passes. Existing columns with the same names are overwritten.

    Documents with a null host skip the host check. Duplicate rows count separately, and empty input
    gives an empty result. Ids may be null and are only used to spread a skewed host across tasks.
    ``metrics`` is scanned twice, which avoids shuffling any text as long as the host table is small
    enough to broadcast.
    """
    host_key = unique_column_name(metrics, "host")
    result_column = unique_column_name(metrics, "verdict")
    evaluated = metrics.withColumns(
        {
            host_key: F.col(host_column),
            "base_failed": F.size(_failed_rule_names(rules.base_failures())) > 0,
            "failed_rules": _failed_rule_names(rules.failures()),
        }
    )
    has_failures = F.size("failed_rules") > 0
    hosts = evaluate_hosts(
        evaluated.select(host_key, has_failures), rules.max_host_failure_rate
    ).select(
        F.col("host").alias(host_key),
        F.struct("failure_rate", "rejected").alias(result_column),
    )
    host_rejected = F.coalesce(F.col(result_column)["rejected"], F.lit(False))
    output_columns = {
        "host_failure_rate": F.col(result_column)["failure_rate"],
        "host_rejected": host_rejected,
        "kept": ~has_failures & ~host_rejected,
    }
    joined = join_lookup(evaluated, hosts, [host_key], [id_column], "left")
    return joined.withColumns(output_columns).drop(host_key, result_column)


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return ``documents``, ``failures``, ``failure_rate`` and ``rejected`` per non-null ``host``.

    ``outcomes`` holds each document's host and failure flag. ``failure_rate`` is the posterior
    mean. A host is rejected if both that and its observed rate exceed ``max_failure_rate``.
    """
    hosts = reliable_checkpoint(
        outcomes.toDF("host", "failed")
        .filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    mean, strength = _fit_beta_prior(hosts)
    posterior_mean = (F.col("failures") + mean * strength) / (
        F.col("documents") + strength
    )
    is_rejected = (
        F.least(posterior_mean, F.col("failures") / F.col("documents"))
        > max_failure_rate
    )
    return hosts.withColumns({"failure_rate": posterior_mean, "rejected": is_rejected})


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate a beta prior's mean and strength from host failure rates (method of moments)."""
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = hosts.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTHS
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_strength
    # Intraclass correlation: the between-host variance not explained by sampling noise.
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def _failed_rule_names(predicates: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in predicates.items()))
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    data, offsets = tasks.flatten_bytes(texts)
    hashes, word_offsets = word_hashes(data, offsets)
    n_symbols, n_lines, n_dup_lines = np.array(
        [_line_counts(text) for text in texts.to_pylist()]
    ).T
    return tasks.struct_array(
        n_words=np.diff(word_offsets),
        word_chars=tasks.segment_sums(
            word_byte_mask(data) & (data & 0xC0 != 0x80), offsets
        ),
        n_symbols=n_symbols,
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=tasks.segment_sums(
            _repeated_word_mask(hashes, word_offsets), word_offsets
        ),
    )


def _line_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return n_symbols, len(lines), len(lines) - len(set(lines))


def _repeated_word_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    ngram_counts = np.maximum(np.diff(offsets) - _WINDOW_WORDS + 1, 0)
    starts = tasks.concat_ranges(offsets[:-1], ngram_counts)
    text_salts = np.repeat(
        mix64(np.arange(len(ngram_counts), dtype=np.uint64)), ngram_counts
    )
    ngram_hashes = window_hashes(hashes, _WINDOW_WORDS)[starts] + text_salts
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    mask = np.zeros(len(hashes), bool)
    for shift in range(_WINDOW_WORDS):
        mask[repeat_starts + shift] = True
    return mask
