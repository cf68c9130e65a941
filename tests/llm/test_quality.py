"""Tests for quality metrics and the document- and host-level quality rules."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapelake.llm import quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def evaluate_quality(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    colliding_columns = {
        name: F.lit("mine") for name in ("host", "verdict", "salt", "kept", "n_words")
    }
    return quality.evaluate_rules(
        quality.compute_quality_metrics(docs.withColumns(colliding_columns))
    )


def test_quality_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "d e a b c d e",
        "a b c d e",
        "a a a a a a",
        "<#> $5 & 7% *|*",
    ]
    texts += [
        "x\nx\nx \n \n \nx\r\nx",
        f"{generate_text(1, 400_000)} {generate_text(1, 7)}",
    ]
    actual = (
        quality.compute_quality_metrics(documents(spark, texts))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
        .collect()
    )
    assert actual == list(map(plain_counts, texts))


def test_rules_at_threshold_boundaries(spark):
    # Synthetic data: each text is at or just past the threshold of one rule.
    cases = {
        generate_text(1, 10): [],
        generate_text(1, 9): ["too_short"],
        None: ["too_short"],
        f"{generate_text(2, 45)} {generate_text(2, 5)}": [],
        f"{generate_text(2, 44)} {generate_text(2, 5)}": ["repetitive"],
        generate_text(3, 20) + "#" * 5: [],
        generate_text(3, 20) + "#" * 6: ["symbols"],
        generate_text(4, 40) + "\nok" * 4: ["duplicate_lines"],
        " ".join("abcdefghijkl"): ["word_length"],
    }
    result = evaluate_quality(spark, [(i, None, text) for i, text in enumerate(cases)])
    assert collect_column(result, "failed_rules") == list(cases.values())
    assert collect_column(result, "kept") == [
        not failed_rules for failed_rules in cases.values()
    ]
    assert collect_column(result.filter("base_failed"), "doc_id") == [1, 2, 4]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_rejects_spam_host_but_keeps_small_sample_host(spark, broadcast_bytes):
    hosts = {f"host{i}": (36, 4) for i in range(30)}
    hosts |= {"spam": (10, 90), "unlucky": (1, 2), None: (2, 30)}
    rows = [
        (None, host, text)
        for host, (n_passing, n_failing) in hosts.items()
        for text in [generate_text(5, 30)] * n_passing + ["junk"] * n_failing
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        actual = evaluate_quality(spark, rows).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    kept_counts = Counter(row.source for row in actual if row.kept)
    assert len(actual) == len(rows) and {(row.host, row.salt) for row in actual} == {
        ("mine", "mine")
    }
    assert kept_counts == {
        host: n_passing for host, (n_passing, _) in hosts.items() if host != "spam"
    }
    failure_rates = {row.source: row.host_failure_rate for row in actual}
    assert failure_rates[None] is None
    assert (
        0.1
        < failure_rates["host0"]
        < failure_rates["unlucky"]
        < 0.5
        < failure_rates["spam"]
        < 0.9
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(spark, []).collect() == []
