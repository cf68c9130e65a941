"""Tests for source mixing: per-source token targets, sampling and output order."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tapelake.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string"


def make_corpus(spark, words_by_source):
    """Create documents of up to 20 words that sum to each source's word count."""
    rng, rows = random.Random(0), []
    for source, remaining in words_by_source.items():
        while remaining:
            size = min(remaining, rng.randint(1, 20))
            rows.append((len(rows), source, "w " * size))
            remaining -= size
    return spark.createDataFrame(rows, SCHEMA)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # In code point order, B, a, b, é and null get weights 3, 1, 2, 3 and 1. B hits its epoch cap, then b, then é.
    docs_df = make_corpus(
        spark, {"B": 300, "a": 4000, "b": 1700, "é": 3500, None: 1500}
    )
    report = mix_sources(docs_df, (3, 1, 2), 1.5, 2).report().collect()
    targets = {row.source: row.target for row in report}
    assert targets == pytest.approx(
        {"B": 600, "a": 2750, "b": 3400, "é": 7000, None: 2750}
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        epoch_counts = {row.taken / row["size"] for row in source_rows}
        assert abs(sum(row.taken for row in source_rows) - target) < 20
        assert epoch_counts <= {0, 1} or epoch_counts <= {1, 2}
    assert sum(row.taken for row in report) <= 16_500
    repartitioned_report_df = mix_sources(
        docs_df.repartition(3), (3, 1, 2), 1.5, 2
    ).report()
    assert sorted(repartitioned_report_df.collect(), key=str) == sorted(report, key=str)


def test_every_prefix_of_mix_respects_source_weights(spark):
    docs_df = make_corpus(spark, {"a": 6000, "b": 3000, "unwanted": 1000})
    mixed_rows = (
        mix_sources(docs_df, {"a": 1, "b": 3}, 0.6, 2)
        .documents()
        .orderBy("position")
        .collect()
    )
    sizes = [len(row.text) // 2 for row in mixed_rows]
    assert [row.position for row in mixed_rows] == [0, *accumulate(sizes)][:-1]
    assert 5960 < sum(sizes) <= 6000 and {row.source for row in mixed_rows} == {
        "a",
        "b",
    }
    tokens_by_source = Counter()
    for row, size in zip(mixed_rows, sizes):
        tokens_by_source[row.source] += size
        assert abs(tokens_by_source["a"] - tokens_by_source.total() / 4) <= 20
    source_a_ids = [row.doc_id for row in mixed_rows if row.source == "a"]
    assert source_a_ids != sorted(source_a_ids)


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", "z " * 100_000)]
    rows += [(2, "a", None), (3, "b", "")]
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("size", "queue", "found", "position")}
    )
    mix = mix_sources(docs_df, (1,), budget_share=5, max_epochs=2)
    sampled_token_counts = (
        mix.report().orderBy("doc_id").select("doc_id", "taken").collect()
    )
    assert sampled_token_counts == [(None, 200_000), (1, 4), (1, 4), (2, 0), (3, 0)]
    assert Counter((row.doc_id, row.queue) for row in mix.documents().collect()) == {
        (1, "mine"): 4,
        (None, "mine"): 2,
    }


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(spark.createDataFrame([], SCHEMA), (3, 1, 2))
    assert mix.report().collect() == mix.documents().collect() == []
