"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapelake.llm import mixed_buckets
from tapelake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tapelake.llm.setsketch import SetSketch
from tapelake.llm.tasks import lengths_to_offsets
from tests.llm import support
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    connected_component_labels,
)


def shingles(text):
    words = support.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_similar_pairs(texts, threshold_percent):
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def make_near_duplicate_texts():
    """Generate exact duplicates, edited variants, a transitive chain and texts sharing a passage."""
    base = generate_text(1, 200)
    passage = generate_text(2, 120)
    chain = generate_text(3, 400).split()
    texts = [replace_words(base, seed, 1 + seed % 8) for seed in range(150)] + [
        base
    ] * 60
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{passage} {generate_text(100 + seed, 5 + seed)}" for seed in range(80)]
    return [
        *texts,
        base.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two  words",
        "two words more",
    ]


def compute_sketches(sketch, sets):
    elements = np.concatenate(sets).astype(np.uint64)
    return sketch.registers(
        elements, lengths_to_offsets([len(element_set) for element_set in sets])
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, percent):
    texts = make_near_duplicate_texts()
    actual = sorted(
        find_near_duplicate_groups(documents(spark, texts), percent / 100).collect()
    )
    components = connected_component_labels(
        len(texts), brute_force_similar_pairs(texts, percent)
    )
    assert actual == [
        (doc_id, len(shingles(text)), component, doc_id == component)
        for doc_id, (text, component) in enumerate(zip(texts, components))
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words_a = generate_text(4, 104).split()
    words_b = generate_text(5, 104).split()
    long_text = generate_text(6, 200_000)
    texts = [
        " ".join(words) for words in (words_a, words_a[:89], words_b, words_b[:88])
    ]
    texts += [
        long_text,
        f"{long_text} {generate_text(7, 60_000)}",
        f"{generate_text(8, 50)} {long_text}",
    ]
    groups = find_near_duplicate_groups(documents(spark, texts), 0.85)
    assert support.collect_column(groups, "component_id") == [0, 0, 2, 3, 4, 5, 4]


def find_candidate_pairs(spark, texts):
    rows = [(i, i, len(shingles(text)), text.encode()) for i, text in enumerate(texts)]
    members = spark.createDataFrame(
        rows, "node long, component long, size long, text binary"
    )
    candidates = mixed_buckets.find_cross_group_candidates(members, 0.85, 5).collect()
    return {tuple(sorted(pair)) for pair in candidates}


def test_mixed_buckets_preserve_components_and_prune_shared_passage_pairs(spark):
    passage = generate_text(9, 150)
    texts = make_near_duplicate_texts()[:260] + [
        f"{passage} {generate_text(900 + n, 20)}" for n in range(100)
    ]
    candidates = find_candidate_pairs(spark, texts)
    true_pairs = brute_force_similar_pairs(texts, 85)
    assert connected_component_labels(
        360, candidates & true_pairs
    ) == connected_component_labels(360, true_pairs)
    assert max(max(pair) for pair in candidates) < 260


def test_candidate_count_is_bounded_for_variants_without_original(spark, monkeypatch):
    monkeypatch.setattr(mixed_buckets, "_TILE_SHINGLES", 40_000)
    texts = [replace_words(generate_text(11, 300), seed, 3) for seed in range(500)]
    candidates = find_candidate_pairs(spark, texts)
    true_pairs = brute_force_similar_pairs(texts, 85)
    assert connected_component_labels(
        500, candidates & true_pairs
    ) == connected_component_labels(500, true_pairs)
    assert len(true_pairs) > 100 and len(candidates) < 8 * len(texts)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = generate_text(10, 40)
    rows = [(None, text), (5, text), (5, text), (7, text), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).select(
        F.lit("mine").alias("kept"), "*"
    )
    groups = find_near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [(row.component_id, row.kept) for row in groups] == [
        *[(None, True), (5, True), (5, True)],
        *[(5, False), (8, True), (8, True)],
    ]
    deduplicated = drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert deduplicated == [("mine", None, text), ("mine", 5, text), ("mine", 8, None)]


def test_duplicate_ids_keep_one_row_per_distinct_text(spark):
    rows = [(1, "one"), (1, "other"), (2, "alone"), (None, "first"), (None, "second")]
    docs = spark.createDataFrame([*rows, rows[0], rows[3]], DOCUMENT_SCHEMA)
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(rows)


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated = drop_near_duplicates(
        documents(spark, [generate_text(seed % 8, 30) for seed in range(10)])
    )
    assert (
        "Exchange hash"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
    assert support.collect_column(deduplicated, "doc_id") == list(range(8))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_union_sketch_equals_elementwise_max_of_sketches():
    sets = [np.arange(3), np.arange(2, 5000), np.arange(5000), np.arange(0)]
    small, large, union, empty = compute_sketches(SetSketch(0.8), sets)
    assert (np.maximum(small, large) == union).all() and small.all() and not empty.any()


@pytest.mark.parametrize("common", [100, 400, 850, 980])
def test_joint_jaccard_estimate_is_unbiased(common):
    sketch = SetSketch(0.85)
    size = (1000 + common) // 2
    meets_threshold = common >= 850
    starts = np.arange(200) * 1000
    left = compute_sketches(sketch, [start + np.arange(size) for start in starts])
    right = compute_sketches(
        sketch, [start + np.arange(1000 - size, 1000) for start in starts]
    )
    estimates, is_candidate = sketch.compare(
        left, right, np.full(200, size), np.full(200, size)
    )
    assert (
        estimates.mean() == pytest.approx(common / 1000, abs=0.01)
        and estimates.std() < 0.045
    )
    assert (is_candidate == meets_threshold).all()
    assert (sketch.band_keys(left) == sketch.band_keys(right)).any(
        axis=1
    ).all() == meets_threshold
