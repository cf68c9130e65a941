"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapelake.llm.substring_dedup import remove_duplicate_substrings
from tapelake.llm.suffix_array import build_permuted_lcp, build_suffix_array
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
)


def assert_sorted_suffixes(text: bytes):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_permuted_lcp(data, suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


def remove_repeated_substrings(texts, width):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + width] for t in encoded for i in range(len(t) - width + 1)
    )
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_dedup_matches_reference(spark, texts, width, **options):
    actual = sorted(
        remove_duplicate_substrings(documents(spark, texts), width, **options)
        .drop("text")
        .collect()
    )
    assert [row[1:] for row in actual] == list(remove_repeated_substrings(texts, width))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"abab", b"\xff", b"a" * 70]), min_size=1
    )
)
def test_suffix_array_of_short_strings(parts):
    assert_sorted_suffixes(b"".join(parts))


def test_suffix_array_of_long_random_periodic_and_fibonacci_strings():
    previous, current = b"a", b"ab"
    while len(current) < 1500:
        previous, current = current, current + previous
    for text in (
        random.Random(0).randbytes(6000),
        generate_text(1, 900).encode(),
        current,
        b"ab" * 500,
    ):
        assert_sorted_suffixes(text)


@pytest.mark.parametrize("shard_bytes", [2**20, 5000])
def test_handles_duplicates_variants_shared_passages_and_edge_cases(spark, shard_bytes):
    base = generate_text(1, 400)
    passage = generate_text(2, 80)
    line = generate_text(3, 35)
    texts = [base] * 20 + [
        replace_words(base, seed % 35, 1 + seed % 5) for seed in range(50)
    ]
    texts += [
        f"{generate_text(seed, 70)} {passage} {generate_text(seed + 100, 60)}"
        for seed in range(100, 160)
    ]
    texts += [
        f"{generate_text(seed // 2, 50)} {line} {generate_text(seed, 70)}"
        for seed in range(400, 460)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(4, 70)} between {generate_text(4, 70)}",
        generate_text(5, 20) * 5,
    ]
    assert_dedup_matches_reference(spark, texts, 400, shard_bytes=shard_bytes)


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    text_a, text_b, text_c = (
        random.Random(seed).randbytes(300).hex() for seed in range(3)
    )
    texts = [
        f"<{text_a[:400]}>",
        f"[{text_a[:400]}]",
        f"<{text_b[:399]}>",
        f"[{text_b[:399]}]",
    ]
    assert_dedup_matches_reference(
        spark, [*texts, text_c[:300], text_c[300:], text_c, "y" * 400, "z" * 401], 400
    )


def test_finds_matches_across_chunk_boundaries_in_long_texts(spark):
    long_text = generate_text(6, 20_000)
    assert_dedup_matches_reference(
        spark,
        [
            long_text,
            long_text[29_000:31_500],
            replace_words(long_text, 1, 40),
            "ab" * 50_000,
        ],
        400,
    )


@pytest.mark.parametrize("width", [1, 9])
def test_short_windows_over_a_small_alphabet(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("abé", k=rng.randrange(60))) for _ in range(40)]
    assert_dedup_matches_reference(spark, [*texts, "q"], width, shard_bytes=60)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text_a = generate_text(7, 90)
    text_b = generate_text(8, 90)
    text_c = generate_text(9, 90)
    rows = [(1, text_a), (1, text_a), (1, text_b), (None, text_c), (None, "short")]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("doc", "found", "result", "kept_bytes")}
    )
    actual = remove_duplicate_substrings(docs).collect()
    output_texts = sorted(row.kept_bytes.decode() for row in actual)
    assert output_texts == sorted(["", "", text_b, text_c, "short"])
    assert {(row.doc, row.found, row.result) for row in actual} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
