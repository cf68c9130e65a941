"""Tests for the named queries on the sample tables against independently computed results."""

import html
import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapelake.llm import queries
from tapelake.llm.byte_bpe import read_ranks
from tapelake.llm.html_extraction import extract_main_text, learn_weights
from tapelake.llm.pieces import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    replace_words,
    generate_text,
    split_words,
)
from tests.llm.test_quality import plain_counts
from tests.llm.test_substring_dedup import remove_repeated_substrings
from tests.llm.test_tokens import make_tiktoken_encoding
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [
    queries.minhash_near_dedup,
    queries.embedding_near_dedup,
    queries.host_quality_rules,
]


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory):
    """Write synthetic data the samples lack: low-quality sources, edge cases and similar vectors."""
    data_dir, rows = tmp_path_factory.mktemp("uneven"), [
        (None, text) for text in EDGE_CASE_TEXTS * 2
    ]
    for source, n_passing, n_failing in [
        ("press", 60, 2),
        ("blog", 30, 9),
        ("farm", 4, 36),
        ("new", 1, 1),
    ]:
        rows += [
            (source, replace_words(generate_text(n % 20, 150), len(rows) + n, n % 3))
            for n in range(n_passing)
        ]
        rows += [(source, "buy now " * (n + 1)) for n in range(n_failing)]
    docs = [
        dict(doc_id=i, source=source, text=text)
        for i, (source, text) in enumerate(rows)
    ]
    vectors = np.random.default_rng(0).standard_normal((200, 5)).tolist()
    vectors += [
        None,
        [0.0] * 5,
        [None, *vectors[0][1:]],
        [math.nan] * 5,
        vectors[0],
    ] * 2
    embeddings = {"vec_id": range(len(vectors)), "embedding": vectors}
    pq.write_table(pa.Table.from_pylist(docs), data_dir / "documents.parquet")
    pq.write_table(pa.table(embeddings), data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return sorted(queries.read_table(spark, sample_dir, "documents").collect())


def expected_article_text(page_html: str) -> str:
    parts = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    blocks = (
        " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
    )
    return "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize("tables", ["sample_dir", "uneven_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(queries.read_reference_sql(query.__name__)).fetchall()
    assert_same_rows(query(spark, data_dir).collect(), expected)


def test_rejects_only_low_quality_source(spark, uneven_dir):
    rejected = queries.host_quality_rules(spark, uneven_dir).filter("host_rejected")
    actual = rejected.join(
        queries.read_table(spark, uneven_dir, "documents"), "doc_id"
    ).collect()
    assert Counter((row.source, row.kept) for row in actual) == {("farm", False): 40}


def test_html_main_text(spark, sample_dir):
    pages = sorted(queries.read_table(spark, sample_dir, "pages").collect())
    expected = [
        (
            *page[:2],
            expected_article_text(page.html),
            len(expected_article_text(page.html)),
        )
        for page in pages
    ]
    assert sorted(queries.html_main_text(spark, sample_dir).collect()) == expected


def test_weights_generalize_to_held_out_pages_without_semantic_tags(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")
    semantic_tag_pattern = '(?<=<)(/?)(article|nav|footer|div class="ad")'
    stripped_pages = pages.withColumn(
        "bare", F.regexp_replace("html", semantic_tag_pattern, "$1div")
    )
    weights = learn_weights(pages.filter("page_id % 2 = 0"))
    extracted = extract_main_text(
        stripped_pages.filter("page_id % 2 = 1"), weights, "bare"
    ).collect()
    actual = Counter(
        (row.page_id, word) for row in extracted for word in row.text.split()
    )
    expected = Counter(
        (row.page_id, word)
        for row in extracted
        for word in expected_article_text(row.html).split()
    )
    assert (actual & expected).total() > 0.99 * (actual | expected).total()


def test_template_line_dedup(spark, sample_dir, docs):
    doc_freq = Counter(
        line for doc in docs for line in set(doc.text.split("\n")) if split_words(line)
    )
    output_texts = collect_column(
        queries.template_line_dedup(spark, sample_dir), "text"
    )
    output_lines = {line for text in output_texts for line in text.split("\n")}
    rare_lines = {line for line, count in doc_freq.items() if count < 5}
    assert (
        len(rare_lines) < len(doc_freq) and output_lines & doc_freq.keys() <= rare_lines
    )
    assert len(rare_lines & output_lines) > 0.995 * len(rare_lines)
    passages = {
        line
        for line in rare_lines
        if doc_freq[line] > 1 and len(split_words(line)) > 50
    }
    output_doc_freq = Counter(
        line for text in output_texts for line in passages & set(text.split("\n"))
    )
    assert set(output_doc_freq.values()) == {1}


def test_suffix_array_dedup(spark, tiny_dir):
    docs = sorted(queries.read_table(spark, tiny_dir, "documents").collect())
    reference_results = zip(
        docs, remove_repeated_substrings([doc.text for doc in docs], 400)
    )
    assert sorted(queries.suffix_array_dedup(spark, tiny_dir).collect()) == [
        (
            doc.doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in reference_results
        for n_bytes in [len(doc.text.encode())]
    ]


def test_token_counts(spark, sample_dir, docs):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    counts = [
        len(reference_tokenizer.encode(doc.text, add_special_tokens=False))
        for doc in docs
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == [
        (doc.doc_id, len(doc.text.encode()), count, count > 1024)
        for doc, count in zip(docs, counts)
    ]


def test_host_quality_rules(spark, sample_dir, docs):
    result = queries.host_quality_rules(spark, sample_dir)
    assert [row[1:6] for row in sorted(result.collect())] == [
        plain_counts(doc.text) for doc in docs
    ]
    labelled = result.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    is_correct = [
        row.kept == bool(row.quality)
        for row in labelled.collect()
        if not row.base_failed
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_language_identification_on_held_out_documents(spark, sample_dir, docs):
    predictions = sorted(queries.language_identification(spark, sample_dir).collect())
    assert [row.held_out for row in predictions] == [
        crc32(b"%d" % doc.doc_id) % 4 == 2 for doc in docs
    ]
    is_correct = [
        row.lang_pred == doc.lang for row, doc in zip(predictions, docs) if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_byte_bpe_round_trip(spark, sample_dir, docs):
    reference_encoder = make_tiktoken_encoding(
        read_ranks(vocabulary_path(queries.RANKS_FILE))
    )
    assert sorted(queries.byte_bpe_round_trip(spark, sample_dir).collect()) == [
        (
            doc.doc_id,
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in (serialized_ids, doc.text)),
        )
        for doc in docs
        for token_ids in [reference_encoder.encode_ordinary(doc.text)]
        for serialized_ids in [" ".join(map(str, token_ids))]
    ]


def test_source_mixing(spark, sample_dir, docs):
    actual = sorted(queries.source_mixing(spark, sample_dir).collect())
    rows_by_source = defaultdict(list)
    assert [row["size"] for row in actual] == [
        len(split_words(doc.text)) for doc in docs
    ]
    for row, doc in zip(actual, docs):
        rows_by_source[doc.source].append(row)
    budget = 1.5 * sum(row["size"] for row in actual)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        budget
    )
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row["size"] for row in rows)
        max_doc_size = max(row["size"] for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max_doc_size
