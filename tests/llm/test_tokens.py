"""Tests for token counts and IDs against Hugging Face tokenizers and tiktoken."""

import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapelake.llm import byte_bpe
from tapelake.llm.pieces import PRETOKENIZE_PATTERN, vocabulary_path
from tapelake.llm.queries import RANKS_FILE, TOKENIZER_FILE
from tapelake.llm.token_counts import MergeCounter, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, collect_column, documents, generate_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.!sd1é日",
    "'ll",
    "'re",
    "  ",
    "word",
    "\U000323b0",
]
FRAGMENTS += ["<|endoftext|>", "<|", "—"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)
LONG_TEXTS = [generate_text(1, 20_000) * 20, generate_text(2, 3000).replace(" ", "")]
LONG_TEXTS += ["a" * 5001, " " * 999, "-" * 999]


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def counters():
    path = vocabulary_path(TOKENIZER_FILE)
    counter = MergeCounter.from_file(path)
    reference_tokenizer = Tokenizer.from_file(path)
    return counter, lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    ranks = byte_bpe.read_ranks(vocabulary_path(request.param))
    return byte_bpe.Encoder(ranks), make_tiktoken_encoding(ranks).encode_ordinary


@settings(database=None, deadline=None, max_examples=400)
@given(TEXTS)
def test_token_counts_match_reference(counters, texts):
    counter, reference_count = counters
    assert counter.count_texts(pa.array(texts, pa.binary())).tolist() == list(
        map(reference_count, texts)
    )


@settings(database=None, deadline=None, max_examples=400)
@given(TEXTS)
def test_token_ids_match_reference(encoders, texts):
    encoder, reference_encode = encoders
    assert encoder.encode_texts(pa.array(texts, pa.binary())).tolist() == list(
        map(reference_encode, texts)
    )


def test_token_ids_match_reference_where_greedy_matching_fails(encoders):
    encoder, reference_encode = encoders
    rng = random.Random(3)
    for alphabet in ("ab", "aeinrst", "01", "-=*.", "аео"):
        for _ in range(300):
            piece = "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
            assert encoder.encode_piece(piece.encode()) == reference_encode(piece)


def test_count_tokens_handles_edge_cases_long_texts_and_duplicates(spark, counters):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, "a <|endoftext|> b"]
    docs = documents(spark, texts).withColumn("n_tokens", F.lit("mine"))
    result = count_tokens(docs.union(docs), vocabulary_path(TOKENIZER_FILE))
    expected = [
        (i, len((t or "").encode()), counters[1](t)) for i, t in enumerate(texts)
    ]
    assert sorted(result.select("doc_id", "n_bytes", "n_tokens").collect()) == sorted(
        expected * 2
    )


def test_encode_matches_tiktoken_and_round_trips(spark):
    path = vocabulary_path(RANKS_FILE)
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, "one", "<|endoftext|>"]
    reference_encoder = make_tiktoken_encoding(byte_bpe.read_ranks(path))
    encoded = byte_bpe.encode(
        documents(spark, texts).withColumn("token_ids", F.lit(0)), path
    )
    assert collect_column(encoded, "token_ids") == [
        reference_encoder.encode_ordinary(text or "") for text in texts
    ]
    assert collect_column(byte_bpe.decode(encoded, path), "decoded") == [
        (t or "").encode() for t in texts
    ]


def test_unknown_ids_decode_to_null(spark):
    rows = list(enumerate([[64], None, [], [64, 50256], [-1], [None], [10**9], [127]]))
    sequences = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = byte_bpe.decode(sequences, vocabulary_path(RANKS_FILE))
    assert collect_column(decoded, "decoded") == [
        b"a",
        b"",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    ranks_path = vocabulary_path(RANKS_FILE)
    assert count_tokens(docs, vocabulary_path(TOKENIZER_FILE)).collect() == []
    assert (
        byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect() == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeCounter.from_file(vocabulary_path("word_bpe_49k.json"))
