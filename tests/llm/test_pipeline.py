"""Tests for the corpus pipeline, per stage and end to end."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, replace_words, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    bodies = [generate_text(seed, 150) for seed in range(12)]
    footer = "\nPrinted on page {} of the archive"
    texts = [text + footer.format(i) for i, text in enumerate(bodies)]
    texts += [
        replace_words(bodies[3], 0, 1),
        bodies[4],
        *[bodies[5]] * 6,
        "too short",
        None,
        "spam " * 50,
    ]
    rows = [
        (i, text, "en", f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    stage_outputs = []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(sorted(docs.collect()))
    filtered, cleaned, deduplicated, mixed, encoded = stage_outputs

    assert [row.doc_id for row in filtered] == list(range(20))
    assert [row.text for row in cleaned] == [texts[0], *bodies[1:], *texts[12:14]]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert deduplicated == cleaned[:12]
    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    assert [row.decoded_sha256 for row in encoded] == [
        sha256(row.text.encode()).hexdigest() for row in mixed
    ]
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == encoded


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, name, stage):
    extra_columns = ["kept", "position", "n_lines", "token_ids", "component_id", "a.b"]
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 40), generate_text(2, 50_000)]
    rows = [
        (i or None, text, None, None, None, *extra_columns)
        for i, text in enumerate(texts)
    ] * 2
    docs = spark.createDataFrame(
        rows, ", ".join([SCHEMA, *(f"`{column}` string" for column in extra_columns)])
    )
    result = stage(spark, docs, "")
    if name == "byte_bpe":
        assert len(result.collect()) == len(rows)
    else:
        assert result.dtypes == docs.dtypes
        assert {row[5:] for row in result.collect()} == {(*extra_columns,)}


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
