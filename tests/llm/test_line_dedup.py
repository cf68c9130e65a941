"""Tests for detecting and removing template lines that repeat across documents."""

import pytest
from pyspark.sql import functions as F

from tapelake.llm.line_dedup import drop_template_lines
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    replace_words,
    generate_text,
)

NAMES = ["ada", "ben", "cleo", "dev", "eli", "fay"]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_drops_template_lines_and_preserves_similar_content(spark, broadcast_bytes):
    passage = generate_text(1, 60)
    texts = []
    expected = []
    # Synthetic input: boilerplate with variable fields, interleaved with content lines.
    for i, name in enumerate(NAMES):
        keep_by_line = {
            f"Page {i} of {i + 7}": False,
            generate_text(10 + i, 30): True,
            "": True,
            f"This story was filed by {name} for the desk": False,
            f"This story {generate_text(20 + i, 7)}": True,
            f"Write to {name}@example.com or see https://example.com/{name}": False,
            f"{i} {i * 7} {i * 11}": True,
            f"Thank you {name}": True,
            replace_words(passage, 3 * i, 1) if i else passage: False,
            " " * i + "All  rights\treserved.\r": False,
            "Only four documents say this" if i < 4 else " ": True,
        }
        texts.append("\n".join(keep_by_line))
        expected.append("\n".join(line for line, keep in keep_by_line.items() if keep))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        actual = sorted(
            drop_template_lines(documents(spark, texts + EDGE_CASE_TEXTS)).collect()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [row.text for row in actual] == expected + EDGE_CASE_TEXTS
    assert [row[2:] for row in actual[:8]] == [(11, 5)] * 6 + [(0, 0), (1, 0)]


def test_keep_first_preserves_first_template_occurrence(spark):
    texts = ["same line\nsame line"] * 5 + ["own\nown\nown\nown\nown\nown"]
    docs_df = documents(spark, texts)
    assert collect_column(drop_template_lines(docs_df), "text") == [""] * 5 + texts[5:]
    cleaned_df = drop_template_lines(docs_df, keep_first=True)
    assert collect_column(cleaned_df, "text") == ["same line"] + [""] * 4 + texts[5:]


def test_deduplicates_long_passage_shared_by_only_two_documents(spark):
    passage = generate_text(1, 51)
    short_passage = generate_text(2, 50)
    single_doc_passage = generate_text(3, 60)
    boilerplate = generate_text(4, 60)
    texts = [
        f"{passage}\n{short_passage}",
        f"{short_passage}\n {passage}\nend",
        f"{single_doc_passage}\n{single_doc_passage}",
    ]
    docs_df = documents(spark, [*texts, *[boilerplate] * 5, *EDGE_CASE_TEXTS])
    assert collect_column(drop_template_lines(docs_df), "text")[:3] == texts
    cleaned_df = drop_template_lines(docs_df.union(docs_df), passage_tokens=50)
    expected = [
        texts[0],
        f"{short_passage}\nend",
        texts[2],
        *[""] * 5,
        *EDGE_CASE_TEXTS,
    ]
    assert collect_column(cleaned_df, "text") == [
        text for text in expected for _ in range(2)
    ]


def test_handles_document_with_many_lines(spark):
    unique_lines = [generate_text(seed, 4) for seed in range(30_000)]
    texts = ["\nBack to top\n".join(unique_lines), "Back to top"]
    cleaned_df = drop_template_lines(documents(spark, texts), min_documents=2)
    assert collect_column(cleaned_df, "text") == ["\n".join(unique_lines), ""]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a\nfooter"),
        (1, "a\nfooter"),
        (1, "footer\nb"),
        (None, "c\nfooter"),
        (None, None),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("doc", "found", "line", "n_lines", "a.b")}
    )
    actual = drop_template_lines(docs_df, min_documents=2).orderBy("text").collect()
    assert [row.text for row in actual] == [None, "a", "a", "b", "c"]
    assert {(row.doc, row.found, row.line, row["a.b"]) for row in actual} == {
        ("mine",) * 4
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []
