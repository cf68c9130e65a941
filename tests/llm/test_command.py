"""Tests for the corpus query CLI."""

import json

import pytest

from tapelake.llm.__main__ import main
from tests.llm.support import collect_column, documents


def test_writes_and_reports_result_without_overwriting(spark, tmp_path, capsys):
    documents(spark, ["one two", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "counts")
    args = ["token_counts", "--data", str(tmp_path), "--output", output_path]
    assert (main(args), main(args)) == (0, 1)
    captured = capsys.readouterr()
    assert json.loads(captured.out) == {"path": output_path, "rows": 2}
    assert "exists already" in captured.err
    assert collect_column(spark.read.parquet(output_path), "n_tokens") == [2, 0]


def test_fails_when_input_table_is_missing(spark, tmp_path):
    assert (
        main(
            [
                "html_main_text",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_help_describes_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "85%" in capsys.readouterr().out
