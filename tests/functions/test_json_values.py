"""Test that parsing requires exactly one JSON value. Malformed inputs are synthetic."""

import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from tapelake.functions.json_values import (
    parse_json_object,
    json_type,
    parse_json_value,
    to_json_object,
)
from tests.awkward_tables import MALFORMED_JSON
from tests.support import evaluate_expression

SENTINEL_INJECTION_CASES = [
    '{"a":1},{"_seal":"1"}]}',
    '{"a":1}],"list":[{"a":2}',
    '{"a":1}],"other":[{"a":2}',
    "1,2]",
]


def test_malformed_json_parses_to_null(spark):
    texts = [*MALFORMED_JSON, *SENTINEL_INJECTION_CASES, None]
    assert all(
        evaluate_expression(spark, lambda text: parse_json_value(text).isNull(), texts)
    )
    assert all(
        evaluate_expression(
            spark, lambda text: parse_json_object(text, {"a": "bigint"}).isNull(), texts
        )
    )


def test_detects_every_json_type(spark):
    expected_types = {
        "null": "null",
        " 7 ": "number",
        "1e400": "number",
        "true": "boolean",
    }
    expected_types |= {'"7"': "string", "[]": "array", "\n{}\r\n": "object"}
    actual = evaluate_expression(
        spark, lambda text: json_type(parse_json_value(text)), list(expected_types)
    )
    assert actual == list(expected_types.values())


def test_parse_json_object_returns_null_for_non_objects(spark):
    texts = ["{}", '{"_seal":[]}', "null", "7", '""', '"text"', "[]", '[{"a":1}]']
    actual = evaluate_expression(
        spark, lambda text: parse_json_object(text, {"a": "bigint"}), texts
    )
    assert actual == [Row(a=None)] * 2 + [None] * 6


def test_type_mismatch_nulls_only_affected_field(spark):
    mismatched_values = ['"1"', '""', '"NaN"', "true", "[1]", '{"b":9}']
    texts = [f'{{"a":{value},"b":2}}' for value in mismatched_values]
    actual = evaluate_expression(
        spark,
        lambda text: parse_json_object(text, {"a": "double", "b": "bigint"}),
        texts,
    )
    assert actual == [Row(a=None, b=2)] * len(mismatched_values)


def test_type_mismatch_does_not_mask_syntax_errors(spark):
    texts = ['{"a":"x","b":}', '{"a":"x"}{"a":1}', '{"a":[1,],"b":2}']
    assert (
        evaluate_expression(
            spark, lambda text: parse_json_object(text, {"a": "double"}), texts
        )
        == [None] * 3
    )


def test_validation_matches_python_for_all_substrings_and_deletions(spark):
    record = '{"id":"é\\"}","n":[-1.5e3,{"k":null}],"t":true}\n'
    spans = [
        (start, end)
        for start in range(len(record))
        for end in range(start, len(record) + 1)
    ]
    texts = [record[start:end] for start, end in spans]
    texts += [record[:start] + record[end:] for start, end in spans]

    def validate_with_python(text):
        try:
            return [True, isinstance(json.loads(text), dict)]
        except ValueError:
            return [False, False]

    def validate_with_spark(text):
        return F.array(
            parse_json_value(text).isNotNull(),
            parse_json_object(text, {"n": "double"}).isNotNull(),
        )

    assert evaluate_expression(spark, validate_with_spark, texts) == list(
        map(validate_with_python, texts)
    )


def test_raw_json_is_embedded_only_in_target_field(spark):
    def serialize(note):
        return to_json_object(
            {"note": note, "raw": F.lit('{"z":1.50,"raw":null}')}, "raw"
        )

    notes = [None, '"raw":null', 'raw":null', '\\"raw']
    texts = evaluate_expression(spark, serialize, notes)
    assert [json.loads(text)["note"] for text in texts] == notes
    assert all(text.endswith('"raw":{"z":1.50,"raw":null}}') for text in texts)
