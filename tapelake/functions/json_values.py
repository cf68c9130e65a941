"""Strict JSON parsing, and serialization that preserves embedded JSON verbatim.

Spark's parsers stop after the first value, so a file with two records or with trailing garbage
would be accepted as its first record. The text is therefore wrapped in an array with its own hash
as a sentinel. The sentinel stays at its expected index only if the text is exactly one value.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.json_limits import truncate_to_parser_limits

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_json_text(df: DataFrame, column_name: str) -> DataFrame:
    """Add ``json_text``, a copy of ``column_name`` truncated so that any valid JSON parses.

    JSON also permits duplicate keys, where the last value is used. Spark needs a session option to
    allow them, which is set here so that results are consistent across sessions.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn("json_text", truncate_to_parser_limits(column_name))


def parse_json_object(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse ``text`` into a struct, or return null unless it is exactly one JSON object.

    ``field_types`` maps field names to Spark types. Missing or mistyped fields are null, except
    that ``string`` fields accept any value as JSON text.
    """
    sentinel = F.xxhash64(text).cast("string")
    marker = F.concat(F.lit('{"_seal":"'), sentinel, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"list":['), marker, F.lit(","), text, F.lit(","), marker, F.lit("]}")
    )

    def parse(types: Mapping[str, str]) -> Column:
        fields = "".join(
            f"`{name}`: {data_type}, " for name, data_type in types.items()
        )
        schema = f"list array<struct<{fields}_seal: string>>, fault string"
        return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)

    def is_clean_parse(parsed: Column) -> Column:
        first, last = (F.get(parsed["list"], index)["_seal"] for index in (0, 2))
        return parsed["fault"].isNull() & (first == sentinel) & (last == sentinel)

    def unwrap(parsed: Column) -> Column:
        # Spark reports type mismatches and syntax errors the same way. For those few inputs, a
        # second parse with no data fields distinguishes the two.
        is_valid = is_clean_parse(parsed) | _evaluate_once(parse({}), is_clean_parse)
        return F.when(is_valid, F.get(parsed["list"], 1).dropFields("_seal"))

    return _evaluate_once(parse(field_types), unwrap)


def parse_json_value(text: Column) -> Column:
    """Parse ``text`` into a variant, or return null unless it is exactly one JSON value."""
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = F.try_parse_json(wrapped)
    is_valid = parsed.isNotNull() & (
        F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
    )
    return F.when(is_valid, variant_at(parsed, "$[0]"))


def variant_at(value: Column, path: str) -> Column:
    """Return the variant at ``path``. The result is SQL null only if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def text_at(value: Column, path: str) -> Column:
    """Return the string at ``path``. Other values become JSON text, and JSON null becomes null."""
    return F.try_variant_get(value, path, "string")


def object_entries(value: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map, or null if the value is not an object."""
    return F.try_variant_get(value, path, "map<string, variant>")


def array_elements(value: Column) -> Column:
    """Return the elements of a variant array, or null if the value is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.isNotNull(), "number")
    )


def json_string(value: Column) -> Column:
    """Return a variant as a string, or null if it is not a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def to_json_object(fields: Mapping[str, Column], verbatim: str) -> Column:
    """Serialize ``fields`` as a JSON object, including nulls.

    The field named by ``verbatim`` already holds JSON text. It is embedded unchanged, preserving
    its key order and number formatting.
    """
    with_placeholder = {**fields, verbatim: F.lit(None).cast("string")}
    record = F.struct(*(value.alias(name) for name, value in with_placeholder.items()))
    serialized = F.to_json(record, {"ignoreNullFields": "false"})
    replacement = F.concat(
        F.lit(f'"{verbatim}":'), F.coalesce(fields[verbatim], F.lit("null"))
    )
    return F.replace(serialized, F.lit(f'"{verbatim}":null'), replacement)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
