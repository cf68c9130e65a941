"""Parsing of raw JSON records (trades and tick envelopes) into typed columns."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.functions.json_values import parse_json_object, with_json_text
from tapelake.functions.numbers import numeric_text
from tapelake.functions.times import strict_time
from tapelake.operators.frames import with_columns_no_pushdown
from tapelake.schemas import PARSED_RESPONSE_FIELDS, RECORD_FIELD_TYPES


def parse_records(
    files: DataFrame,
    fields: Iterable[str],
    field_mapping: Mapping[str, str] | None = None,
    parse_timestamp: Callable[[Column], Column] = strict_time,
) -> DataFrame:
    """Parse each file's ``content`` once and add ``is_object`` and the requested typed fields.

    Each field must be in ``RECORD_FIELD_TYPES`` or an envelope's ``PARSED_RESPONSE_FIELDS``. Using
    an explicit schema avoids an inference scan, and missing or wrongly typed fields become null
    instead of causing schema drift.

    ``field_mapping`` supports producers with different field names: ``{"price": "unit_price"}``.
    """
    source_names = {root_field: root_field for root_field in RECORD_FIELD_TYPES} | dict(
        field_mapping or {}
    )
    if unknown := source_names.keys() - RECORD_FIELD_TYPES.keys():
        raise ValueError(
            f"Records have no member {', '.join(sorted(unknown))} to rename."
        )

    root_fields = {
        field: "parsed" if field in PARSED_RESPONSE_FIELDS else field
        for field in fields
    }
    schema = {
        source_names[root_field]: RECORD_FIELD_TYPES[root_field]
        for root_field in root_fields.values()
    }
    record = F.col("record")
    typed_cols = {
        field: _parse_field(field, record[source_names[root_field]], parse_timestamp)
        for field, root_field in root_fields.items()
    }
    json_df = with_json_text(repartition_if_small(files), "content")
    parsed = json_df.withColumn(
        "record", parse_json_object(F.col("json_text"), schema)
    ).drop("json_text")
    return with_columns_no_pushdown(
        parsed, is_object=record.isNotNull(), **typed_cols
    ).drop("record")


def _parse_field(
    field: str, root_value: Column, parse_timestamp: Callable[[Column], Column]
) -> Column:
    value = root_value[field] if field in PARSED_RESPONSE_FIELDS else root_value
    convert = {"event_ts": parse_timestamp, "last_price": numeric_text}.get(field)
    return convert(value) if convert else value
