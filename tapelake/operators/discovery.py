"""Infer the merged schema of arbitrarily nested raw JSON records.

Billions of records share only a few structures (shapes), so records are first counted by shape.
Only the distinct shapes are then flattened, one nesting level at a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small, checkpoint_with_metric
from tapelake.functions.json_values import (
    array_elements,
    object_entries,
    parse_json_object,
    json_string,
    json_type,
    with_json_text,
)
from tapelake.operators.frames import with_columns_no_pushdown

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Matches through the next string or number value. Group 1: punctuation and keys; group 2: quote.
_UP_TO_NEXT_VALUE = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY}"\s*+:)*+)(?:("){_STRING_BODY}"|[\d-][\d.eE+-]*+)'
)
_LEVELS_PER_PASS = 4


def build_field_inventory(bronze: DataFrame) -> DataFrame:
    """Return the file count and date range per schema version, field path and JSON type."""
    return (
        _flatten_fields(_count_json_shapes(bronze))
        .groupBy("schema_version", "field_path", "json_type")
        .agg(
            F.sum("file_count").alias("file_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def _count_json_shapes(bronze: DataFrame) -> DataFrame:
    """Count files by schema version and ``shape`` (JSON with strings as "0" and numbers as 0)."""
    json_text = F.col("json_text")
    record = F.col("record")
    parsed = parse_json_object(json_text, {"schema_version": "variant"})
    return (
        with_columns_no_pushdown(
            with_json_text(repartition_if_small(bronze), "content"), record=parsed
        )
        .filter(record.isNotNull())
        .groupBy(
            json_string(record["schema_version"]).alias("schema_version"),
            F.regexp_replace(json_text, _UP_TO_NEXT_VALUE, r"$1$2\0$2").alias("shape"),
        )
        .agg(
            F.count("*").alias("file_count"),
            F.min("folder_date").alias("first_date"),
            F.max("folder_date").alias("last_date"),
        )
    )


def _flatten_fields(shapes: DataFrame) -> DataFrame:
    """Explode each shape into one row per ``field_path`` and ``json_type``, keeping its counts."""
    metadata_cols = [name for name in shapes.columns if name != "shape"]
    source = F.struct(F.sha2("shape", 256).alias("shape_hash"), *metadata_cols).alias(
        "source"
    )
    root = _node_struct(F.lit(None), unvisited=F.try_parse_json("shape"))
    nodes = shapes.select(source, F.inline(F.array(root)))
    expand_expr = _expand_node()
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.select("source", F.inline(expand_expr))
        nodes, unvisited_count = checkpoint_with_metric(nodes, F.count("unvisited"))
        if not unvisited_count:
            fields = nodes.filter(F.col("field_path").isNotNull())
            return fields.select("source.*", "field_path", "json_type").distinct()


def _expand_node() -> Column:
    """Return an array of the current node with its type, plus its children if it is unvisited."""
    path = F.col("field_path")
    value = F.col("unvisited")
    current_node = F.array(
        _node_struct(path, kind=F.coalesce("json_type", json_type(value)))
    )
    field_nodes = F.transform(
        F.map_entries(object_entries(value)),
        lambda entry: _node_struct(
            F.concat_ws(".", path, entry["key"]), unvisited=entry["value"]
        ),
    )
    element_nodes = F.transform(
        array_elements(value),
        lambda item: _node_struct(F.concat(path, F.lit("[]")), unvisited=item),
    )
    return F.coalesce(
        F.concat(current_node, F.coalesce(field_nodes, element_nodes)), current_node
    )


def _node_struct(
    path: Column, kind: Column | None = None, unvisited: Column | None = None
) -> Column:
    return F.struct(
        path.cast("string").alias("field_path"),
        F.lit(kind).cast("string").alias("json_type"),
        F.lit(unvisited).cast("variant").alias("unvisited"),
    )
