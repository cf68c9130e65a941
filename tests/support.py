"""Test data builders and assertion helpers."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tapelake.plans.catalog import get_reference_sql
from tapelake.schemas import INPUT_SCHEMAS

NOON = datetime(2026, 1, 2, 12)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(**offset):
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(**offset)


def trade(event_ts=NOON, **changes):
    defaults = {
        "transaction_id": "t",
        "user_id": 1,
        "price": 1.0,
        "volume": 2.0,
        "notional": 2.0,
    }
    return defaults | {"event_ts": event_ts, "arrived_at": event_ts} | changes


def tick(event_ts=NOON, last_price=1.0, **changes):
    defaults = {"exchange": "kraken", "quote_symbol": "USD", "last_price": last_price}
    return defaults | {"event_ts": event_ts, "arrived_at": event_ts} | changes


def poll(poll_id, exchange="binance", payload='{"lastPrice":"0.25"}', **changes):
    defaults = {
        "collector_id": 1,
        "iteration": 1,
        "polled_at": time_at(seconds=poll_id),
        "fetch_ok": True,
    }
    return (
        defaults
        | {"poll_id": poll_id, "exchange": exchange, "payload": payload}
        | changes
    )


def make_user_update(update_id, user_id, country_code, updated_at=NOON):
    columns = ("update_id", "user_id", "country_code", "updated_at")
    return dict(zip(columns, (update_id, user_id, country_code, updated_at)))


def users(**countries):
    """Build user registry rows from user IDs keyed by country code, e.g. ``XA=[1, 2]``."""
    return [
        {"user_id": i, "country_code": code}
        for code, ids in countries.items()
        for i in ids
    ]


def make_trade_json(**changes):
    defaults = {
        "transaction_id": "t",
        "user_id": 1,
        "price": 1.0,
        "volume": 2.0,
        "notional": 2.0,
    }
    return json.dumps(defaults | {"event_ts": "2026-01-02T12:00:00.000Z"} | changes)


def tick_json(last_price=1.0, **changes):
    parsed = {"last_price": last_price, "quote_symbol": "USD", "parse_error": None}
    defaults = {"exchange": "kraken", "parsed": parsed, "schema_version": "api_v1"}
    return json.dumps(defaults | {"event_ts": "2026-01-02T12:00:00.000Z"} | changes)


def make_landing_file(name, content, modified_at=NOON):
    return {"file_name": name, "modified_at": modified_at, "content": content}


def make_bronze_file(name, content, modified_at=NOON):
    return {
        "file_path": f"{modified_at:year=%Y/month=%m/day=%d}/{name}",
        "folder_date": modified_at.date(),
        "modified_at": modified_at,
        "content": content,
    }


def bronze_files(*contents):
    return [
        make_bronze_file(f"tok_{index}.json", text)
        for index, text in enumerate(contents)
    ]


def make_arrow_table(table_name, rows):
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the input schema for ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Apply ``expression`` to a column of ``inputs`` and return the results in input order."""
    table = pa.table({"input": pa.array(inputs, _ARROW_TYPES[data_type])})
    df = spark.createDataFrame(table, f"input {data_type}").select(
        expression(F.col("input"))
    )
    return [result for (result,) in df.collect()]


def write_table(path, table_name, rows):
    """Write ``rows`` to the Parquet file ``path`` using the input schema for ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder``; omitted tables are written with no rows."""
    for table_name in INPUT_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def values(df, *columns):
    """Collect ``columns`` (default: all) as sorted tuples, or sorted scalars if one is named."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def with_failing_column(df, column):
    """Simulate a disk failure by making ``column`` raise an error in any task that reads it."""
    error_expr = F.raise_error(
        F.concat(F.lit("lost disk "), F.spark_partition_id().cast("string"))
    )
    return df.withColumn(column, error_expr.cast(df.schema[column].dataType))


def run_sql(data_dir, query_name):
    """Run a reference query in DuckDB over ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        result = connection.sql(get_reference_sql(query_name))
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert rows match in any order, tolerating float differences caused by summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query_name):
    columns, expected = run_sql(data_dir, query_name)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def count_spark_jobs(spark, action):
    """Count the Spark jobs ``action`` triggers: one per shuffle, broadcast and result."""
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(job_group_id))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted and type(got) is type(wanted)


def _sort_key(row):
    exact = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    rounded = [
        (value != value, float(f"{value:.7g}"))
        for value in row
        if isinstance(value, float)
    ]
    float_mask = [isinstance(value, float) for value in row]
    return (
        float_mask,
        exact,
        [(True, 0.0) if is_nan else (False, value) for is_nan, value in rounded],
    )
