"""Tests for joins that salt hot keys or prefilter rows before the shuffle."""

import pytest
from pyspark.sql import functions as F

from tapelake.operators.hot_keys import join_lookup, with_group_totals
from tapelake.operators.narrowing import semi_join
from tests.support import NO_BROADCASTS, settings, values

NO_AQE_OR_BROADCASTS = NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and one has a null key."""
    key_expr = "if(id < 2000, 0, nullif(id, 3999)) AS key"
    return spark.range(4000).selectExpr("id", key_expr, "1 AS salt")


def test_group_totals_spread_hot_key_across_partitions(spark, rows):
    with settings(spark, NO_AQE_OR_BROADCASTS):
        with_totals = with_group_totals(
            rows, ["key"], {"n": F.count("*")}, ["id"], F.col("n") > 1
        )
        partition_counts = (
            with_totals.groupBy("key", "salt", "n", F.spark_partition_id())
            .count()
            .collect()
        )
    assert {row[:3] for row in partition_counts} == {(0, 1, 2000)}
    assert (
        sum(row["count"] for row in partition_counts)
        == 2000
        > 3 * max(row["count"] for row in partition_counts)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("changes", [{}, NO_BROADCASTS])
def test_join_lookup_matches_standard_join(spark, rows, how, changes):
    lookup = spark.range(0, 5000, 3).selectExpr("id AS key", "string(id) AS name")
    with settings(spark, changes):
        joined = values(join_lookup(rows, lookup, ["key"], ["id"], how))
    assert joined == values(rows.join(lookup, "key", how))


def test_semi_join_prefilters_rows_before_shuffle(spark, rows):
    join_keys = spark.range(0, 9000, 7).selectExpr("id % 4500 AS key")
    with settings(spark, NO_AQE_OR_BROADCASTS):
        matched = semi_join(rows, join_keys, ["key"])
        plan = matched._jdf.queryExecution().executedPlan().toString()
        assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert values(matched) == values(
        rows.join(join_keys, "key", "left_semi").select(rows.columns)
    )
