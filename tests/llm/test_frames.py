"""Tests for sampling, running totals, checkpointing and connected components."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tapelake.llm.components import connected_components
from tapelake.llm.frames import bounded_sample, reliable_checkpoint, with_running_total
from tests.llm.support import connected_component_labels


def test_sample_is_bounded_per_group_and_ignores_duplicates_and_partitioning(spark):
    df = spark.range(6000).selectExpr(
        "if(id < 3, 'rare', 'hot') AS kind", "least(id, 900) AS n"
    )
    sample = bounded_sample(df, 20, per="kind").collect()
    assert sorted(row.n for row in sample if row.kind == "rare") == [0, 1, 2]
    assert len({row.n for row in sample}) == len(sample) == 23
    assert sorted(
        bounded_sample(df.repartition(5), 20, per="kind").collect()
    ) == sorted(sample)


@pytest.mark.parametrize("count", [0, 5, 6000])
def test_global_sample_matches_single_group_sample_and_avoids_join(spark, count):
    df = spark.range(count).selectExpr(
        "string(id < 0) AS kind", "least(id, 900) AS draw"
    )
    sample_df = bounded_sample(df, 20)
    assert "Join" not in sample_df._jdf.queryExecution().executedPlan().toString()
    assert sample_df.count() == min(count, 20)
    assert sorted(sample_df.collect()) == sorted(
        bounded_sample(df, 20, per="kind").collect()
    )


def test_running_total_accumulates_across_range_partitions(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 7 AS offset", "int(id % 10 = 0) AS part"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals_df = with_running_total(
            df, "total", F.col("offset"), ["id"], per=["part"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for part in (0, 1):
        group_rows = totals_df.filter(F.col("part") == part).orderBy("id").collect()
        assert [row.total for row in group_rows] == list(
            accumulate(row.offset for row in group_rows)
        )


def test_checkpoint_survives_shuffle_cleanup_and_restores_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    df = reliable_checkpoint(spark.range(100).groupBy(F.col("id") % 3).count())
    assert (
        df.count() == df.count() == 3 and spark.conf.get(config_key) == original_value
    )


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    nodes = rng.sample(range(900), 900)
    edges = list(zip(nodes[:199], nodes[1:200]))
    edges += [(nodes[200], node) for node in nodes[200:500]]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(200)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    expected = enumerate(connected_component_labels(900, edges))
    assert sorted(map(tuple, components_df.collect())) == [
        pair for pair in expected if pair[0] != pair[1]
    ]
