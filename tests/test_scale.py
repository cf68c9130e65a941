"""Tests of the physical plans and partitioning that keep jobs fast on large, skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tapelake.execution import checkpoint_lookup
from tapelake.functions.times import MINUTE, interval, utc_literal
from tapelake.operators import price_series, trade_prices, traders
from tapelake.operators.timeline import Timeline, aggregate_up_to
from tapelake.plans.catalog import all_plans
from tapelake.session import get_shared_folder
from tapelake.sources.inputs import read_input
from tests.support import NO_BROADCASTS, NOON, assert_matches_sql, settings

PLANS = all_plans()
# Lower the adaptive query execution (AQE) thresholds so kilobytes of data behave like gigabytes.
SMALL_SCALE_CONF = NO_BROADCASTS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
SINGLE_PARTITION_CONF = SMALL_SCALE_CONF | {"spark.sql.shuffle.partitions": "1"}


def get_physical_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def largest_file_share(df):
    """Return the fraction of rows in the largest file, as a measure of write task skew."""
    row_counts = [
        count for _, count in df.groupBy(F.input_file_name()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.fixture
def one_key(spark):
    """Build a skewed DataFrame with a single user and exchange, usable as trades or ticks."""
    row_id = F.col("id")
    return spark.range(30_000, numPartitions=8).select(
        F.md5(row_id.cast("string")).alias("transaction_id"),
        F.lit(1).cast("bigint").alias("user_id"),
        F.lit("kraken").alias("exchange"),
        F.lit("USD").alias("quote_symbol"),
        (utc_literal(NOON) + interval(MINUTE / 300) * row_id).alias("event_ts"),
        *(
            (row_id + 1.0).alias(name)
            for name in ("price", "last_price", "volume", "notional")
        ),
    )


@pytest.fixture
def many_users(spark):
    """Build 600,000 trades for 1,000 users who each trade one unit every five minutes."""
    trade_index = F.floor(F.col("id") / 1000)
    return spark.range(600_000, numPartitions=8).select(
        (trade_index + 1).cast("string").alias("transaction_id"),
        (F.col("id") % 1000).alias("user_id"),
        (utc_literal(NOON) + interval(5 * MINUTE) * trade_index).alias("event_ts"),
        *(F.lit(1.0).alias(name) for name in ("volume", "notional")),
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("trades_hourly", "price,volume,notional,event_ts"),
        ("price_candles", "exchange,quote_symbol,event_ts,last_price"),
        ("user_cohort_retention", "user_id,event_ts"),
        ("ticker_parse", "poll_id,exchange,payload"),
    ],
)
def test_plan_uses_single_scan_with_column_pruning(spark, sample_dir, name, columns):
    plan = get_physical_plan(PLANS[name](spark, sample_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert re.sub(r":\w+", "", schema) == columns


def test_date_and_exchange_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(PLANS["price_series_in_range"](spark, sample_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*?), ReadSchema", plan)
    for predicate in (
        "GreaterThanOrEqual(event_ts",
        "LessThan(event_ts",
        "In(exchange",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("ticker_parse", 0),
        ("envelope_replay_audit", 0),
        ("bronze_partition_audit", 0),
        ("notional_check", 0),
        ("trades_hourly", 1),
        ("trades_country_daily", 1),
        ("price_candles", 1),
        ("price_chart_points", 1),
        ("user_sessions", 2),
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_extra_shuffles(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(PLANS[name](spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_running_totals_use_one_shuffle_for_non_skewed_users(spark, tiny_dir):
    plan = get_physical_plan(
        traders.running_totals(read_input(spark, tiny_dir, "trades"))
    )
    non_skewed_subplan = plan[: plan.index("FileScan")]
    assert len(re.findall(r"\bExchange ", non_skewed_subplan)) == 1


def test_running_totals_increase_parallelism_for_large_input(
    spark, many_users, tmp_path
):
    with settings(spark, SINGLE_PARTITION_CONF):
        totals_df = traders.running_totals(many_users)
        plan = get_physical_plan(totals_df)
        totals_df.write.parquet(str(tmp_path / "result"))
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert largest_file_share(result_df) < 0.45
    assert len(re.findall(r"\bExchange ", plan[: plan.index("Range (")])) == 1
    cumulative_check = (
        "running_count = int(transaction_id) AND running_notional = running_count"
    )
    rolling_24h_check = (
        "count_24h = least(running_count, 288) AND notional_24h = count_24h"
    )
    assert (
        result_df.where(cumulative_check).where(rolling_24h_check).count()
        == result_df.count()
        == 600_000
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_large_timeline_of_unknown_size_increases_parallelism(
    spark, many_users, tmp_path, sliced
):
    timeline = Timeline(["user_id"], "event_ts", sliced=sliced)
    with settings(spark, SINGLE_PARTITION_CONF):
        totals_df = timeline.scan(
            many_users, total=aggregate_up_to(F.sum, F.col("volume"))
        )
        totals_df.write.parquet(str(tmp_path / "result"))
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert largest_file_share(result_df) < 0.45
    assert (
        result_df.where("total = int(transaction_id)").count()
        == result_df.count()
        == 600_000
    )


def test_top_users_applies_partial_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(PLANS["top_users_per_country"](spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(("text_bytes", "is_broadcast"), [(1, True), (10_000, False)])
def test_lookup_is_broadcast_only_if_measured_size_fits_threshold(
    spark, text_bytes, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        lookup_df = (
            spark.range(10_000)
            .where("id < 10")
            .withColumn("text", F.lit("x" * text_bytes))
        )
        joined_df = spark.range(10_000).join(checkpoint_lookup(lookup_df), "id")
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "operator", [traders.running_totals, price_series.rolling_band]
)
def test_skewed_key_is_distributed_across_tasks(spark, one_key, tmp_path, operator):
    with settings(spark, SMALL_SCALE_CONF):
        operator(one_key).write.parquet(str(tmp_path / "result"))
    assert largest_file_share(spark.read.parquet(str(tmp_path / "result"))) < 0.3


def test_trades_with_same_timestamp_are_distributed_across_tasks(
    spark, one_key, tmp_path
):
    same_ts_df = one_key.withColumn("event_ts", F.least("event_ts", utc_literal(NOON)))
    with settings(spark, SMALL_SCALE_CONF):
        trade_prices.compute_slippage(same_ts_df, one_key).write.parquet(
            str(tmp_path / "result")
        )
    assert largest_file_share(spark.read.parquet(str(tmp_path / "result"))) < 0.3


def test_one_minute_burst_is_distributed_across_tasks(spark, one_key, tmp_path):
    burst_ts = utc_literal(NOON) + interval(MINUTE / 30_000) * (F.col("price") - 1)
    one_key.withColumn("event_ts", burst_ts).write.parquet(str(tmp_path / "burst"))
    burst_df = spark.read.parquet(str(tmp_path / "burst"))
    with settings(spark, SMALL_SCALE_CONF):
        price_series.rolling_band(burst_df).write.parquet(str(tmp_path / "result"))
        slippage_rows = trade_prices.compute_slippage(
            burst_df, burst_df.where("price % 1000 = 1")
        ).collect()
    bands_df = spark.read.parquet(str(tmp_path / "result"))
    assert largest_file_share(bands_df) < 0.3
    assert bands_df.where("tick_count = max_price AND min_price = 1").count() == 30_000
    assert all(
        row.market_price == (row.price - 1) // 1000 * 1000 + 1 for row in slippage_rows
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lake, one_key):
    with settings(spark, SMALL_SCALE_CONF):
        lake.silver("trades").replace(one_key)
    assert largest_file_share(lake.silver("trades").read()) < 0.3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name", ["rolling_price_band", "price_twap_hourly", "price_ema", "tick_gaps"]
)
def test_aggregated_ticks_are_materialized_to_avoid_rescans(spark, tiny_dir, name):
    assert "FileScan" not in get_physical_plan(PLANS[name](spark, tiny_dir))
