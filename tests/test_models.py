"""Tests that models are accurate on holdout data, deterministic, and free of look-ahead bias."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from operator import itemgetter
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapelake.functions.times import utc_literal
from tapelake.jobs.reports import publish_estimates
from tapelake.models import activity, anomalies, next_price, segments, trade_price
from tapelake.plans import models as plans
from tapelake.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    time_at,
    make_dataframe,
    run_sql,
    read_table_rows,
    tick,
    trade,
    values,
)

SPLIT_TIME = datetime(2026, 1, 12)
AFTER_SPLIT_TIME = datetime(2026, 1, 15)


@pytest.fixture(params=["tiny_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def trades(spark, sample_dir):
    return read_input(spark, sample_dir, "trades")


@pytest.fixture
def ticks(spark, sample_dir):
    return read_input(spark, sample_dir, "price_ticks")


def is_positive(number):
    return number is not None and 0 < number < math.inf


def errors(rows, label_col):
    """Return the absolute errors of the model and baseline predictions against ``label_col``."""
    target = label_col.removeprefix("actual_")
    prediction_cols = (f"predicted_{target}", f"baseline_{target}")
    return [
        [abs(row[column] - row[label_col]) for row in rows]
        for column in prediction_cols
    ]


def inflate_column_from(df, start_ts, column):
    factor = F.when(F.col("event_ts") >= utc_literal(start_ts), 1.01).otherwise(1.0)
    return df.withColumn(column, F.col(column) * factor)


def test_trade_price_model_outperforms_mean_baseline(spark, data_dir):
    valid_trades = [
        row for row in read_table_rows(data_dir, "trades") if is_positive(row["price"])
    ]
    training_prices = [
        row["price"] for row in valid_trades if row["event_ts"] < SPLIT_TIME
    ]
    predictions = plans.trade_price_model(spark, data_dir).collect()
    assert len(predictions) == len(valid_trades) - len(training_prices)
    assert predictions[0].baseline_price == pytest.approx(fmean(training_prices))
    assert all(is_positive(row.predicted_price) for row in predictions)
    model_errors, baseline_errors = errors(predictions, "price")
    assert median(model_errors) < 0.25 * median(baseline_errors)


def test_trade_price_model_has_no_target_leakage_or_lookahead(trades, ticks):
    def collect_predictions(trades_df, ticks_df):
        df = trade_price.estimate_holdout_prices(trades_df, ticks_df, SPLIT_TIME)
        return (
            df.filter(F.col("event_ts") < utc_literal(AFTER_SPLIT_TIME))
            .drop("price")
            .collect()
        )

    perturbed_dfs = inflate_column_from(
        trades, SPLIT_TIME, "price"
    ), inflate_column_from(ticks, AFTER_SPLIT_TIME, "last_price")
    assert_same_rows(
        collect_predictions(*perturbed_dfs), collect_predictions(trades, ticks)
    )


def test_trade_price_model_falls_back_to_training_mean_without_ticks(spark):
    trades_df = make_dataframe(
        spark,
        "trades",
        [trade(price=1.0), trade(price=3.0), trade(AFTER_SPLIT_TIME, price=9.0)],
    )
    predictions_df = trade_price.estimate_holdout_prices(
        trades_df, make_dataframe(spark, "price_ticks", []), SPLIT_TIME
    )
    assert values(predictions_df, "predicted_price") == [2.0]


def test_activity_forecast_is_competitive_with_hourly_mean_baseline(spark, data_dir):
    timestamps = [row["event_ts"] for row in read_table_rows(data_dir, "trades")]
    hourly_counts = Counter(
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    )
    hour_of_day_counts = Counter(ts.hour for ts in timestamps if ts < SPLIT_TIME)
    training_days = (SPLIT_TIME.date() - min(timestamps).date()).days
    holdout_hours = [SPLIT_TIME + timedelta(hours=hour) for hour in range(168)]

    predictions = plans.activity_forecast(spark, data_dir).collect()
    expected = [
        (ts, hourly_counts[ts], hour_of_day_counts[ts.hour] / training_days)
        for ts in holdout_hours
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.predicted_count < math.inf for row in predictions)
    model_errors, baseline_errors = errors(predictions, "actual_count")
    assert model_errors != baseline_errors and math.hypot(
        *model_errors
    ) <= 1.05 * math.hypot(*baseline_errors)


def test_activity_forecast_learns_weekly_seasonality_without_lookahead(spark):
    hours = [SPLIT_TIME + timedelta(hours=hour) for hour in range(-4 * 168, 168)]
    rows = [
        trade(hour) for hour in hours for _ in range(1 if hour.weekday() >= 5 else 6)
    ]
    trades_df = make_dataframe(spark, "trades", rows)
    forecast_df = activity.forecast_next_week(trades_df, SPLIT_TIME)
    model_errors, baseline_errors = errors(forecast_df.collect(), "actual_count")
    assert max(model_errors) < 1 < min(baseline_errors)
    train_only_forecast_df = activity.forecast_next_week(
        trades_df.filter(F.col("event_ts") < utc_literal(SPLIT_TIME)), SPLIT_TIME
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_count").collect(),
        forecast_df.drop("actual_count").collect(),
    )


def test_price_forecast_is_competitive_with_last_price_baseline(spark, data_dir):
    minute_prices = sorted(run_sql(data_dir, "minute_prices")[1])
    expected = [
        (*current, previous[2])
        for previous, current in zip(minute_prices, minute_prices[1:], strict=False)
        if current[0] == previous[0] and current[1] >= SPLIT_TIME
    ]
    predictions = plans.price_forecast(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(is_positive(row.predicted_price) for row in predictions)
    model_errors, baseline_errors = errors(predictions, "actual_price")
    assert model_errors != baseline_errors and fmean(model_errors) <= 1.05 * fmean(
        baseline_errors
    )


def test_price_forecast_uses_only_ticks_before_target_minute(ticks):
    def collect_predictions(ticks_df):
        df = next_price.forecast_holdout_prices(ticks_df, SPLIT_TIME)
        return (
            df.filter(F.col("minute_ts") <= utc_literal(cutoff_ts))
            .drop("actual_price")
            .collect()
        )

    first_tick_ts = (
        ticks.filter(F.col("event_ts") >= utc_literal(AFTER_SPLIT_TIME))
        .agg(F.min("event_ts"))
        .first()[0]
    )
    cutoff_ts = first_tick_ts.replace(second=0, microsecond=0)
    assert_same_rows(
        collect_predictions(inflate_column_from(ticks, cutoff_ts, "last_price")),
        collect_predictions(ticks),
    )


def test_price_forecast_learns_lead_lag_between_exchanges(spark):
    rng, price, rows = random.Random(2), 1.0, []
    for minute in range(-600, 100):
        event_ts = SPLIT_TIME + timedelta(minutes=minute)
        rows.append(tick(event_ts, price, exchange="okx"))
        price *= math.exp(rng.gauss(0, 0.002))
        rows.append(tick(event_ts, price, exchange="kraken"))
    forecast_df = next_price.forecast_holdout_prices(
        make_dataframe(spark, "price_ticks", rows), SPLIT_TIME
    )
    model_errors, baseline_errors = errors(
        forecast_df.filter("exchange = 'okx'").collect(), "actual_price"
    )
    assert fmean(model_errors) < 0.2 * fmean(baseline_errors)


@pytest.mark.parametrize("plan", [plans.trade_price_model, plans.price_forecast])
def test_predictions_are_positive_and_finite_for_edge_case_prices(
    spark, awkward_dir, plan
):
    predictions = values(plan(spark, awkward_dir), "predicted_price")
    assert predictions and all(map(is_positive, predictions))


def test_errors_are_reported_for_model_and_baseline(spark, lake):
    df = make_dataframe(
        spark, "trades", [trade(price=5.0, volume=v, notional=0.0) for v in (4.0, 12.0)]
    )
    publish_estimates(
        lake, "trial", df, actual="price", predicted="volume", baseline="notional"
    )
    report = lake.audit("trial_errors").read().first()
    assert (report.model_mean_error, report.model_rms_error) == (4.0, 5.0)
    assert (report.row_count, report.baseline_median_error) == (2, 5.0)


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, data_dir):
    trades_by_user = defaultdict(list)
    for row in read_table_rows(data_dir, "trades"):
        if row["user_id"] is not None and is_positive(row["notional"]):
            trades_by_user[row["user_id"]].append(
                (row["event_ts"].date(), row["notional"])
            )
    expected_profiles = [
        (
            user_id,
            len(user_trades),
            len({day for day, _ in user_trades}),
            fmean(notional for _, notional in user_trades),
        )
        for user_id, user_trades in trades_by_user.items()
    ]
    rows = plans.user_segments(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected_profiles)

    log_features = np.log1p([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest_labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_labels == labels) >= 0.98
    assert np.square(points - centroids[labels]).sum() <= np.square(points).sum() / 2


def test_segments_do_not_depend_on_partitioning(trades):
    single_partition_df, multi_partition_df = (
        segments.segment_traders(trades.repartition(n)) for n in (1, 7)
    )
    assert values(single_partition_df, "user_id", "segment") == values(
        multi_partition_df, "user_id", "segment"
    )


@pytest.mark.parametrize("notionals", [[5.0] * 6, [1.0, 1.0001, 1.0002, 900.0, 900.0]])
def test_segment_count_matches_distinct_user_profiles(spark, notionals):
    rows = [
        trade(user_id=user_id, notional=notional)
        for user_id, notional in enumerate(notionals)
    ]
    segments_df = segments.segment_traders(make_dataframe(spark, "trades", rows))
    assert set(values(segments_df, "segment")) == set(range(len(set(notionals))))


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng = random.Random(4)

    def make_trade(minute, user_id, transaction_id="usual"):
        notional = 10.0**user_id * math.exp(rng.gauss(0, 0.2))
        price = math.exp(rng.gauss(0, 0.001))
        event_ts = time_at(minutes=minute)
        return trade(
            event_ts,
            transaction_id=transaction_id,
            user_id=user_id,
            notional=notional,
            price=price,
        )

    rows = [make_trade(minute, minute % 3) for minute in range(1, 6000, 7)]
    rows += [make_trade(500, 1, "timing") for _ in range(60)]
    rows += [
        make_trade(900, 0, "size") | {"notional": 100.0},
        make_trade(1300, 2, "price") | {"price": 10.0},
    ]
    rows += [make_trade(minute, 2) for minute in range(1, 6000)]
    ticks_df = make_dataframe(
        spark, "price_ticks", [tick(time_at(minutes=m), 1.0) for m in range(0, 6000, 5)]
    )
    scored = anomalies.score_trades(
        make_dataframe(spark, "trades", rows), ticks_df
    ).collect()

    def is_in_burst(row):
        return row.user_id == 1 and time_at(hours=8) <= row.event_ts < time_at(hours=9)

    injected = [row for row in scored if row.transaction_id != "usual"]
    inliers = [
        row for row in scored if row.transaction_id == "usual" and not is_in_burst(row)
    ]
    assert all(row.main_reason == row.transaction_id for row in injected)
    assert min(row.anomaly_score for row in injected) > max(
        row.anomaly_score for row in inliers
    )


def test_every_trade_gets_a_finite_anomaly_score(spark, awkward_dir):
    scored = plans.trade_anomaly_scores(spark, awkward_dir).collect()
    get_key = itemgetter("transaction_id", "event_ts")
    assert_same_rows(
        map(get_key, scored), map(get_key, read_table_rows(awkward_dir, "trades"))
    )
    assert all(0 <= row.anomaly_score < math.inf for row in scored)


def test_tenfold_and_zero_prices_in_sample_rank_in_top_percentile(spark, sample_dir):
    scored = plans.trade_anomaly_scores(spark, sample_dir).collect()
    ranked = sorted(scored, key=itemgetter("anomaly_score"), reverse=True)
    is_outlier = [
        row.price <= 0 or row.price > 5 * (row.market_price or math.inf)
        for row in ranked
    ]
    assert sum(is_outlier) > 5 and sum(
        is_outlier[: len(is_outlier) // 100]
    ) >= 0.9 * sum(is_outlier)
