"""Tests for full refreshes, backfills and merges of the silver tables."""

import math
import re
from datetime import date

import pytest

from tapelake.functions.times import DateRange
from tapelake.jobs import silver
from tapelake.lake import TICK_EXPORT, Lake
from tapelake.operators import cleaning
from tapelake.plans import silver as plans
from tapelake.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    make_bronze_file,
    bronze_files,
    with_failing_column,
    make_dataframe,
    count_spark_jobs,
    tick,
    tick_json,
    trade,
    make_trade_json,
    values,
)


@pytest.fixture
def lake_on(spark, tmp_path):
    return lambda files: Lake(
        spark, str(tmp_path), make_dataframe(spark, "bronze_files", files)
    )


def row_counts(report):
    return {name: output.rows for name, output in report.outputs.items()}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_refresh_outputs_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    summary_df = plans.silver_refresh_job(spark, data_dir)
    assert_matches_sql(summary_df.drop("run_id"), data_dir, "silver_outputs")
    (run_id,) = set(values(summary_df, "run_id"))
    assert re.fullmatch(r"\d{8}T\d{12}Z", run_id)


def test_refresh_overwrites_tables_and_adds_export(lake_on):
    ticks_report = silver.refresh(lake_on(bronze_files(tick_json())))
    lake = lake_on(bronze_files(make_trade_json()))
    trades_report = silver.refresh(lake)
    assert row_counts(ticks_report) == {
        "silver_trades": 0,
        "silver_ticks": 1,
        "tick_export": 1,
    }
    assert row_counts(trades_report) == {
        "silver_trades": 1,
        "silver_ticks": 0,
        "tick_export": 0,
    }
    assert lake.silver("ticks").read().count() == 0
    expected_folders = [
        f"{TICK_EXPORT}__{report.run_id}" for report in (ticks_report, trades_report)
    ]
    assert values(lake.exports.runs(TICK_EXPORT), "folder") == expected_folders


def test_refresh_avoids_table_reads_and_extra_spark_jobs(spark, lake_on, monkeypatch):
    lake = lake_on(bronze_files(make_trade_json(), tick_json()))
    monkeypatch.setattr(
        Table, "read", lambda table: pytest.fail(f"{table.path} was read back.")
    )
    parse_jobs = 1
    mean_jobs = 2
    table_jobs = 4
    export_jobs = 1
    assert (
        count_spark_jobs(spark, lambda: silver.refresh(lake))
        <= parse_jobs + mean_jobs + table_jobs + export_jobs
    )


def test_export_matches_tick_table_with_duplicate_and_invalid_files(lake_on):
    # Synthetic input: includes null content and truncated JSON, with every file duplicated.
    files = bronze_files(
        tick_json(1), tick_json(2, url="u"), tick_json(None), None, "{cut"
    )
    lake = lake_on(files * 2)
    silver.refresh(lake)
    ticks_df = lake.silver("ticks").read()
    export_df = lake.exports.latest(TICK_EXPORT)
    assert values(ticks_df, "last_price") == [1.0, 1.0, 2.0, 2.0]
    assert export_df.schema == ticks_df.schema and values(export_df) == values(ticks_df)


@pytest.mark.parametrize(
    ("prices", "filled"),
    [
        ([], []),
        (["1", "1", "4"], [2.0]),
        (["1e999", "1"], [math.inf]),
        (["1e999", "-1e999"], [math.nan]),
    ],
)
def test_refresh_imputes_mean_price_or_drops_trade_if_mean_is_null(
    lake_on, prices, filled
):
    price_only_records = [f'{{"price": {price}}}' for price in prices]
    lake = lake_on(bronze_files(make_trade_json(price=None), *price_only_records))
    silver.refresh(lake)
    assert_same_rows(
        lake.silver("trades").read().select("price").collect(), zip(filled)
    )


def test_failed_write_leaves_both_tables_unchanged(lake_on, monkeypatch):
    silver.refresh(lake_on(bronze_files(make_trade_json(price=1), tick_json(1))))
    lake = lake_on(bronze_files(make_trade_json(price=2), tick_json(2)))
    original_clean_ticks = cleaning.clean_ticks
    monkeypatch.setattr(
        cleaning,
        "clean_ticks",
        lambda records: with_failing_column(original_clean_ticks(records), "url"),
    )
    with pytest.raises(Exception, match="lost disk"):
        silver.refresh(lake)
    assert values(lake.silver("trades").read(), "price") == [1.0]
    assert values(lake.silver("ticks").read(), "last_price") == [1.0]


def test_backfill_overwrites_only_partitions_in_range_even_without_new_rows(
    spark, lake_on
):
    out_of_range_file = make_bronze_file("tok_late.json", tick_json(8), time_at(days=9))
    lake = lake_on([*bronze_files(tick_json(7)), out_of_range_file])
    ticks_table = lake.silver("ticks")
    ticks_table.replace(
        make_dataframe(
            spark, "price_ticks", [tick(time_at(days=n), float(n)) for n in range(3)]
        )
    )
    unaffected_files = ticks_table.read({"event_date=2026-01-04"}).inputFiles()
    for _ in range(2):
        assert (
            silver.backfill_ticks(
                lake, DateRange(date(2026, 1, 2), date(2026, 1, 3))
            ).rows
            == 1
        )
        assert values(ticks_table.read(), "last_price") == [2.0, 7.0]
    assert set(unaffected_files) < set(ticks_table.read().inputFiles())


def test_merge_removes_old_row_when_trade_changes_partition(spark, lake):
    initial_trades = [
        trade(transaction_id="moved"),
        trade(time_at(days=5), transaction_id="apart"),
    ]
    silver.merge_trades(lake, make_dataframe(spark, "trades", initial_trades))
    table = silver.current_trades(lake)
    unaffected_files = table.table.read({"event_date=2026-01-07"}).inputFiles()
    amended_df = make_dataframe(
        spark, "trades", [trade(time_at(days=1), transaction_id="moved", volume=None)]
    )
    for _ in range(2):
        silver.merge_trades(lake, amended_df)
        current_rows = values(table.read(), "transaction_id", "event_ts", "volume")
        assert set(current_rows) == {
            ("moved", time_at(days=1), None),
            ("apart", time_at(days=5), 2.0),
        }
        assert len(current_rows) == 2
    assert set(unaffected_files) < set(table.read().inputFiles())


def test_merge_ignores_late_arriving_older_version(spark, lake):
    for version in (
        trade(price=2.0, arrived_at=time_at(hours=1)),
        trade(time_at(days=-1), price=9.0),
    ):
        silver.merge_trades(lake, make_dataframe(spark, "trades", [version]))
    assert values(silver.current_trades(lake).read(), "price") == [2.0]


def test_merge_result_is_independent_of_initial_load_cutoff(spark, awkward_dir):
    merged_df = plans.silver_trades_merge(
        spark, awkward_dir, first_load_until=date(2025, 12, 29)
    )
    assert_matches_sql(merged_df, awkward_dir, "silver_trades_merge")


def test_quarantine_preserves_raw_content(lake_on):
    lake = lake_on(bronze_files(make_trade_json(), "[1]"))
    assert silver.publish_quarantine(lake).rows == 1
    assert values(lake.audit("quarantine").read(), "content", "reason") == [
        ("[1]", "not_object")
    ]
