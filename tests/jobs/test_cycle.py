"""Test scheduling, failure isolation and recovery in the pipeline cycle."""

import time
from datetime import timedelta
from pathlib import Path

import pytest

from tapelake.jobs import cycle, gold
from tapelake.plans.gold import lake_cycle_job
from tapelake.sources.exports import Exports
from tapelake.sources.landing import Landing
from tests.support import (
    assert_matches_sql,
    make_dataframe,
    make_landing_file,
    make_trade_json,
    users,
    values,
    write_table,
)


@pytest.fixture
def landing(tmp_path):
    # The files that sort first are deliberately truncated.
    malformed_files = [
        make_landing_file(f"tok_{number}.json", "{cut") for number in range(3)
    ]
    files = [
        *malformed_files,
        *(make_landing_file(f"tok_{name}.json", make_trade_json()) for name in "ab"),
    ]
    return Landing(
        write_table(tmp_path / "landing.parquet", "landing_files", files), "table"
    )


@pytest.fixture
def read_users(spark):
    return lambda: make_dataframe(spark, "user_registry", users(XA=[1]))


def test_malformed_files_do_not_block_valid_files(lake, landing, read_users):
    reports = [
        cycle.run_cycle(lake, landing, read_users, files_per_cycle=1) for _ in range(3)
    ]
    assert [report.drained for report in reports] == [False, False, True]
    assert values(lake.gold("country_daily").read(), "tx_count") == [2]


def test_failed_stage_does_not_block_later_stages_or_next_cycle(
    lake, landing, read_users
):
    def raise_connection_error():
        raise ConnectionError

    first_cycle = cycle.run_cycle(lake, landing, raise_connection_error)
    second_cycle = cycle.run_cycle(lake, Landing(lake.path("unmounted")), read_users)
    assert (list(first_cycle.reports), list(first_cycle.errors)) == (
        ["bronze", "silver"],
        ["gold"],
    )
    assert (list(second_cycle.reports), list(second_cycle.errors)) == (
        ["silver", "gold"],
        ["bronze"],
    )
    assert values(lake.gold("daily").read(), "tx_count") == [2]


def test_run_until_drained_raises_on_stage_failure(lake, read_users):
    with pytest.raises(ExceptionGroup, match="not up to date"):
        cycle.run_until_drained(lake, Landing(lake.path("unmounted")), read_users)


def test_iterate_at_interval_respects_count_and_interval():
    assert list(cycle.iterate_at_interval(None, None)) == [1]
    start_time = time.monotonic()
    assert list(cycle.iterate_at_interval(timedelta(seconds=0.05), 3)) == [1, 2, 3]
    assert time.monotonic() - start_time >= 0.1


def test_idle_cycle_writes_no_tables_or_exports(lake, landing, read_users):
    output_dirs = [Path(lake.root, zone) for zone in ("silver", "gold", "exports")]
    cycles = []
    file_snapshots = []
    for _ in range(2):
        cycles.append(cycle.run_cycle(lake, landing, read_users))
        file_snapshots.append(
            {file for output_dir in output_dirs for file in output_dir.rglob("*")}
        )
    assert [len(result.reports["silver"].outputs) for result in cycles] == [3, 0]
    assert [len(result.reports["gold"].outputs) for result in cycles] == [10, 0]
    assert lake.exports.runs("price_ticks").count() == 1
    assert file_snapshots[0] == file_snapshots[1]


def test_user_country_change_rebuilds_only_gold(spark, lake, landing, read_users):
    cycle.run_cycle(lake, landing, read_users)
    cycle.run_cycle(
        lake, landing, lambda: make_dataframe(spark, "user_registry", users(XB=[1]))
    )
    assert values(lake.gold("country_daily").read(), "country_code") == ["XB"]
    unused_runs = lake.unused_runs()
    assert any("/gold/daily/" in run for run in unused_runs)
    assert not any("/silver/trades/" in run or "/bronze/" in run for run in unused_runs)


def test_gold_is_rebuilt_after_overwrite_by_another_job(
    spark, lake, landing, read_users
):
    cycle.run_cycle(lake, landing, read_users)
    gold.refresh_from_silver(
        lake, make_dataframe(spark, "user_registry", users(XB=[1]))
    )
    cycle.run_cycle(lake, landing, read_users)
    assert values(lake.gold("country_daily").read(), "country_code") == ["XA"]


def test_gold_is_rebuilt_after_export_failure(
    spark, lake, landing, read_users, monkeypatch
):
    def raise_os_error(*_):
        raise OSError

    cycle.run_cycle(lake, landing, read_users)
    updated_registry_df = make_dataframe(spark, "user_registry", users(XB=[1]))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Exports, "write", raise_os_error)
        gold.refresh_if_stale(lake, updated_registry_df)
    assert (
        "country_daily_export"
        in gold.refresh_if_stale(lake, updated_registry_df).outputs
    )
