"""Tests for landing archival, quarantine replay, export history and user erasure on synthetic files."""

import json
from pathlib import Path

import pytest

from tapelake.cli import main
from tapelake.functions.times import DateRange
from tapelake.jobs import bronze, erasure, gold, increments, silver
from tapelake.jobs.export_history import ExportHistory
from tapelake.jobs.sweep import archive_landing_files
from tapelake.jobs.users import UserDimension, publish_history
from tapelake.lake import COUNTRY_HISTORY, DISTINCT_TRADES, Lake
from tapelake.plans.silver import quarantine_replay_job
from tapelake.sources.bronze import Bronze
from tapelake.sources.tables import Batch
from tests import support
from tests.support import (
    time_at,
    make_bronze_file,
    make_dataframe,
    make_landing_file,
    tick_json,
    make_trade_json,
    values,
)


def make_lake_with_bronze(spark, lake, files):
    return Lake(spark, lake.root, make_dataframe(spark, "bronze_files", files))


def test_archival_is_idempotent_and_releases_files_only_on_request(spark, lake):
    ingested_files = [
        make_bronze_file(f"tok_a_{'0f' * 16}.json", "1"),
        make_bronze_file("tok_b.json", "2"),
    ]
    lake = make_lake_with_bronze(spark, lake, ingested_files)
    files = [
        make_landing_file(f"tok_{name}.json", text) for name, text in zip("abc", "132")
    ]
    landing_df = make_dataframe(spark, "landing_files", files)
    dry_run_report = archive_landing_files(lake, landing_df, dry_run=True)
    assert values(dry_run_report.files, "action") == [
        "archive",
        "keep_changed",
        "keep_new",
    ]
    assert not Path(lake.root).exists()
    for release, expected_pending in ((False, 3), (True, 2)):
        report = archive_landing_files(lake, landing_df, release)
        assert (report.scanned, report.archived, report.kept) == (3, 1, 2)
        assert values(lake.audit("landing_archive").read(), "content") == ["1"]
        assert bronze.get_pending_files(lake, landing_df).count() == expected_pending


def test_replay_is_idempotent_across_refreshes(spark, lake):
    recoverable_trade = make_trade_json(
        price=None, event_ts="2026-01-02 13:00:00+01:00"
    )
    contents = [
        make_trade_json(price=3.0),
        recoverable_trade,
        make_trade_json(price=5.0, event_ts="2026-01-02"),
    ]
    contents.append(tick_json(event_ts="2026-01-02T12:00:00.000001"))
    lake = make_lake_with_bronze(spark, lake, support.bronze_files(*contents))
    for should_refresh in (True, False, True):
        if should_refresh:
            silver.refresh(lake)
        assert values(silver.replay_quarantine(lake), "outcome") == [
            "rejected",
            "tick",
            "trade",
        ]
        assert values(lake.silver("trades").read(), "event_ts", "price") == [
            (time_at(), 3),
            (time_at(), 4),
        ]
        assert values(lake.silver("ticks").read(), "event_ts") == [
            time_at(microseconds=1)
        ]
        assert values(lake.audit("quarantine").read(), "content") == [contents[2]]


def test_refresh_and_replay_read_bronze_once(spark, awkward_dir, monkeypatch):
    read_calls, original_read = [], Bronze.read

    def spy_read(self, days=None):
        read_calls.append(days)
        return original_read(self, days)

    monkeypatch.setattr(Bronze, "read", spy_read)
    outcomes_df = quarantine_replay_job(spark, awkward_dir)
    support.assert_matches_sql(outcomes_df, awkward_dir, "quarantine_replay_job")
    assert len(read_calls) == 1


def test_parsed_bronze_retains_content_only_for_rejected_files(spark, lake):
    lake = make_lake_with_bronze(
        spark, lake, support.bronze_files(make_trade_json(), tick_json(), "[1]")
    )
    with silver.parsed_bronze(lake) as parsed:
        assert values(parsed.records, "content") == [None, None, "[1]"]
    assert not parsed.records.is_cached


def test_shared_parse_preserves_duplicate_null_path_and_empty_files(spark, lake):
    # Synthetic input: a duplicated trade with wrong field types, and unparseable files.
    recoverable_trade = make_trade_json(
        price=None, user_id=[1], volume="x", event_ts="2026-01-02 12:00:00"
    )
    null_path_tick = tick_json(event_ts="2026-01-02 12:00:00")
    files = support.bronze_files(
        recoverable_trade, make_trade_json(price=3.0), None, "", "{cut"
    )
    lake = make_lake_with_bronze(
        spark,
        lake,
        [*files, files[0], make_bronze_file("", null_path_tick) | {"file_path": None}],
    )
    with silver.parsed_bronze(lake) as parsed:
        silver.refresh(lake, parsed)
        outcomes_df = silver.replay_quarantine(lake, parsed)
    quarantine_df = lake.audit("quarantine").read()
    assert values(outcomes_df, "outcome") == ["tick", "trade", "trade"]
    assert values(quarantine_df, "content") == [None, "", null_path_tick, "{cut"]

    assert values(silver.replay_quarantine(lake)) == values(outcomes_df)
    assert values(lake.audit("quarantine").read()) == values(quarantine_df)
    assert values(lake.silver("trades").read(), "price") == [3.0] * 3
    assert values(lake.silver("ticks").read(), "event_ts") == [time_at()]


def test_file_ingested_after_parse_is_deferred_to_next_run(spark, lake):
    late_file = make_landing_file(
        "tok_late.json", tick_json(2.0, event_ts="2026-01-02 12:00:00")
    )
    lake = make_lake_with_bronze(spark, lake, support.bronze_files(tick_json(1.0)))
    with silver.parsed_bronze(lake) as parsed:
        bronze.ingest(lake, make_dataframe(spark, "landing_files", [late_file]))
        silver.refresh(lake, parsed)
        assert silver.replay_quarantine(lake, parsed).isEmpty()
    silver.replay_quarantine(lake)
    assert values(lake.silver("ticks").read(), "last_price") == [1.0, 2.0]
    assert silver.refresh_if_stale(lake).outputs


def test_backfill_preserves_ticks_recovered_by_replay(spark, lake):
    def make_recoverable_tick(price):
        return tick_json(price, event_ts="2026-01-02 12:00:00")

    lake = make_lake_with_bronze(
        spark, lake, support.bronze_files(tick_json(1.0), make_recoverable_tick(2.0))
    )
    silver.refresh(lake)
    silver.replay_quarantine(lake)
    bronze.ingest(
        lake,
        make_dataframe(
            spark,
            "landing_files",
            [make_landing_file("tok_a.json", make_recoverable_tick(3.0))],
        ),
    )
    silver.backfill_ticks(lake, DateRange(time_at().date(), time_at().date()))
    assert values(lake.silver("ticks").read(), "last_price") == [1.0, 2.0]
    silver.replay_quarantine(lake)
    assert values(lake.silver("ticks").read(), "last_price") == [1.0, 2.0, 3.0]


def test_export_history_updates_incrementally_and_restores_each_run(
    spark, lake, capsys
):
    prices_by_run = {"1": [1.0, 2.0], "2": [1.0, 3.0, 3.0], "3": [1.0, 2.0, 3.0]}
    for run_id, prices in prices_by_run.items():
        ticks_df = make_dataframe(
            spark, "price_ticks", [support.tick(last_price=price) for price in prices]
        )
        lake.exports.write(run_id, {"price_ticks": ticks_df})
        assert main(["add-history", "--lake", lake.root]) == 0
    history = ExportHistory(lake)
    assert history.add().rows == 0
    validity_ranges_df = history.read().selectExpr(
        "last_price", "right(first_run, 1)", "right(end_run, 1)"
    )
    assert set(validity_ranges_df.collect()) == {
        *[(1.0, "1", None), (2.0, "1", "2"), (2.0, "3", None)],
        *[(3.0, "2", "3"), (3.0, "3", None)],
    }
    for run_id, prices in prices_by_run.items():
        assert values(history.restore(f"price_ticks__{run_id}"), "last_price") == prices
    restore_args = [
        "restore-export",
        "--lake",
        lake.root,
        "--to",
        lake.path("restored"),
        "--export",
    ]
    assert (
        main([*restore_args, "price_ticks__4"]),
        main([*restore_args, "price_ticks__2"]),
    ) == (1, 0)
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["rows"] == 3


def test_erasure_resumes_after_interruption_and_is_idempotent(spark, lake, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    target_trades = [
        make_trade_json(price=9.0),
        make_trade_json(user_id="1", event_ts=None),
    ]
    other_trades = [
        make_trade_json(user_id="01", price=2.0),
        make_trade_json(user_id=2, price=None),
    ]
    files = support.bronze_files(*target_trades, *other_trades)
    lake = make_lake_with_bronze(spark, lake, files)
    dimension = UserDimension(lake)
    user_ids_df = spark.range(1, 2).toDF("user_id")
    dimension.create_if_missing(
        make_dataframe(spark, "user_registry", support.users(XA=[1, 2]))
    )
    increments.refresh_incrementally(lake, dimension.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "publish", raise_interrupted)
        erasure.erase_users(lake, user_ids_df)

    superseded_paths = values(erasure.erase_users(lake, user_ids_df), "path")
    assert [file["file_path"] in superseded_paths for file in files] == [
        True,
        True,
        False,
        False,
    ]
    version_files = sorted(Path(lake.root).rglob("*.json"))
    assert values(erasure.erase_users(lake, user_ids_df), "path") == superseded_paths
    assert sorted(Path(lake.root).rglob("*.json")) == version_files
    assert values(lake.bronze.read(), "content") == other_trades
    assert values(dimension.read(), "user_id") == [2]
    assert values(lake.gold("daily").read(), "avg_price", "tx_count") == [(2.0, 2)]
    increments.refresh_incrementally(lake, dimension.read())
    assert values(lake.gold("daily").read(), "avg_price", "tx_count") == [(2.0, 2)]


def test_erasure_reports_all_files_still_containing_erased_records(spark, lake):
    target_trade = make_trade_json()
    other_trade = make_trade_json(user_id=2, event_ts="2026-01-03T12:00:00.000Z")
    files = [
        make_landing_file("tok_a.json", target_trade),
        make_landing_file("tok_b.json", other_trade),
    ]
    bronze.ingest(lake, make_dataframe(spark, "landing_files", files))
    UserDimension(lake).create_if_missing(
        make_dataframe(spark, "user_registry", support.users(XA=[1, 2]))
    )
    (affected_file,), (unaffected_file,) = (
        lake.bronze.read([f"2026-01-0{day}"]).inputFiles() for day in (2, 3)
    )
    superseded_paths = values(
        erasure.erase_users(lake, spark.range(1, 2).toDF("user_id")), "path"
    )
    assert any(path in affected_file for path in superseded_paths)
    assert [file["file_name"] in superseded_paths for file in files] == [True, False]
    assert not any(path in unaffected_file for path in superseded_paths)
    assert lake.bronze.read().inputFiles() == [unaffected_file]


def test_erasure_requires_users_option_when_dimension_is_missing(spark, lake, tmp_path):
    files = [
        make_landing_file(f"tok_{user_id}.json", make_trade_json(user_id=user_id))
        for user_id in (1, 2)
    ]
    bronze.ingest(lake, make_dataframe(spark, "landing_files", files))
    ids_path, users_path = (
        support.write_table(
            tmp_path / f"{name}.parquet", "user_registry", support.users(XA=user_ids)
        )
        for name, user_ids in (("ids", [1]), ("users", [1, 2]))
    )
    erase_args = ["erase-users", "--lake", lake.root, "--ids", ids_path]
    assert main(erase_args) == 1 and lake.bronze.read().count() == 2
    assert main([*erase_args, "--users", users_path]) == 0
    assert values(lake.gold("country_daily").read(), "country_code", "tx_count") == [
        ("XA", 1)
    ]


def test_erasure_matches_user_id_in_renamed_json_field(spark, lake):
    target_trade = make_trade_json(account=1, user_id=2)
    other_trade = make_trade_json(account=2, user_id=1)
    bronze_df = make_dataframe(
        spark, "bronze_files", support.bronze_files(target_trade, other_trade)
    )
    lake = Lake(spark, lake.root, bronze_df, {"user_id": "account"})
    users_df = make_dataframe(spark, "user_registry", support.users(XA=[1, 2]))
    erasure.erase_users(lake, users_df.filter("user_id = 1"), users_df)
    assert values(lake.bronze.read(), "content") == [other_trade]
    assert values(lake.silver("trades").read(), "user_id") == [2]


def test_compaction_does_not_restore_erased_files(spark, lake):
    lake = make_lake_with_bronze(
        spark, lake, support.bronze_files(make_trade_json(), make_trade_json(user_id=2))
    )
    UserDimension(lake).create_if_missing(
        make_dataframe(spark, "user_registry", support.users(XA=[1, 2]))
    )
    erasure.erase_users(lake, spark.range(1, 2).toDF("user_id"))
    bronze.compact(lake)
    assert values(lake.bronze.read(), "content") == [make_trade_json(user_id=2)]


def test_erasure_removes_records_from_landing_archive(spark, lake):
    contents = {
        "tok_a.json": make_trade_json(),
        "tok_b.json": make_trade_json(user_id=2),
    }
    lake = make_lake_with_bronze(
        spark, lake, [make_bronze_file(*file) for file in contents.items()]
    )
    archive_landing_files(
        lake,
        make_dataframe(
            spark,
            "landing_files",
            [make_landing_file(*file) for file in contents.items()],
        ),
    )
    UserDimension(lake).create_if_missing(
        make_dataframe(spark, "user_registry", support.users(XA=[1, 2]))
    )
    superseded_paths = values(
        erasure.erase_users(lake, spark.range(1, 2).toDF("user_id")), "path"
    )
    assert values(lake.audit("landing_archive").read(), "content") == [
        contents["tok_b.json"]
    ]
    assert sum("/landing_archive/" in path for path in superseded_paths) == 1


def test_erasure_covers_tables_not_derived_from_bronze(spark, lake):
    lake = make_lake_with_bronze(
        spark, lake, support.bronze_files(make_trade_json(user_id=2))
    )
    dimension = UserDimension(lake)
    user_ids_df = spark.range(1, 2).toDF("user_id")
    registry_df = make_dataframe(spark, "user_registry", support.users(XA=[2]))
    dimension.create_if_missing(registry_df)
    erasure.erase_users(lake, user_ids_df)

    other_trades = [support.trade(time_at(days=1), transaction_id="u", user_id=2)]
    other_trades.append(support.trade(transaction_id="v", user_id=None))
    trades_df = make_dataframe(spark, "trades", [support.trade(), *other_trades])
    streaming_table = lake.silver(DISTINCT_TRADES)
    batch = Batch(DISTINCT_TRADES, 7)
    streaming_table.append(trades_df, batch)
    silver.merge_trades(lake, trades_df)
    dimension.rejected.append(
        make_dataframe(spark, "user_updates", [support.make_user_update(1, 1, None)])
    )
    publish_history(
        lake,
        registry_df,
        make_dataframe(spark, "user_updates", [support.make_user_update(2, 1, "XB")]),
    )
    affected_files = {
        file for file in streaming_table.read().inputFiles() if "2026-01-02" in file
    }
    unaffected_files = set(streaming_table.read().inputFiles()) - affected_files

    superseded_paths = values(erasure.erase_users(lake, user_ids_df), "path")
    for table in (streaming_table, silver.current_trades(lake)):
        assert values(table.read(), "user_id") == [None, 2]
    assert values(lake.gold(COUNTRY_HISTORY).read(), "user_id") == [2]
    assert dimension.rejected.read().isEmpty() and streaming_table.has_applied(batch)
    assert unaffected_files < set(streaming_table.read().inputFiles())
    assert {
        file
        for file in affected_files | unaffected_files
        if any(path in file for path in superseded_paths)
    } == affected_files
    version_files = sorted(Path(lake.root).rglob("*.json"))
    erasure.erase_users(lake, user_ids_df)
    assert sorted(Path(lake.root).rglob("*.json")) == version_files
