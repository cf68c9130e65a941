"""End-to-end tests of the CLI commands, invoked as a scheduler would invoke them."""

import json

import pytest

from tapelake.cli import main
from tests.support import (
    time_at,
    bronze_files,
    make_landing_file,
    poll,
    tick,
    tick_json,
    trade,
    make_trade_json,
    make_user_update,
    users,
    values,
    write_table,
)


@pytest.fixture
def run(spark, lake, capsys):
    """Run a command on the test lake, check its exit code, and return its last report or stderr."""

    def run_command(command, *arguments, exit_code=0):
        assert main([command, "--lake", lake.root, *map(str, arguments)]) == exit_code
        captured = capsys.readouterr()
        return (
            json.loads(captured.out.splitlines()[-1]) if captured.out else captured.err
        )

    return run_command


@pytest.fixture
def table(tmp_path):
    return lambda name, rows: write_table(tmp_path / f"{name}.parquet", name, rows)


def test_pipeline_from_polls_to_dashboard(lake, run, table):
    polls_path = table(
        "exchange_polls", [poll(1), poll(2, fetch_ok=False, payload=None)]
    )
    assert run("envelopes", "--polls", polls_path)["failed"] == 1
    assert run("ingest", "--layout", "bundles") == {
        "scanned": 2,
        "moved": 2,
        "skipped": 0,
    }
    assert run("silver")["outputs"]["silver_ticks"]["rows"] == 1
    run(
        "upsert-users",
        "--updates",
        table("user_updates", [make_user_update(1, 1, "XA")]),
    )
    assert run("gold")["outputs"]["price_daily"]["rows"] == 1
    assert (
        run("dashboard", "--first", "2026-01-02", "--exchanges", "binance")["ticks"][
            "rows"
        ]
        == 1
    )
    latest_price_df = (
        lake.gold("dashboard_panels").read().filter("panel = 'latest_price'")
    )
    assert values(latest_price_df, "label", "value") == [("binance", 0.25)]
    assert run("retention", "--table", "daily")["action"] == "keep"


def test_cycle_ingests_external_files_with_field_mapping(lake, run, table, tmp_path):
    (tmp_path / "in").mkdir()
    for index in (1, 2):
        (tmp_path / "in" / f"abc_{index}.json").write_text(
            make_trade_json(unit_price=10 * index)
        )
    source_args = (
        "--landing",
        tmp_path / "in",
        "--pattern",
        "abc_*",
        "--members",
        "price=unit_price",
    )
    registry_args = ("--users", table("user_registry", users(XA=[1])))
    assert run("ingest", *source_args, "--dry-run")["moved"] == 2
    assert (
        run("cycle", *source_args, *registry_args, "--limit", 1, "--times", 2)["errors"]
        == {}
    )
    assert values(lake.gold("country_daily").read(), "avg_price", "tx_count") == [
        (15.0, 2)
    ]
    assert run("stream-ingest", *source_args)["moved"] == 0


def test_maintenance_commands_on_inherited_bronze_table(run, table):
    inherit_args = (
        "--inherit",
        table("bronze_files", bronze_files(tick_json(), make_trade_json(), "[]")),
    )
    assert run("quarantine", *inherit_args)["rows"] == 1
    assert run("compact", *inherit_args)["rows"] == 3
    assert run("backfill", "--first", "2026-01-02", "--last", "2026-01-02")["rows"] == 1
    outputs = run("catch-up", "--users", table("user_registry", []))["outputs"]
    assert (outputs["hourly"]["rows"], outputs["country_daily"]["rows"]) == (1, 0)


def test_incremental_trade_commands(run, table):
    trades_path = table("trades", [trade(), trade(time_at(hours=1))])
    assert run("merge-trades", "--trades", trades_path)["rows"] == 1
    assert run("add-trades", "--trades", trades_path, "--increment", 0)["rows"] == 2


def test_stream_processes_all_available_input(lake, run, table, tmp_path):
    table("price_ticks", [tick(time_at(), 1.0), tick(time_at(minutes=1), 2.0)])
    run("stream", "price-board", "--data", tmp_path)
    assert values(lake.gold("price_board").read(), "last_price") == [2.0]


def test_named_query_writes_to_output_dir(spark, table, tmp_path):
    table("trades", [trade()])
    output_dir = str(tmp_path / "result")
    assert (
        main(["query", "trades_daily", "--data", str(tmp_path), "--output", output_dir])
        == 0
    )
    assert values(spark.read.parquet(output_dir), "tx_count") == [1]


@pytest.mark.parametrize(("fetch_ok", "exit_code"), [(True, 0), (False, 2)])
def test_failed_validation_exits_with_code_2(run, table, fetch_ok, exit_code):
    polls_path = table("exchange_polls", [poll(1, fetch_ok=fetch_ok)])
    assert (
        run("validate", "--polls", polls_path, exit_code=exit_code)["exit_code"]
        == exit_code
    )


@pytest.mark.parametrize(
    ("arguments", "reason"),
    [
        (["ingest"], "no landing zone"),
        (["ingest", "--limit", "0"], "at least 1"),
        (["cycle", "--every", "0"], "more than 0 seconds"),
        (["silver", "--members", "price"], "must look like"),
        (["dashboard"], "Run the gold job first"),
        (["dashboard", "--top", "31"], "from 5 to 30"),
        (["backfill", "--first", "2026-01-02"], "needs both"),
    ],
)
def test_invalid_invocation_exits_with_code_1_and_error_message(run, arguments, reason):
    assert reason in run(*arguments, exit_code=1)


def test_dry_run_lists_every_file(spark, lake, table, capsys):
    landing_path = table(
        "landing_files",
        [make_landing_file(f"tok_{n:03}.json", "{}") for n in range(300)],
    )
    source_args = ["--landing", str(landing_path), "--layout", "table"]
    assert main(["ingest", "--lake", lake.root, *source_args, "--dry-run"]) == 0
    *listed_files, counts = map(json.loads, capsys.readouterr().out.splitlines())
    assert [row["stored_name"] for row in listed_files] == [
        f"tok_{n:03}.json" for n in range(300)
    ]
    assert (
        counts["moved"] == 300
        and listed_files[-1]["folder"] == "year=2026/month=01/day=02"
    )
