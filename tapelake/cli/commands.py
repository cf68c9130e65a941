"""CLI command handlers. Each handler's docstring is used as its help text."""

import json
import logging
import os
from argparse import Namespace
from dataclasses import fields, is_dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapelake.functions.times import DateRange
from tapelake.jobs import (
    bronze,
    cycle,
    erasure,
    gold,
    increments,
    polling,
    reports,
    silver,
    sweep,
)
from tapelake.jobs.dashboard import Dashboard
from tapelake.jobs.export_history import ExportHistory
from tapelake.jobs.users import UserDimension
from tapelake.lake import Lake
from tapelake.operators.dashboard import Filters
from tapelake.plans.catalog import all_plans
from tapelake.schemas import INPUT_SCHEMAS
from tapelake.sources.bronze import read_legacy_bronze
from tapelake.sources.database import UserDatabase
from tapelake.sources.inputs import (
    empty_dataframe,
    read_input,
    read_parquet,
    stream_input,
)
from tapelake.sources.landing import Landing
from tapelake.sources.tables import WriteResult, write_and_count
from tapelake.streaming import landing, polls, prices, trades
from tapelake.streaming.sinks import await_queries

PASSWORD_ENV_VAR = "TAPELAKE_DATABASE_PASSWORD"

# Streaming jobs and their input tables. All inputs except user_registry are read as streams.
STREAMS = {
    "hourly": (landing.start_hourly_rollup, ["landing_files"]),
    "ticks": (polls.start_ticks, ["exchange_polls"]),
    "alerts": (polls.start_alerts, ["exchange_polls"]),
    "closed-hours": (prices.start_closed_hours, ["price_ticks"]),
    "untimely-ticks": (prices.start_untimely_ticks, ["price_ticks"]),
    "price-board": (prices.start_price_board, ["price_ticks"]),
    "countries": (trades.start_country_rollup, ["trades", "user_registry"]),
    "distinct-trades": (trades.start_deduplication, ["trades"]),
    "market": (trades.start_market_comparison, ["trades", "price_ticks"]),
    "users": (trades.start_user_upserts, ["user_updates", "user_registry"]),
}


def envelopes(spark: SparkSession, args: Namespace) -> None:
    """Wrap exchange answers in JSON envelopes and deliver them to landing as a bundle."""
    polls_df = read_parquet(spark, args.polls, "exchange_polls")
    _print_json(
        polling.deliver_envelopes(
            polls_df, _landing_path(args), args.exchanges, args.asset
        )
    )


def validate(spark: SparkSession, args: Namespace) -> int:
    """Validate polls; exit with 2 if a collector's last iteration has a failure."""
    polls_df = read_parquet(spark, args.polls, "exchange_polls")
    validation = polling.validate_polls(_build_lake(spark, args), polls_df)
    _print_json(validation)
    return validation.exit_code


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Move valid JSON files from landing to bronze."""
    single_run = args.every is None and args.times is None
    options = bronze.IngestOptions(args.pattern, args.limit, single_run, args.dry_run)
    for _ in cycle.iterate_at_interval(args.every, args.times):
        report = bronze.ingest(
            _build_lake(spark, args), _build_landing(args).read(spark), options
        )
        if args.dry_run:
            _print_rows(report.files.orderBy("file_name"))
        _print_json(report)


def refresh_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver trade and tick tables from bronze, and export the ticks."""
    _print_json(silver.refresh(_build_lake(spark, args)))


def refresh_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and export the gold rollups from silver."""
    _print_json(gold.refresh_from_silver(_build_lake(spark, args), _users(spark, args)))


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Update and export the gold rollups from the bronze files that are new since the last time."""
    _print_json(
        increments.refresh_incrementally(_build_lake(spark, args), _users(spark, args))
    )


def run_cycles(spark: SparkSession, args: Namespace) -> int:
    """Run bronze, silver and gold in turn; exit with 1 if a stage of the last cycle failed."""
    lake = _build_lake(spark, args)
    read_users = partial(_users, spark, args)
    for _ in cycle.iterate_at_interval(args.every, args.times):
        report = cycle.run_cycle(
            lake, _build_landing(args), read_users, args.limit, args.pattern
        )
        _print_json(report)
    return 1 if report.errors else 0


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the dashboard's tables from the newest exports and publish them in gold."""
    lake = _build_lake(spark, args)
    filters = Filters(DateRange(args.first, args.last), args.exchanges, args.top)
    tables = Dashboard.load(lake.exports).tables(filters)
    _print_json(
        {
            name: lake.gold(f"dashboard_{name}").replace(df)
            for name, df in tables.items()
        }
    )


def upsert_users(spark: SparkSession, args: Namespace) -> None:
    """Upsert updates into the lake's user dimension, which starts as --users or empty."""
    dimension = UserDimension(_build_lake(spark, args))
    empty_users_df = empty_dataframe(spark, INPUT_SCHEMAS["user_registry"])
    dimension.create_if_missing(_users(spark, args) if args.users else empty_users_df)
    _print_json(dimension.upsert(read_parquet(spark, args.updates, "user_updates")))


def merge_trades(spark: SparkSession, args: Namespace) -> None:
    """Merge trades into the silver table that has one current row per transaction."""
    _print_json(
        silver.merge_trades(
            _build_lake(spark, args), read_parquet(spark, args.trades, "trades")
        )
    )


def add_trades(spark: SparkSession, args: Namespace) -> None:
    """Add an increment of trades to the running hourly rollup, unless it was added before."""
    new_trades_df = read_parquet(spark, args.trades, "trades")
    _print_json(
        increments.add_trades(_build_lake(spark, args), new_trades_df, args.increment)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of dates of the silver tick table and leave the others as they are."""
    if args.first == date.min or args.last == date.max:
        raise ValueError("A backfill needs both --first and --last.")
    _print_json(
        silver.backfill_ticks(
            _build_lake(spark, args), DateRange(args.first, args.last)
        )
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish the bronze files that reach neither silver table, with the reason."""
    _print_json(silver.publish_quarantine(_build_lake(spark, args)))


def replay(spark: SparkSession, args: Namespace) -> None:
    """Add to silver the records that it rejected only for the form of their time."""
    outcomes_df = silver.replay_quarantine(_build_lake(spark, args))
    _print_json(dict(outcomes_df.groupBy("outcome").count().collect()))


def sweep_landing(spark: SparkSession, args: Namespace) -> None:
    """Archive the landing files that bronze holds already."""
    report = sweep.archive_landing_files(
        _build_lake(spark, args),
        _build_landing(args).read(spark),
        args.release,
        args.dry_run,
    )
    if args.dry_run:
        _print_rows(report.files.orderBy("file_name"))
    _print_json(report)


def erase_users(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the lake, and list the paths that can still hold their records."""
    ids_df = spark.read.parquet(args.ids)
    users_df = _users(spark, args)
    _print_rows(erasure.erase_users(_build_lake(spark, args), ids_df, users_df))


def add_history(spark: SparkSession, args: Namespace) -> None:
    """Add the new tick exports to their history, after which they can be expired."""
    _print_json(ExportHistory(_build_lake(spark, args)).add())


def restore_export(spark: SparkSession, args: Namespace) -> None:
    """Write the ticks of an earlier export again, from the history."""
    ticks_df = ExportHistory(_build_lake(spark, args)).restore(args.export)
    _print_json(WriteResult(args.to, write_and_count(ticks_df, args.to)))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Pack scattered dates of bronze into large files, and copy in inherited files for good."""
    _print_json(bronze.compact(_build_lake(spark, args)))


def retention(spark: SparkSession, args: Namespace) -> None:
    """List replaced table folders and old exports, while no job is running. Deletes nothing."""
    lake = _build_lake(spark, args)
    expiry_df = reports.publish_expiry_list(
        lake, lake.exports.runs(args.table), args.table, args.keep
    )
    for folder in lake.unused_runs():
        _print_json({"folder": folder, "action": "expire"})
    _print_rows(expiry_df.orderBy("folder"))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on growing input tables; without --every, until they are drained."""
    start_job, table_names = STREAMS[args.job]
    inputs = [
        (
            read_input(spark, args.data, name)
            if name == "user_registry"
            else stream_input(spark, args.data, name, args.limit)
        )
        for name in table_names
    ]
    await_queries(start_job(_build_lake(spark, args), *inputs, args.every))


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Move files to bronze as they arrive; without --every, until landing is drained."""
    lake = _build_lake(spark, args)
    landing_zone = _build_landing(args)
    await_queries(
        landing.start_ingest(
            lake, landing_zone, args.every, args.limit, args.pattern, _print_json
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    logging.getLogger("tapelake").setLevel(logging.INFO)
    result_df = all_plans()[args.plan](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    legacy_bronze = read_legacy_bronze(spark, args.inherit) if args.inherit else None
    return Lake(spark, args.lake, legacy_bronze, args.members)


def _landing_path(args: Namespace) -> str:
    return args.landing or f"{args.lake}/landing"


def _build_landing(args: Namespace) -> Landing:
    return Landing(_landing_path(args), args.layout)


def _users(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.users is None:
        return UserDimension(_build_lake(spark, args)).read()
    if args.users.startswith("jdbc:"):
        password = os.environ.get(PASSWORD_ENV_VAR)
        return UserDatabase(
            args.users, args.users_table, args.users_login, password
        ).read(spark)
    return read_parquet(spark, args.users, "user_registry")


def _json_default(value: object) -> object:
    if is_dataclass(value):
        return {
            field.name: getattr(value, field.name)
            for field in fields(value)
            if field.repr
        }
    return str(value)


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        _print_json(row.asDict())


def _print_json(report: object) -> None:
    print(json.dumps(report, default=_json_default), flush=True)
