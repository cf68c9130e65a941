"""Silver to gold: full refresh of the five rollup tables."""

from collections.abc import Mapping
from functools import partial
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpoint_with_metric, run_concurrently
from tapelake.lake import Lake, RefreshResult
from tapelake.operators.rollups import PRICE_TABLES, TRADE_TABLES, build_gold_tables
from tapelake.sources.exports import new_run_id
from tapelake.sources.tables import Batch


def refresh_gold(
    lake: Lake, trades: DataFrame, ticks: DataFrame | None, users: DataFrame
) -> RefreshResult:
    """Rebuild and export the gold tables under one run ID. Without ticks, skip the price tables."""
    run_id = new_run_id()
    return publish(lake, run_id, build_gold_tables(trades, ticks, users))


def refresh_from_silver(lake: Lake, users: DataFrame) -> RefreshResult:
    """Rebuild gold from the lake's silver tables. The ticks table is optional."""
    trades = lake.silver("trades")
    ticks = lake.silver("ticks")
    return refresh_gold(
        lake, trades.read(), ticks.read() if ticks.exists() else None, users
    )


def refresh_if_stale(lake: Lake, users: DataFrame) -> RefreshResult:
    """Run ``refresh_from_silver`` if silver, users or gold changed since this job last ran."""
    user_hash = F.xxhash64("user_id", "country_code").cast("decimal(38)")
    users, checksum = checkpoint_with_metric(users, F.sum(user_hash))
    inputs = [
        checksum,
        *(lake.silver(name).version().folders for name in ("trades", "ticks")),
    ]
    daily = lake.gold("daily")
    fingerprint = _compute_fingerprint(lake, inputs)
    if daily.last_applied(fingerprint.source) == fingerprint.number:
        return RefreshResult(new_run_id(), {})
    report = refresh_from_silver(lake, users)
    daily.note(_compute_fingerprint(lake, inputs))
    return report


def publish(lake: Lake, run_id: str, rollups: Mapping[str, DataFrame]) -> RefreshResult:
    """Overwrite and export the given gold tables, sorting each file by period and grouping keys.

    Nothing is published until every table is written, so a failed run leaves the existing tables
    unchanged.
    """
    tables = {name: lake.gold(name) for name in rollups}
    writes = {
        name: partial(tables[name].draft, _sort_rollup(rollups[name]))
        for name in tables
    }
    drafts = run_concurrently(lake.spark, writes)
    outputs = {name: table.publish(drafts[name]) for name, table in tables.items()}
    exported = lake.exports.write(
        run_id, {name: table.read() for name, table in tables.items()}
    )
    return RefreshResult(
        run_id, outputs | {f"{name}_export": exported[name] for name in exported}
    )


def read_published_tables(lake: Lake) -> dict[str, DataFrame]:
    """Return the published gold tables, keyed by name."""
    tables = {name: lake.gold(name) for name in (*TRADE_TABLES, *PRICE_TABLES)}
    return {name: table.read() for name, table in tables.items() if table.exists()}


def _compute_fingerprint(lake: Lake, inputs: list) -> Batch:
    """Hash ``inputs`` and the gold tables' folder names, which change on every write."""
    folders = [
        lake.gold(name).version().folders for name in (*TRADE_TABLES, *PRICE_TABLES)
    ]
    digest = blake2b(repr([inputs, folders]).encode(), digest_size=7).digest()
    return Batch("rebuild", int.from_bytes(digest))


def _sort_rollup(rollup: DataFrame) -> DataFrame:
    sort_keys = rollup.columns[: rollup.columns.index("avg_price")]
    return rollup.sortWithinPartitions(*sort_keys)
