"""Bronze-to-silver jobs: full refreshes, backfills, upserts and quarantine handling."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import cached, checkpointed, run_concurrently
from tapelake.functions.times import DateRange, day_of, full_time
from tapelake.lake import TICK_EXPORT, Lake, RefreshResult
from tapelake.operators import cleaning
from tapelake.operators.frames import union_with_label
from tapelake.operators.records import parse_records
from tapelake.operators.trade_quality import DEDUP_COLUMNS, VERSION_ORDER
from tapelake.schemas import TICK_FIELDS, TRADE_FIELDS
from tapelake.sources.exports import new_run_id
from tapelake.sources.keyed import UpsertTable
from tapelake.sources.tables import (
    BY_EVENT_DATE,
    Batch,
    WriteResult,
    event_date_partitions,
)

# Resets replay progress, since a rebuilt table has no records recovered from quarantine.
_NO_REPLAY_BATCH = Batch("replay", -1)

_SILVER_FIELDS = (*TRADE_FIELDS, *TICK_FIELDS)


@dataclass(frozen=True)
class ParsedBronze:
    """Cached bronze ``records`` as of ``state``, along with their mean price."""

    state: Batch
    records: DataFrame
    mean_price: Column


@contextmanager
def parsed_bronze(
    lake: Lake, fields: Sequence[str] = _SILVER_FIELDS, for_replay: bool = True
) -> Iterator[ParsedBronze]:
    """Parse and cache all of bronze so ``refresh`` and ``replay_quarantine`` can share it."""
    state = _bronze_state(lake)
    with cached(_read_bronze_records(lake, fields, for_replay=for_replay)) as records:
        # Computing the mean materializes the cache, so concurrent writes don't each populate it.
        yield ParsedBronze(state, records, _mean_price(records))


def refresh(lake: Lake, parsed: ParsedBronze | None = None) -> RefreshResult:
    """Rebuild both silver tables from all of bronze and export the ticks under a new run id.

    Bronze is parsed once for all three outputs, or reused from ``parsed`` if provided. Neither
    table is published until both are written.
    """
    run_id = new_run_id()
    trades_table = lake.silver("trades")
    ticks_table = lake.silver("ticks")
    with (
        nullcontext(parsed) if parsed else parsed_bronze(lake, for_replay=False)
    ) as bronze:
        trades = cleaning.clean_trades(bronze.records, bronze.mean_price)
        ticks = cleaning.clean_ticks(bronze.records)
        writes = {
            "trades": partial(trades_table.draft, trades),
            "ticks": partial(ticks_table.draft, ticks),
        }
        staged = run_concurrently(lake.spark, writes)
        outputs = {
            "silver_trades": trades_table.publish(
                staged["trades"], None, _NO_REPLAY_BATCH
            ),
            "silver_ticks": ticks_table.publish(
                staged["ticks"], None, _NO_REPLAY_BATCH
            ),
            "tick_export": lake.exports.write(run_id, {TICK_EXPORT: ticks})[
                TICK_EXPORT
            ],
        }
    ticks_table.note(bronze.state)
    return RefreshResult(run_id, outputs)


def refresh_if_stale(lake: Lake) -> RefreshResult:
    """Run ``refresh`` unless the last one completed and bronze has not changed since."""
    if lake.silver("ticks").has_applied(_bronze_state(lake)):
        return RefreshResult(new_run_id(), {})
    return refresh(lake)


def refresh_trades(lake: Lake) -> WriteResult:
    """Rebuild only the trade table."""
    with cached(_read_bronze_records(lake, TRADE_FIELDS)) as records:
        return lake.silver("trades").replace(
            cleaning.clean_trades(records), None, _NO_REPLAY_BATCH
        )


def refresh_ticks(lake: Lake) -> WriteResult:
    """Rebuild only the tick table."""
    ticks = cleaning.clean_ticks(_read_bronze_records(lake, TICK_FIELDS))
    return lake.silver("ticks").replace(ticks, None, _NO_REPLAY_BATCH)


def backfill_ticks(lake: Lake, dates: DateRange) -> WriteResult:
    """Rebuild the tick partitions for ``dates``, reading only the matching bronze folders.

    Ticks from those folders that an earlier quarantine replay recovered are recovered again.
    """
    table = lake.silver("ticks")
    ticks = cleaning.clean_ticks(_read_bronze_records(lake, TICK_FIELDS, dates.days()))
    if (
        last_replayed := table.last_applied(_NO_REPLAY_BATCH.source)
    ) > _NO_REPLAY_BATCH.number:
        files = lake.bronze.read(dates.days()).filter(
            F.col("ingest_number") <= last_replayed
        )
        records = parse_records(files, cleaning.VALIDATION_FIELDS, lake.member_names)
        reparsed = _reparse_bad_timestamps(
            lake, cleaning.get_rejected_files(records, "modified_at"), TICK_FIELDS
        )
        ticks = ticks.union(cleaning.clean_ticks(reparsed))
    return table.replace(
        ticks.filter(dates.covers("event_ts")), event_date_partitions(dates)
    )


def current_trades(lake: Lake) -> UpsertTable:
    """Return the table holding the latest version of each transaction."""
    (partition_spec,) = BY_EVENT_DATE.items()
    path = lake.silver("current_trades").path
    columns = (*DEDUP_COLUMNS, "arrived_at")
    return UpsertTable(lake.spark, path, columns, VERSION_ORDER, partition_spec)


def merge_trades(lake: Lake, updates: DataFrame) -> WriteResult:
    """Upsert ``updates`` into ``current_trades``, writing only the latest versions.

    An amendment supersedes the previous row even if it moves the trade to another date partition.
    """
    return current_trades(lake).merge(updates)


def publish_quarantine(lake: Lake) -> WriteResult:
    """Publish the bronze files rejected by both silver tables, with their content and reason."""
    records = parse_records(
        lake.bronze.read(), cleaning.VALIDATION_FIELDS, lake.member_names
    )
    return lake.audit("quarantine").replace(cleaning.get_rejected_files(records))


def replay_quarantine(lake: Lake, parsed: ParsedBronze | None = None) -> DataFrame:
    """Idempotently append to silver the records rejected only for their timestamp format.

    Returns the outcome of each file with a bad timestamp; files that still fail stay quarantined.
    A rebuild reapplies strict timestamp parsing, so replay after each one. Pass the same
    ``parsed`` to both to read bronze only once.
    """
    fields = (*cleaning.VALIDATION_FIELDS, "price")
    with nullcontext(parsed) if parsed else parsed_bronze(lake, fields) as bronze:
        records = bronze.records
        mean_price = bronze.mean_price
        rejected = checkpointed(
            cleaning.get_rejected_files(records, "modified_at", "ingest_number")
        )
    replay_batch = Batch(_NO_REPLAY_BATCH.source, bronze.state.number)
    reparsed = checkpointed(_reparse_bad_timestamps(lake, rejected, _SILVER_FIELDS))
    outcomes = cleaning.replay_outcomes(reparsed, mean_price)

    def append(table_name: str, clean: Callable[[DataFrame], DataFrame]) -> None:
        table = lake.silver(table_name)
        start = table.last_applied(replay_batch.source) + 1
        if start <= replay_batch.number:
            pending = reparsed.filter(
                F.col("ingest_number").between(start, replay_batch.number)
            )
            table.append(clean(pending), replay_batch)

    remaining = rejected.join(
        outcomes.filter("outcome != 'rejected'"), "file_path", "left_anti"
    )
    writes = {
        "trades": partial(
            append, "trades", partial(cleaning.clean_trades, mean_price=mean_price)
        ),
        "ticks": partial(append, "ticks", cleaning.clean_ticks),
    }
    run_concurrently(lake.spark, writes)
    lake.audit("quarantine").replace(remaining.drop("modified_at", "ingest_number"))
    return outcomes


def describe_outputs(lake: Lake) -> DataFrame:
    """Return daily row count, mean price and last event time for silver and the latest export."""
    renames = {"last_price": "price"}
    outputs = {
        "silver_trades": lake.silver("trades").read(),
        "silver_ticks": lake.silver("ticks").read().withColumnsRenamed(renames),
        "tick_export": lake.exports.latest(TICK_EXPORT).withColumnsRenamed(renames),
    }
    return (
        union_with_label("output_name", outputs)
        .groupBy("output_name", day_of("event_ts"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("price").alias("avg_price"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def _bronze_state(lake: Lake) -> Batch:
    return Batch("bronze", lake.bronze.last_ingest_number())


def _mean_price(records: DataFrame) -> Column:
    """Eagerly compute the mean price as a literal column; null if no record has a price."""
    return F.lit(records.agg(F.avg("price")).first()[0]).cast("double")


def _reparse_bad_timestamps(
    lake: Lake, rejected: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Reparse files rejected as ``bad_time``, accepting any complete timestamp."""
    bad_time_files = rejected.filter("reason = 'bad_time'")
    return parse_records(bad_time_files, fields, lake.member_names, full_time)


def _read_bronze_records(
    lake: Lake,
    fields: Sequence[str],
    days: Sequence[date] | None = None,
    for_replay: bool = False,
) -> DataFrame:
    """Parse bronze and drop the raw content, keeping it for rejected files if ``for_replay``."""
    if for_replay:
        records = parse_records(lake.bronze.read(days), fields, lake.member_names)
        return cleaning.clear_raw_unless_rejected(records).drop(
            "folder_date", "landing_name"
        )
    files = lake.bronze.read(days).select("modified_at", "content")
    return parse_records(files, fields, lake.member_names).drop("content")
