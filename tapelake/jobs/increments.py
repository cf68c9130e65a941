"""Incremental gold updates whose cost scales with new data rather than total lake size."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import (
    cached,
    checkpointed,
    checkpoint_with_metric,
    run_concurrently,
)
from tapelake.functions.times import DAY, HOUR, hour_of, utc_literal
from tapelake.jobs import gold
from tapelake.lake import Lake, RefreshResult
from tapelake.operators import cleaning, rollups
from tapelake.operators.frames import union_by_name
from tapelake.operators.narrowing import semi_join
from tapelake.operators.records import parse_records
from tapelake.schemas import SERIES_KEYS, TICK_FIELDS, TRADE_FIELDS
from tapelake.sources.exports import new_run_id
from tapelake.sources.tables import Batch, Table, WriteResult


class RunningTotals:
    """Persisted aggregates that apply each incremental batch exactly once.

    Storing sums instead of averages lets late-arriving rows be merged without rereading earlier
    ones. The first of ``keys`` is the period column; only affected month partitions are rewritten.
    """

    def __init__(self, lake: Lake, name: str, keys: Sequence[str]) -> None:
        self.table = _monthly_table(lake, name, keys[0])
        self._keys = keys

    def add(self, totals: DataFrame, batch: Batch) -> WriteResult:
        """Merge ``totals`` into the table, unless ``batch`` has already been applied.

        Each row's ``last_increment`` records the last batch that updated it.
        """
        if self.table.has_applied(batch):
            return WriteResult(self.table.path, 0)
        updates = totals.withColumn("last_increment", F.lit(batch.number))
        if not self.table.exists():
            return self.table.replace(updates, batch=batch)
        with cached(updates):
            affected_partitions = self.table.partitions_of(updates)
            combined = union_by_name([self.table.read(affected_partitions), updates])
            return self.table.replace(
                rollups.merge_totals(combined, *self._keys), affected_partitions, batch
            )

    def figures(self) -> DataFrame:
        """Return the totals with their average prices."""
        return rollups.figures(self.table.read())


def running_hourly(lake: Lake) -> RunningTotals:
    """Return the hourly trade rollup maintained by ``add_trades``."""
    return RunningTotals(lake, "running_hourly", ["hour_ts"])


def add_trades(lake: Lake, new_trades: DataFrame, batch_number: int) -> WriteResult:
    """Add new trades to the running hourly rollup. Batch numbers must be increasing."""
    totals = rollups.trade_totals(new_trades, hour_of("event_ts"))
    return running_hourly(lake).add(totals, Batch("increments", batch_number))


def refresh_incrementally(lake: Lake, users: DataFrame) -> RefreshResult:
    """Refresh all five gold tables, parsing only new bronze files.

    The result matches a full rebuild of silver and gold, including price imputation, because totals
    are stored before imputation. Countries reflect the current ``users``: if a user was added,
    removed or changed country, the days on which they traded are recomputed from per-user totals.
    """
    run_id = new_run_id()
    latest_batch = Batch("bronze", lake.bronze.last_ingest_number())
    trades = RunningTotals(lake, "hour_totals", ["period_ts"])
    prices = RunningTotals(lake, "price_totals", ["hour_ts", *SERIES_KEYS])
    user_totals = _monthly_table(lake, "user_day_totals", "day_ts")
    # An interrupted run may have left one table a batch ahead of the others.
    tables = (trades.table, prices.table, user_totals)
    trades_offset, prices_offset, users_offset = (
        table.last_applied(latest_batch.source) for table in tables
    )
    files = lake.bronze.ingested_after(min(trades_offset, prices_offset, users_offset))
    fields = (*TRADE_FIELDS, *TICK_FIELDS)
    parsed = parse_records(
        files.select("ingest_number", "content"), fields, lake.member_names
    )

    with cached(parsed.drop("content"), fill=True) as records:

        def get_records_after(offset: int) -> DataFrame:
            return records.filter(
                F.col("ingest_number").between(offset + 1, latest_batch.number)
            )

        def update_country_totals() -> DataFrame:
            if users_offset < latest_batch.number:
                user_totals.append(
                    _aggregate_daily_user_totals(get_records_after(users_offset)),
                    latest_batch,
                )
            return _update_daily_country_totals(lake, user_totals, users)

        new_trades = cleaning.aggregate_before_imputation(
            get_records_after(trades_offset), HOUR
        )
        new_ticks = get_records_after(prices_offset).filter(cleaning.is_tick())
        new_prices = rollups.price_totals(new_ticks, hour_of("event_ts"))
        writes = {
            "trades": partial(trades.add, new_trades, latest_batch),
            "prices": partial(prices.add, new_prices, latest_batch),
            "countries": update_country_totals,
        }
        country_totals = run_concurrently(lake.spark, writes)["countries"]

    hourly_totals = trades.table.read()
    tables = rollups.roll_up_hourly_totals(
        _impute_missing_prices(hourly_totals, hourly_totals),
        prices.table.read().drop("last_increment"),
        _impute_missing_prices(
            country_totals.withColumnRenamed("day_ts", "period_ts"),
            hourly_totals,
            "country_code",
        ),
    )
    return gold.publish(lake, run_id, tables)


def reset_totals(lake: Lake) -> None:
    """Force a full recompute on the next ``refresh_incrementally``.

    Required after files are removed from bronze.
    """
    user_table_names = ("country_day_totals", "user_countries", "user_day_totals")
    for name in (*user_table_names, "hour_totals", "price_totals"):
        if (table := lake.gold(name)).exists():
            sources = table.version().applied
            table.publish(
                table.draft(table.read(())), None, *(Batch(s, -1) for s in sources)
            )


def _update_daily_country_totals(
    lake: Lake, user_totals: Table, users: DataFrame
) -> DataFrame:
    """Update the pre-imputation totals per day and country from ``user_totals`` and ``users``.

    The table records the versions of ``user_totals`` and the user snapshot it was built from. If an
    interrupted run left the snapshot ahead of the table, every day is recomputed.
    """
    totals = lake.gold("country_day_totals")
    user_snapshot = lake.gold("user_countries")
    users = checkpointed(users.select("user_id", "country_code"))
    to_recompute, unchanged = user_totals.read(), []
    if totals.last_applied("users") == user_snapshot.version().number:
        affected_totals = [
            user_totals.read(added_after=totals.last_applied("user_days"))
        ]
        occurrences = (
            union_by_name([users, user_snapshot.read()]).groupBy(*users.columns).count()
        )
        changed_users, change_count = checkpoint_with_metric(
            occurrences.filter("count = 1"), F.count("*")
        )
        if change_count:
            affected_totals.append(semi_join(to_recompute, changed_users, ["user_id"]))
            user_snapshot.replace(users)
        stale_days = (
            union_by_name(affected_totals).select("day_ts").distinct().collect()
        )
        is_stale = F.col("day_ts").isin([utc_literal(day) for (day,) in stale_days])
        to_recompute = to_recompute.filter(is_stale)
        unchanged = [totals.read().filter(~is_stale)]
    else:
        user_snapshot.replace(users)
    recomputed = rollups.merge_totals(
        to_recompute.join(users, "user_id"), "day_ts", "country_code"
    )
    draft = totals.draft(union_by_name([recomputed, *unchanged]))
    user_totals.pack()
    source_tables = {"users": user_snapshot, "user_days": user_totals}
    totals.publish(
        draft, None, *(Batch(n, t.version().number) for n, t in source_tables.items())
    )
    return totals.read()


def _monthly_table(lake: Lake, name: str, period_col: str) -> Table:
    partition_exprs = {
        "month": f"coalesce(left(cast({period_col} AS string), 7), 'none')"
    }
    return Table(lake.spark, lake.path(f"gold/{name}"), partition_exprs)


def _aggregate_daily_user_totals(records: DataFrame) -> DataFrame:
    totals = cleaning.aggregate_before_imputation(records, DAY, "user_id")
    return totals.dropna(subset=["period_ts", "user_id"]).withColumnRenamed(
        "period_ts", "day_ts"
    )


def _impute_missing_prices(
    raw_totals: DataFrame, all_totals: DataFrame, *keys: str
) -> DataFrame:
    imputed = cleaning.impute_totals(raw_totals, all_totals).filter(
        F.col("price_sum").isNotNull()
    )
    metric_cols = ("price_sum", "total_volume", "total_notional", "tx_count")
    return imputed.select(F.col("period_ts").alias("hour_ts"), *keys, *metric_cols)
