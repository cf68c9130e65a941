"""Test that streaming results match batch results regardless of micro-batch splits and restarts."""

import os
import random
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapelake.functions.paths import date_partition_path
from tapelake.jobs.users import UserDimension
from tapelake.sources.inputs import stream_input
from tapelake.sources.landing import Landing
from tapelake.streaming import landing, polls, prices, trades
from tapelake.streaming.sinks import for_each_batch, await_queries
from tests.support import (
    assert_matches_sql,
    time_at,
    make_landing_file,
    poll,
    read_table_rows,
    tick,
    make_trade_json,
    values,
    write_table,
)

NUM_BATCHES = 3


class StreamInputDirectory:
    """A directory of streaming input tables, appended to one Parquet file at a time."""

    def __init__(self, spark, folder):
        self._spark = spark
        self.folder = folder
        self._files = 0

    def deliver(self, table_name, rows):
        self._files += 1
        path = write_table(
            self.folder / f"{table_name}.parquet" / f"{self._files}.parquet",
            table_name,
            rows,
        )
        os.utime(path, (self._files, self._files))

    def stream(self, table_name):
        return stream_input(
            self._spark, str(self.folder), table_name, files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "inbox")


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = Path(lake.path("checkpoints")).rglob("commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdecimal()
    )
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink()


@dataclass(frozen=True)
class StreamJobSpec:
    """A streaming job's start function, input tables, output reader and required input order."""

    start: Callable
    inputs: tuple[str, ...]
    read: Callable
    order: tuple[str, ...] = ()


STREAM_JOBS = {
    "stream_landing_to_gold": StreamJobSpec(
        landing.start_hourly_rollup,
        ("landing_files",),
        lambda lake: lake.gold(landing.LIVE_HOURLY).read(),
    ),
    "stream_country_daily": StreamJobSpec(
        trades.start_country_rollup,
        ("trades", "user_registry"),
        lambda lake: trades.live_country_daily(lake).figures().drop("last_increment"),
    ),
    "stream_price_hourly_closed": StreamJobSpec(
        prices.start_closed_hours,
        ("price_ticks",),
        prices.CLOSED_HOURS.read,
        ("arrived_at",),
    ),
    "stream_latest_price": StreamJobSpec(
        prices.start_price_board,
        ("price_ticks",),
        lambda lake: lake.gold(prices.PRICE_BOARD).read(),
    ),
    "stream_silver_ticks": StreamJobSpec(
        polls.start_ticks, ("exchange_polls",), polls.LIVE_TICKS.read
    ),
    "stream_feed_alerts": StreamJobSpec(
        polls.start_alerts,
        ("exchange_polls",),
        polls.read_alerts,
        ("polled_at", "poll_id"),
    ),
    "stream_trade_dedup": StreamJobSpec(
        trades.start_deduplication,
        ("trades",),
        lambda lake: lake.silver(trades.DISTINCT_TRADES).read(),
    ),
    "stream_user_upsert": StreamJobSpec(
        trades.start_user_upserts,
        ("user_updates", "user_registry"),
        lambda lake: UserDimension(lake).read(),
    ),
    "stream_trades_versus_market": StreamJobSpec(
        trades.start_market_comparison,
        ("trades", "price_ticks"),
        lambda lake: lake.gold(trades.MARKET_COMPARISON).read(),
    ),
}


def split_into_batches(rows, sort_keys=()):
    random.Random(0).shuffle(rows)
    if sort_keys:
        rows.sort(key=itemgetter(*sort_keys))
    batch_size = len(rows) // NUM_BATCHES + 1
    return [rows[i * batch_size : (i + 1) * batch_size] for i in range(NUM_BATCHES)]


def test_ingest_processes_each_file_exactly_once_across_restarts(
    lake, inbox, awkward_dir
):
    landing_zone = Landing(str(inbox.folder / "landing_files.parquet"), "table")
    reports = []
    for batch in split_into_batches(read_table_rows(awkward_dir, "landing_files")):
        inbox.deliver("landing_files", batch)
        await_queries(landing.start_ingest(lake, landing_zone, report=reports.append))
        delete_last_commit(lake)
    bronze_df = lake.bronze.read().select(
        F.col("landing_name").alias("file_name"),
        date_partition_path(F.col("folder_date")).alias("folder"),
        "content",
    )
    assert_matches_sql(bronze_df, awkward_dir, "stream_bronze_ingest")
    assert sum(report.moved for report in reports) == bronze_df.count()


def test_ingest_polls_directory_with_trigger_interval_and_file_limit(lake, tmp_path):
    (tmp_path / "landing").mkdir()
    # The first file is intentionally truncated.
    for i, content in enumerate(["{cut", make_trade_json(), make_trade_json()]):
        (tmp_path / "landing" / f"tok_{i}.json").write_text(content)
    landing_zone = Landing(str(tmp_path / "landing"))
    reports = []
    query = landing.start_ingest(
        lake, landing_zone, timedelta(seconds=0.1), 2, report=reports.append
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert [report.scanned for report in reports] == [2, 1]
    assert values(lake.bronze.read(), "landing_name") == ["tok_1.json", "tok_2.json"]


def test_updated_mean_price_restates_earlier_hours(lake, inbox):
    def ingest_and_read_hourly_prices(file_id, content):
        inbox.deliver(
            "landing_files", [make_landing_file(f"tok_{file_id}.json", content)]
        )
        await_queries(landing.start_hourly_rollup(lake, inbox.stream("landing_files")))
        return dict(
            values(lake.gold(landing.LIVE_HOURLY).read(), "hour_ts", "avg_price")
        )

    assert ingest_and_read_hourly_prices("a", make_trade_json(price=None)) == {}
    assert ingest_and_read_hourly_prices(
        "b", make_trade_json(price=2, event_ts=None)
    ) == {time_at(): 2.0}
    assert ingest_and_read_hourly_prices(
        "c", make_trade_json(price=6, event_ts=None)
    ) == {time_at(): 4.0}


def test_alert_opens_on_third_failure_and_closes_on_recovery(lake, inbox):
    def ingest_and_read_alerts(*poll_ids, fetch_ok=False):
        inbox.deliver(
            "exchange_polls", [poll(poll_id, fetch_ok=fetch_ok) for poll_id in poll_ids]
        )
        await_queries(polls.start_alerts(lake, inbox.stream("exchange_polls")))
        return values(
            polls.read_alerts(lake), "alerted_at", "failed_polls", "recovered_at"
        )

    assert ingest_and_read_alerts(1, 2) == []
    assert ingest_and_read_alerts(3) == [(time_at(seconds=3), 3, None)]
    assert ingest_and_read_alerts(4, 5) == [(time_at(seconds=3), 5, None)]
    assert ingest_and_read_alerts(6, fetch_ok=True) == [
        (time_at(seconds=3), 5, time_at(seconds=6))
    ]


def test_hourly_window_closes_two_hours_after_end_and_quarantines_out_of_window_ticks(
    lake, inbox
):
    def ingest_and_read_closed_hours(*ticks):
        inbox.deliver("price_ticks", ticks)
        start_fns = (prices.start_closed_hours, prices.start_untimely_ticks)
        await_queries(
            *(start_fn(lake, inbox.stream("price_ticks")) for start_fn in start_fns)
        )
        return values(prices.CLOSED_HOURS.read(lake), "hour_ts", "tick_count")

    future_tick = tick(time_at(days=9), 7.0, arrived_at=time_at(hours=1))
    late_tick = tick(time_at(), 8.0, arrived_at=time_at(hours=4))
    assert (
        ingest_and_read_closed_hours(
            tick(), future_tick, tick(time_at(hours=3, microseconds=-1))
        )
        == []
    )
    assert ingest_and_read_closed_hours(tick(time_at(hours=3))) == [(time_at(), 1)]
    assert ingest_and_read_closed_hours(late_tick) == [(time_at(), 1)]
    assert values(prices.OUT_OF_WINDOW_TICKS.read(lake), "last_price") == [7.0, 8.0]


def test_query_failure_stops_other_queries(lake, inbox):
    def fail_batch(batch_df, batch):
        raise OSError("lost disk")

    inbox.deliver("price_ticks", [tick()])
    long_running_query = prices.start_untimely_ticks(
        lake, inbox.stream("price_ticks"), timedelta(seconds=1)
    )
    with pytest.raises(Exception, match="lost disk"):
        await_queries(
            long_running_query,
            for_each_batch(inbox.stream("price_ticks"), lake, "x", fail_batch, None),
        )
    assert not long_running_query.isActive
