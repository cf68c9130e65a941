"""Streaming jobs for exchange polls."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.execution import cached
from tapelake.lake import Lake
from tapelake.operators import outages
from tapelake.operators.polls import polls_to_ticks
from tapelake.sources.tables import Batch, Table
from tapelake.streaming.sinks import AppendOnlySink, for_each_batch

LIVE_TICKS = AppendOnlySink(
    "silver/live_ticks",
    "poll_id bigint, exchange string, quote_symbol string, event_ts timestamp_ntz, "
    "last_price double",
)

_OPEN_PARTITIONS = {"state=open"}


def start_ticks(
    lake: Lake, polls: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append a cleaned tick to the silver table ``LIVE_TICKS`` for every poll that has a price."""
    return LIVE_TICKS.start(polls_to_ticks(polls), lake, every)


def start_alerts(
    lake: Lake, polls: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Open an alert on a feed's third consecutive fetch failure and close it on recovery.

    Polls must arrive in time order. Open failure runs are stored in the alert table and updated in
    the same commit as the alerts. A stateful operator keyed by feed would have to sort all of a
    feed's polls in one task, which would fail on the backlog of a high-volume collector.
    """
    table = _failure_runs_table(lake)

    def update_alerts(batch_df: DataFrame, batch: Batch) -> None:
        if table.has_applied(batch):
            return
        open_runs_df = table.read(_OPEN_PARTITIONS) if table.exists() else None
        with cached(outages.failures(batch_df, open_runs_df)) as failures_df:
            runs_df = outages.find_failure_runs(failures_df)
            is_alerted_or_open = (
                F.col("alerted_at").isNotNull() | F.col("recovered_at").isNull()
            )
            table.replace(runs_df.filter(is_alerted_or_open), _OPEN_PARTITIONS, batch)

    outcomes_df = polls.select(*outages.FEED_KEYS, "polled_at", "poll_id", "fetch_ok")
    return for_each_batch(outcomes_df, lake, "feed_alerts", update_alerts, every)


def read_alerts(lake: Lake) -> DataFrame:
    """Return the latest state of each outage; ``recovered_at`` is null while it is ongoing."""
    return _failure_runs_table(lake).read().filter(F.col("alerted_at").isNotNull())


def _failure_runs_table(lake: Lake) -> Table:
    partition_by = {"state": "if(recovered_at IS NULL, 'open', 'closed')"}
    return Table(lake.spark, lake.path("audit/feed_alerts"), partition_by)
