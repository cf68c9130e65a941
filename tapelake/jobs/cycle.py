"""Orchestration of repeated pipeline cycles from landing through bronze, silver and gold."""

import itertools
import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tapelake.jobs import bronze, gold, silver
from tapelake.lake import Lake, RefreshResult
from tapelake.operators.ingest import DEFAULT_PATTERN
from tapelake.sources.landing import Landing

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleResult:
    """Reports from successful stages and errors from failed stages.

    ``drained`` means that no ingestible files remained in landing after this cycle.
    """

    reports: dict[str, bronze.IngestResult | RefreshResult]
    errors: dict[str, Exception]
    drained: bool


def run_cycle(
    lake: Lake,
    landing: Landing,
    read_users: Callable[[], DataFrame],
    files_per_cycle: int | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> CycleResult:
    """Run the three stages once, each from persisted data, continuing if a stage fails."""
    options = bronze.IngestOptions(pattern, files_per_cycle, count_skipped=False)
    stages = {
        "bronze": lambda: bronze.ingest(lake, landing.read(lake.spark), options),
        "silver": lambda: silver.refresh_if_stale(lake),
        "gold": lambda: gold.refresh_if_stale(lake, read_users()),
    }
    reports, errors = {}, {}
    for name, stage in stages.items():
        try:
            reports[name] = stage()
        except Exception as error:
            log.exception(
                "The %s stage failed; its earlier output stays in place.", name
            )
            errors[name] = error
    drained = "bronze" in reports and reports["bronze"].moved != files_per_cycle
    return CycleResult(reports, errors, drained)


def run_until_drained(
    lake: Lake,
    landing: Landing,
    read_users: Callable[[], DataFrame],
    files_per_cycle: int | None = None,
) -> None:
    """Run cycles until the landing backlog is drained. Raise if ingest or the last cycle fails."""
    while True:
        cycle = run_cycle(lake, landing, read_users, files_per_cycle)
        if cycle.drained or "bronze" in cycle.errors:
            break
    if cycle.errors:
        raise ExceptionGroup("The lake is not up to date.", list(cycle.errors.values()))


def iterate_at_interval(
    interval: timedelta | None, max_iterations: int | None
) -> Iterator[int]:
    """Yield 1 to ``max_iterations`` (unbounded if None), at least ``interval`` apart.

    If both arguments are None, yield only once.
    """
    if max_iterations is None and interval is None:
        max_iterations = 1
    next_run_at = time.monotonic()
    for iteration in itertools.islice(itertools.count(1), max_iterations):
        time.sleep(max(0.0, next_run_at - time.monotonic()))
        next_run_at = time.monotonic() + (interval.total_seconds() if interval else 0.0)
        yield iteration
