"""Tests that table writes are atomic."""

from pathlib import Path

import pytest

from tapelake.sources.filesystem import Folder
from tapelake.sources.tables import Batch
from tests.support import time_at, with_failing_column, make_dataframe, tick, values

FIRST_DAY = "event_date=2026-01-02"
SECOND_DAY = "event_date=2026-01-03"


@pytest.fixture
def ticks(spark):
    def make_ticks(**prices):
        days = {"first": time_at(), "second": time_at(days=1)}
        return make_dataframe(
            spark, "price_ticks", [tick(days[day], prices[day]) for day in prices]
        )

    return make_ticks


@pytest.fixture
def table(lake, ticks):
    ticks_table = lake.silver("ticks")
    ticks_table.replace(ticks(first=1.0, second=2.0))
    return ticks_table


def test_unpublished_table_cannot_be_read(lake, ticks):
    table = lake.silver("ticks")
    table.draft(ticks(first=1.0))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(table, ticks):
    snapshot_df = table.read()
    assert table.replace(ticks(first=3.0)).rows == 1
    assert values(snapshot_df, "last_price") == [1.0, 2.0]
    assert values(table.read(), "last_price") == [3.0]


def test_failed_write_leaves_table_unchanged(table, ticks):
    with pytest.raises(Exception, match="lost disk"):
        table.replace(with_failing_column(ticks(first=3.0), "last_price"))
    assert values(table.read(), "last_price") == [1.0, 2.0]


def test_publish_rejects_rewrite_after_concurrent_append(table, ticks):
    draft = table.draft(table.read({FIRST_DAY}))
    table.append(ticks(first=3.0))
    with pytest.raises(FileExistsError, match="another run"):
        table.publish(draft, {FIRST_DAY})
    assert values(table.read(), "last_price") == [1.0, 2.0, 3.0]


def test_partition_overwrite_preserves_files_in_other_partitions(table, ticks):
    second_day_files = table.read({SECOND_DAY}).inputFiles()
    table.replace(ticks(), {FIRST_DAY})
    assert table.partitions() == {SECOND_DAY}
    assert table.read().inputFiles() == second_day_files


def test_empty_table_preserves_schema(table, ticks):
    assert table.replace(ticks()).rows == 0
    assert table.read().dtypes == ticks().dtypes
    assert table.read().collect() == []


def test_incremental_read_returns_only_appended_rows(table, ticks):
    version = table.version().number
    table.append(ticks(first=3.0))
    assert values(table.read(), "last_price") == [1.0, 2.0, 3.0]
    assert values(table.read(added_after=version), "last_price") == [3.0]


def test_applied_batches_are_tracked_per_source(table, ticks):
    table.append(ticks(), Batch("left", 4))
    table.append(ticks(), Batch("right", 0))
    batches = [Batch("left", 4), Batch("left", 5), Batch("right", 0), Batch("other", 0)]
    assert list(map(table.has_applied, batches)) == [True, False, True, False]


def test_only_replaced_and_unpublished_runs_are_unused(table, ticks):
    table.replace(ticks(first=3.0))
    table.draft(ticks(first=4.0))
    unused_runs, (current_file,) = table.unused_runs(), table.read().inputFiles()
    assert len(unused_runs) == 2
    assert all(Path(run).is_dir() and run not in current_file for run in unused_runs)


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"
