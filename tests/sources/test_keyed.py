"""Tests that merge cost scales with changed rows and version lookup stays cheap as history grows."""

from pathlib import Path

from tapelake.sources import keyed, tables
from tapelake.sources.filesystem import Folder
from tests.support import values


def test_merge_writes_only_changed_rows_and_compacts_periodically(
    spark, lake, monkeypatch
):
    def make_updates(*rows):
        return spark.createDataFrame(rows, "id long, time long, day long")

    monkeypatch.setattr(keyed, "MANY_RUNS", 3)
    table = keyed.UpsertTable(
        spark, lake.root, ["id", "time", "day"], ["time", "day"], ("d", "day")
    )
    table.merge(spark.range(1000).selectExpr("id", "5L AS time", "id % 4 AS day"))
    untouched_files = table.table.read({"d=3"}).inputFiles()
    updates_df = make_updates((0, 6, 1), (1, 4, 1), (2, 5, 2), (1000, 1, 2))
    assert [table.merge(updates_df).rows for _ in range(2)] == [2, 0]
    for time, has_amendments in ((7, True), (8, False)):
        assert table.merge(make_updates((0, time, 1))).rows == 1
        assert ("d=amended" in table.table.partitions()) == has_amendments
        current_rows = values(table.read())
        assert len(current_rows) == 1001 and current_rows[:2] == [
            (0, time, 1),
            (1, 5, 1),
        ]
    assert set(untouched_files) < set(table.read().inputFiles())


def test_remove_deletes_superseded_rows_without_restoring_old_versions(spark, lake):
    def make_updates(*rows):
        return spark.createDataFrame(rows, "id long, day long, owner string")

    layout = (["id", "day", "owner"], ["day", "owner"], ("d", "day"))
    table = keyed.UpsertTable(spark, lake.root, *layout)
    table.merge(make_updates((1, 1, "stays"), (2, 2, "goes"), (3, 3, None)))
    table.merge(make_updates((1, 4, "goes"), (2, 3, "stays")))
    table.remove(spark.createDataFrame([("goes",)], "owner string"))
    assert values(table.read()) == [(2, 3, "stays"), (3, 3, None)]
    assert values(table.table.read(), "owner") == [None, "stays"]


def test_latest_version_lookup_needs_few_existence_checks(spark, lake, monkeypatch):
    lake.gold("long_lived").replace(spark.range(1))
    versions_dir = Path(lake.path("gold/long_lived/_versions"))
    for version in range(2, 3001):
        (versions_dir / f"{version:012d}.json").write_text(f'{{"number": {version}}}')
    calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert lake.gold("long_lived").version().number == 3000 and len(calls) < 30


def test_compaction_bounds_folder_count_as_table_grows(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "MANY_RUNS", 3)
    table = lake.audit("log")
    for batch_id in range(5):
        table.append(
            spark.range(batch_id, batch_id + 1), tables.Batch("numbers", batch_id)
        )
        table.pack()
        assert len(table.version().folders) < 3
    assert (
        values(table.read(), "id") == [0, 1, 2, 3, 4]
        and table.last_applied("numbers") == 4
    )
