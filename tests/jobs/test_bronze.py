"""Test that bronze ingestion is idempotent and never overwrites data.

All files are synthetic, including the malformed ones.
"""

import os
from datetime import UTC, date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapelake.jobs import bronze
from tapelake.jobs.bronze import IngestOptions
from tapelake.lake import Lake
from tapelake.operators import ingest
from tapelake.sources.bronze import read_legacy_bronze
from tapelake.sources.landing import Landing
from tapelake.sources.tables import Table
from tests.support import (
    time_at,
    make_bronze_file,
    make_dataframe,
    count_spark_jobs,
    make_landing_file,
    settings,
    make_trade_json,
    values,
)

FOLDER = "year=2026/month=01/day=02"
FILES = [
    make_landing_file("tok_1.json", "{cut"),
    make_landing_file("tok_2.json", make_trade_json()),
    make_landing_file("tok_3.json", "[1]\n", time_at(days=3)),
    make_landing_file("tok_4.json", make_trade_json()),
    make_landing_file("other.json", "{}"),
]


@pytest.fixture
def landing(spark):
    return make_dataframe(spark, "landing_files", FILES)


def counts(report):
    return report.scanned, report.moved, report.skipped


def test_ingest_clears_pending_files_and_is_idempotent(lake, landing):
    assert counts(bronze.ingest(lake, landing)) == (4, 3, 1)
    assert counts(bronze.ingest(lake, landing)) == (1, 0, 1)
    assert values(bronze.get_pending_files(lake, landing), "file_name") == [
        "other.json",
        "tok_1.json",
    ]
    assert values(lake.bronze.read(), "file_path", "content") == [
        (f"{FOLDER}/tok_2.json", make_trade_json()),
        (f"{FOLDER}/tok_4.json", make_trade_json()),
        ("year=2026/month=01/day=05/tok_3.json", "[1]\n"),
    ]


def test_single_day_read_prunes_other_partitions(lake, landing):
    bronze.ingest(lake, landing)
    (file,) = lake.bronze.read([date(2026, 1, 2)]).inputFiles()
    assert f"/{FOLDER}/" in file


def test_name_collision_preserves_both_files(spark, lake, landing):
    bronze.ingest(lake, landing)
    same_name_df = make_dataframe(
        spark,
        "landing_files",
        [make_landing_file("tok_2.json", "{}", time_at(hours=1))],
    )
    assert values(bronze.ingest(lake, same_name_df).files, "name_clash") == [True]
    assert counts(bronze.ingest(lake, same_name_df)) == (0, 0, 0)
    content_by_path = dict(values(lake.bronze.read(), "file_path", "content"))
    assert (
        len(content_by_path) == 4
        and content_by_path[f"{FOLDER}/tok_2.json"] == make_trade_json()
    )


@pytest.mark.parametrize(
    ("count_skipped", "expected"), [(True, (2, 1, 1)), (False, (3, 2, 1))]
)
def test_limit_selects_files_in_name_order(lake, landing, count_skipped, expected):
    report = bronze.ingest(
        lake, landing, IngestOptions(limit=2, count_skipped=count_skipped)
    )
    assert counts(report) == expected
    assert values(report.files, "file_name") == [
        f["file_name"] for f in FILES[: report.scanned]
    ]


def test_dry_run_returns_same_report_without_writing(lake, landing):
    dry_run_report = bronze.ingest(lake, landing, IngestOptions(dry_run=True))
    assert not Path(lake.root).exists()
    report = bronze.ingest(lake, landing)
    assert dry_run_report == report and values(dry_run_report.files) == values(
        report.files
    )


@pytest.mark.parametrize("stopped_at", ["bronze", "audit/last_ingest"])
def test_retry_after_interruption_ingests_files_exactly_once(
    lake, landing, monkeypatch, stopped_at
):
    original_publish = Table.publish

    def interrupt_publish(table, *args, **kwargs):
        if table.path == lake.path(stopped_at):
            raise InterruptedError
        return original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "publish", interrupt_publish)
        bronze.ingest(lake, landing)
    bronze.ingest(lake, landing)
    assert values(lake.bronze.read(), "landing_name") == [
        "tok_2.json",
        "tok_3.json",
        "tok_4.json",
    ]


def test_rejects_duplicate_landing_rows(lake, landing):
    with pytest.raises(RuntimeError, match="lists a file twice"):
        bronze.ingest(lake, landing.unionByName(landing))
    assert not lake.bronze.table.exists()


def test_ingests_whole_files_from_directory(spark, lake, tmp_path):
    contents = {
        "tok_é 1.json": '{\n "note": "é"\n}\r\n'.encode(),
        "tok_2.json": b'"\xff"',
    }
    landing_dir = tmp_path / "landing"
    modified_at = time_at(days=1).replace(tzinfo=UTC).timestamp()
    landing_dir.mkdir()
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (modified_at, modified_at))

    assert counts(bronze.ingest(lake, Landing(str(landing_dir)).read(spark))) == (
        2,
        1,
        1,
    )
    assert values(lake.bronze.read(), "file_path", "content") == [
        ("year=2026/month=01/day=03/tok_é 1.json", contents["tok_é 1.json"].decode())
    ]


def test_directory_read_rejects_non_utf8_jvm_filename_encoding(spark, tmp_path):
    java_system = spark._jvm.System
    original_encoding = java_system.setProperty("sun.jnu.encoding", "ANSI_X3.4-1968")
    try:
        with pytest.raises(ValueError, match="LC_ALL"):
            Landing(str(tmp_path)).read(spark)
    finally:
        java_system.setProperty("sun.jnu.encoding", original_encoding)


def test_rejects_missing_landing_zone_and_limit_below_one(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no landing zone"):
        Landing(str(tmp_path / "nowhere")).read(spark)
    with pytest.raises(ValueError, match="at least 1"):
        IngestOptions(limit=0)


def test_compaction_rewrites_fragmented_partitions_and_preserves_records(lake, landing):
    for _ in range(3):
        bronze.ingest(lake, landing, IngestOptions(limit=1, count_skipped=False))
    before_df = lake.bronze.read()
    single_file_partition_df = lake.bronze.read([date(2026, 1, 5)])
    assert bronze.compact(lake).rows == 2
    assert set(single_file_partition_df.inputFiles()) < set(
        lake.bronze.read().inputFiles()
    )
    assert (len(before_df.inputFiles()), len(lake.bronze.read().inputFiles())) == (3, 2)
    assert values(lake.bronze.read()) == values(before_df)
    assert bronze.ingest(lake, landing).moved == 0


def test_legacy_files_appear_once_before_and_after_compaction(spark, tmp_path):
    (tmp_path / "old" / FOLDER).mkdir(parents=True)
    (tmp_path / "old" / FOLDER / "tok_é 1.json").write_text(make_trade_json())
    lake = Lake(
        spark, str(tmp_path / "lake"), read_legacy_bronze(spark, str(tmp_path / "old"))
    )
    expected = [(f"{FOLDER}/tok_é 1.json", date(2026, 1, 2), make_trade_json())]
    for expected_rows_copied in (1, 0):
        assert (
            values(lake.bronze.read(), "file_path", "folder_date", "content")
            == expected
        )
        assert bronze.compact(lake).rows == expected_rows_copied
    assert Lake(spark, lake.root).bronze.read().count() == 1


def test_compaction_does_not_publish_when_verification_fails(
    spark, tmp_path, monkeypatch
):
    legacy_df = make_dataframe(
        spark, "bronze_files", [make_bronze_file(name, "{}") for name in "ab"]
    )
    lake = Lake(spark, str(tmp_path), legacy_df)
    original_read_draft = Table.read_draft
    monkeypatch.setattr(
        Table,
        "read_draft",
        lambda table, draft: original_read_draft(table, draft).limit(1),
    )
    with pytest.raises(RuntimeError, match="2026-01-02 differs"):
        bronze.compact(lake)
    assert not lake.bronze.table.exists()


def test_changed_mtime_does_not_trigger_reingestion(spark, lake, landing):
    bronze.ingest(lake, landing)
    restored_df = make_dataframe(
        spark,
        "landing_files",
        [file | {"modified_at": time_at(days=9)} for file in FILES],
    )
    assert counts(bronze.ingest(lake, restored_df)) == (1, 0, 1)
    assert lake.bronze.read().count() == 3


def test_parses_only_new_files_within_limit(spark, lake, landing, monkeypatch):
    parsed_batches, original_route = [], ingest.route

    def route_spy(files_df, pattern):
        parsed_batches.append(values(files_df, "file_name"))
        return original_route(files_df, pattern)

    monkeypatch.setattr(ingest, "route", route_spy)
    for options in (IngestOptions(limit=2), IngestOptions(), IngestOptions()):
        bronze.ingest(lake, landing, options)
    assert parsed_batches == [
        ["tok_1.json", "tok_2.json"],
        ["tok_3.json", "tok_4.json"],
        [],
    ]
    assert lake.bronze.last_ingest_number() == 2


def test_ingest_runs_no_redundant_spark_jobs(spark, tmp_path, landing):
    existing_df = make_dataframe(
        spark, "bronze_files", [make_bronze_file("tok_2.json", "{}")]
    )
    lake = Lake(spark, str(tmp_path), existing_df)
    assert count_spark_jobs(spark, lambda: bronze.ingest(lake, landing)) <= 12


def test_file_content_is_read_once_across_all_three_writes(spark, lake, landing):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(content):
        read_count.add(1)
        return content

    matching_df = landing.filter("file_name != 'other.json'")
    report = bronze.ingest(
        lake, matching_df.withColumn("content", count_reads("content"))
    )
    assert read_count.value == report.scanned == 4


def test_counts_handle_nulls_duplicate_names_and_empty_input(spark, lake):
    files = [
        make_landing_file(None, "{}"),
        make_landing_file("tok_1.json", None),
        make_landing_file("tok_2.json", ""),
        make_landing_file("tok_3.json", make_trade_json(), None),
        make_landing_file("tok_4.json", "{}"),
        make_landing_file("tok_4.json", "{}", time_at(days=1)),
    ]
    assert counts(
        bronze.ingest(lake, make_dataframe(spark, "landing_files", files))
    ) == (5, 3, 2)
    assert counts(bronze.ingest(lake, make_dataframe(spark, "landing_files", []))) == (
        0,
        0,
        0,
    )
    assert values(lake.bronze.read(), "landing_name") == [
        "tok_3.json",
        "tok_4.json",
        "tok_4.json",
    ]


def test_file_content_is_not_shuffled_before_bronze_write(spark, landing):
    existing_df = make_dataframe(
        spark, "bronze_files", [make_bronze_file("tok_2.json", "{}")]
    )
    outcomes_df = ingest.with_outcomes(
        ingest.with_ingested_flag(ingest.route(landing), None), existing_df
    )
    assert (
        "Exchange hash"
        not in outcomes_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(outcomes_df.filter("name_clash"), "file_name") == ["tok_2.json"]


def test_empty_file_is_skipped_until_it_has_content(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "tok_a+b 100%.json").write_text("{}")
    (landing_dir / "tok_é+ %20.json").touch()
    first_report = bronze.ingest(lake, Landing(str(landing_dir)).read(spark))
    assert counts(first_report) == (2, 1, 1)
    assert values(first_report.files.filter("status = 'skipped'"), "file_name") == [
        "tok_é+ %20.json"
    ]
    (landing_dir / "tok_é+ %20.json").write_text("{}")
    assert counts(bronze.ingest(lake, Landing(str(landing_dir)).read(spark))) == (
        1,
        1,
        0,
    )


def test_files_not_matching_pattern_are_never_opened(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    names = ["tok_#?[é]🙂.json", "tok_%41 +.json"]
    for name in names:
        (landing_dir / name).write_text("{}")
    (landing_dir / "backup.tar").write_text("x" * 1000)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        report = bronze.ingest(lake, Landing(str(landing_dir)).read(spark))
    assert counts(report) == (2, 2, 0)
    assert values(report.files, "file_name") == names
