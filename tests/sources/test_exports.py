"""Tests that export readers resolve the latest completed run."""

import re
from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapelake.sources.exports import Exports, new_run_id
from tests.support import (
    NOON,
    with_failing_column,
    make_dataframe,
    tick,
    values,
    write_table,
)


@pytest.fixture
def exports(spark, tmp_path):
    return Exports(spark, str(tmp_path))


@pytest.fixture
def put(tmp_path):
    return lambda path, price: write_table(
        tmp_path / path, "price_ticks", [tick(NOON, price)]
    )


def test_run_ids_sort_by_time():
    earlier, later = new_run_id(), new_run_id()
    assert re.fullmatch(r"\d{8}T\d{12}Z", earlier) and earlier <= later


def test_latest_returns_none_before_first_run(exports, put):
    put("ticks_by_hour__1/a.parquet", 1.0)
    assert exports.latest("ticks") is None


def test_latest_ignores_incomplete_runs_and_non_data_files(exports, put):
    put("ticks__1/a.parquet", 1.0)
    put("ticks__2/a.parquet", 2.0)
    put("ticks__2/deeper/b.parquet", 3.0)
    put("ticks__2/_temporary/c.parquet", 4.0)
    put("ticks__2/d.parquet.old", 5.0)
    put("ticks__3/_temporary/a.parquet", 6.0)
    assert values(exports.latest("ticks"), "last_price") == [2.0, 3.0]
    completion_by_run = dict(values(exports.runs("ticks")))
    assert completion_by_run == {"ticks__1": True, "ticks__2": True, "ticks__3": False}


def test_unversioned_folder_takes_precedence_over_runs(exports, put):
    put("ticks/a.parquet", 1.0)
    put("ticks__2/a.parquet", 2.0)
    assert values(exports.latest("ticks"), "last_price") == [1.0]


def test_failed_export_is_not_visible_to_readers(spark, exports):
    ticks_df = make_dataframe(spark, "price_ticks", [tick()])
    assert exports.write("1", {"ticks": ticks_df})["ticks"].rows == 1
    with pytest.raises(Exception, match="lost disk"):
        exports.write("2", {"ticks": with_failing_column(ticks_df, "last_price")})
    assert values(exports.runs("ticks"), "folder") == ["ticks__1"]


@pytest.mark.parametrize(
    "written", [["2026-01-02T13:00+01", "soon"], [NOON.replace(tzinfo=UTC), None]]
)
def test_normalizes_external_timestamps_to_utc_and_drops_invalid_rows(
    exports, tmp_path, written
):
    (tmp_path / "ticks").mkdir()
    pq.write_table(pa.table({"event_ts": written}), tmp_path / "ticks" / "a.parquet")
    assert values(exports.latest("ticks"), "event_ts") == [NOON]
