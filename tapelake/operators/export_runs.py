"""Queries over the rows of an export folder, each tagged with its source ``file_path``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.operators.frames import union_by_name
from tapelake.operators.hot_keys import join_lookup

TICK_VALUES = ("exchange", "quote_symbol", "event_ts", "last_price")


def _with_folder(exports: DataFrame) -> DataFrame:
    """Add the top-level ``folder`` and ``is_data``; ``_``-prefixed path segments mark metadata."""
    path = F.col("file_path")
    is_data = path.endswith(".parquet") & ~path.startswith("_") & ~path.contains("/_")
    return exports.withColumns(
        {"folder": F.substring_index(path, "/", 1), "is_data": is_data}
    )


def _is_run_folder(table: str) -> Column:
    return F.col("folder").startswith(f"{table}__")


def _newest(runs: DataFrame, n: int) -> Column:
    """Return the folder names of the latest ``n`` runs as an array, newest first."""
    names = runs.select("folder").distinct().orderBy(F.desc("folder")).limit(n)
    return names.agg(F.sort_array(F.collect_list("folder"), asc=False)).scalar()


def get_current_export(exports: DataFrame, table: str) -> DataFrame:
    """Return timestamped rows from the folder named ``table``, or else the latest finished run."""
    is_pinned = F.col("folder") == table
    candidates = _with_folder(exports).filter(
        F.col("is_data") & (is_pinned | _is_run_folder(table))
    )
    folders = candidates.select("folder").distinct()
    current_folder = (
        folders.orderBy(is_pinned.desc(), F.desc("folder")).limit(1).scalar()
    )
    current = candidates.filter(
        (F.col("folder") == current_folder) & F.col("event_ts").isNotNull()
    )
    return current.select("folder", *TICK_VALUES)


def diff_latest_runs(exports: DataFrame, table: str) -> DataFrame:
    """Return ticks whose row count differs between the two latest finished runs."""
    finished = _with_folder(exports).filter(F.col("is_data") & _is_run_folder(table))
    rank = F.col("age")
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    return (
        finished.withColumn(
            "age", F.array_position(_newest(finished, 2), F.col("folder"))
        )
        .filter(rank > 0)
        .groupBy(*TICK_VALUES)
        .agg(
            F.count_if(rank == 2).alias("old_count"),
            F.count_if(rank == 1).alias("new_count"),
        )
        .filter(old_count != new_count)
        .withColumn(
            "change", F.when(new_count > old_count, "added").otherwise("removed")
        )
    )


def count_ticks_per_run(exports: DataFrame, table: str, after: str) -> DataFrame:
    """Return each tick's ``row_count`` per finished run whose ``folder`` sorts after ``after``."""
    is_new_run = F.col("is_data") & _is_run_folder(table) & (F.col("folder") > after)
    rows = _with_folder(exports.filter(F.col("file_path") > after)).filter(is_new_run)
    return checkpointed(
        rows.groupBy(*TICK_VALUES, "folder").agg(F.count("*").alias("row_count"))
    )


def build_validity_intervals(
    counts: DataFrame, open_intervals: DataFrame | None
) -> DataFrame:
    """Merge consecutive runs in which a tick's count is unchanged into validity intervals.

    ``open_intervals`` holds the intervals still valid in the run just before those in ``counts``.
    """
    # An empty folder name is the sentinel for that previous run. The window has one row per run.
    run_window = Window.orderBy("folder")
    history = counts.withColumn("first_run", F.col("folder"))
    if open_intervals is not None:
        history = union_by_name(
            [history, open_intervals.drop("end_run").withColumn("folder", F.lit(""))]
        )
    sequence_cols = {
        "number": F.row_number().over(run_window),
        "next_run": F.lead("folder").over(run_window),
    }
    runs = history.select("folder").distinct().withColumns(sequence_cols)
    tick_window = Window.partitionBy(*TICK_VALUES, "row_count").orderBy("number")
    return (
        join_lookup(history, runs, ["folder"], spread_by=TICK_VALUES)
        .withColumn("stretch", F.col("number") - F.row_number().over(tick_window))
        .groupBy(*TICK_VALUES, "row_count", "stretch")
        .agg(
            F.min("first_run").alias("first_run"),
            F.max_by("next_run", "number").alias("end_run"),
        )
        .select(*TICK_VALUES, "first_run", "end_run", "row_count")
    )


def compute_folder_sizes(exports: DataFrame) -> DataFrame:
    """Count files and rows per top-level folder, setting ``is_finished`` if it has data rows."""
    is_data = F.col("is_data")
    row_count = F.col("count")
    return (
        _with_folder(exports.groupBy("file_path").count())
        .groupBy("folder")
        .agg(
            F.count("*").alias("file_count"),
            F.sum(F.when(is_data, row_count).otherwise(0)).alias("data_rows"),
            F.sum(F.when(is_data, 0).otherwise(row_count)).alias("other_rows"),
            F.bool_or(is_data).alias("is_finished"),
        )
    )


def plan_retention(folders: DataFrame, table: str, keep_count: int) -> DataFrame:
    """Return ``folders`` with a retention ``action`` in place of ``is_finished``.

    The latest ``keep_count`` finished runs are kept and older runs expire. An unfinished run newer
    than all of them may still be in progress, so it is marked ``wait``. Other folders are ignored.
    """
    if keep_count < 1:
        raise ValueError("At least one finished run must be kept.")
    finished = folders.filter(_is_run_folder(table) & F.col("is_finished"))
    action = (
        F.when(~_is_run_folder(table), "ignore")
        .when(F.array_contains("kept", F.col("folder")), "keep")
        .when(F.col("folder") < F.get("kept", 0), "expire")
        .otherwise("wait")
    )
    with_retained_runs = folders.withColumn("kept", _newest(finished, keep_count))
    return with_retained_runs.withColumn("action", action).drop("kept", "is_finished")
