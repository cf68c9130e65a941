"""User data erasure across the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import checkpointed
from tapelake.jobs import gold, increments, silver
from tapelake.jobs.users import UserDimension
from tapelake.lake import COUNTRY_HISTORY, DISTINCT_TRADES, SUPERSEDED, Lake
from tapelake.operators.bronze_audits import find_user_files
from tapelake.operators.frames import union_with_label, union_by_name
from tapelake.operators.narrowing import anti_join
from tapelake.sources.bronze import LEGACY_BATCH
from tapelake.sources.tables import Batch, Table


def erase_users(
    lake: Lake, user_ids: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Remove users from bronze and every table that references them, then rebuild silver and gold.

    No files are physically deleted. The result, also saved to the audit table ``superseded``, lists
    each ``path`` that may still contain their records: landing and legacy files (by their names in
    those zones), replaced table folders and older exports.

    Completed steps are skipped, so a rerun resumes an interrupted erasure. The running rollups from
    ``add-trades`` and the streams contain no user IDs and are left unchanged. A lake without its
    own user dimension needs ``users`` for the rebuild; erasure at that source is up to its owner.
    """
    ids = checkpointed(user_ids.select("user_id"))
    dimension = UserDimension(lake)
    audit_table = lake.audit(SUPERSEDED)
    users = dimension.read() if users is None else users
    dimension.remove(ids)
    side_tables = [
        _remove_from_archive(lake, ids),
        *_remove_from_typed_tables(lake, ids),
    ]
    user_files = _find_user_files(lake, lake.bronze.read(), ids)
    if not user_files.isEmpty():
        audit_table.append(
            user_files.select(F.coalesce("landing_name", "file_path").alias("path"))
        )
        _remove_from_bronze(lake, user_files)

    source_versions = [
        Batch("bronze", lake.bronze.last_ingest_number()),
        Batch("users", dimension.version()),
    ]
    source_versions.append(
        Batch("side_tables", sum(table.version().number for table in side_tables))
    )
    if not all(map(audit_table.has_applied, source_versions)):
        stale_exports = lake.exports.folders()
        increments.reset_totals(lake)
        silver.refresh_if_stale(lake)
        if lake.audit("quarantine").exists():
            silver.publish_quarantine(lake)
        gold.refresh_from_silver(lake, anti_join(users, ids))
        folders = F.lit([*stale_exports, *lake.unused_runs()]).cast("array<string>")
        paths = [lake.spark.range(1).select(F.explode(folders).alias("path"))]
        paths += [audit_table.read()] if audit_table.exists() else []
        audit_table.publish(
            audit_table.draft(union_by_name(paths).distinct()), None, *source_versions
        )
    return audit_table.read()


def summarize_stores(lake: Lake) -> DataFrame:
    """Return the record ``count`` and average trade price per store and day."""
    trades = lake.silver("trades").read()
    daily = lake.gold("daily").read()
    stores = {
        "bronze": lake.bronze.read().selectExpr("folder_date AS day", "1 AS count"),
        "silver": trades.selectExpr("date(event_ts) AS day", "price", "1 AS count"),
        "gold": daily.selectExpr(
            "date(day_ts) AS day", "avg_price AS price", "tx_count AS count"
        ),
        "users": UserDimension(lake).read().selectExpr("1 AS count"),
    }
    per_day = union_with_label("store_name", stores).groupBy("store_name", "day")
    return per_day.agg(F.sum("count").alias("count"), F.avg("price").alias("avg_price"))


def _find_user_files(lake: Lake, files: DataFrame, user_ids: DataFrame) -> DataFrame:
    user_id_field = (lake.member_names or {}).get("user_id", "user_id")
    return checkpointed(find_user_files(files, user_ids, user_id_field))


def _remove_from_typed_tables(lake: Lake, user_ids: DataFrame) -> list[Table]:
    """Remove users from merge, upsert and streaming targets, which are not rebuilt from bronze."""
    current_trades = silver.current_trades(lake)
    current_trades.remove(user_ids)
    tables = [
        lake.silver(DISTINCT_TRADES),
        lake.gold(COUNTRY_HISTORY),
        UserDimension(lake).rejected,
    ]
    for table in tables:
        if affected_partitions := table.partitions_holding(user_ids):
            table.replace(
                anti_join(table.read(affected_partitions), user_ids),
                affected_partitions,
            )
    return [current_trades.table, *tables]


def _remove_from_archive(lake: Lake, user_ids: DataFrame) -> Table:
    """Remove the users' raw files from the landing archive, which would otherwise retain copies."""
    archive = lake.audit("landing_archive")
    join_keys = ["file_name", "digest"]
    if archive.exists():
        user_files = _find_user_files(lake, archive.read(), user_ids).select(*join_keys)
        if not user_files.isEmpty():
            archive.replace(anti_join(archive.read(), user_files))
    return archive


def _remove_from_bronze(lake: Lake, files: DataFrame) -> None:
    """Rewrite affected date partitions without ``files``, migrating all legacy files if needed."""
    table = lake.bronze.table
    has_legacy_files = lake.inherited_bronze is not None
    if has_legacy_files and not table.has_applied(LEGACY_BATCH):
        affected_partitions = None
        existing = lake.bronze.read()
    else:
        existing = table.read(affected_partitions := table.partitions_of(files))
    remaining = anti_join(existing, files.select("file_path"))
    table.replace(
        remaining, affected_partitions, LEGACY_BATCH if has_legacy_files else None
    )
