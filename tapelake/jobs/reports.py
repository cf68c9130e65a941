"""Reporting jobs for export retention, user sketches and model accuracy."""

import logging

from pyspark.sql import DataFrame

from tapelake.lake import Lake
from tapelake.models.fitting import compute_holdout_errors
from tapelake.operators.export_runs import plan_retention
from tapelake.operators.sketches import daily_user_sketches

log = logging.getLogger(__name__)


def publish_expiry_list(
    lake: Lake, folders: DataFrame, table_name: str, retention_count: int
) -> DataFrame:
    """Publish and return the retention plan for a table's export folders. Nothing is deleted."""
    retention_table = lake.audit(f"{table_name}_retention")
    retention_table.replace(plan_retention(folders, table_name, retention_count))
    return retention_table.read()


def publish_user_sketches(lake: Lake, trades: DataFrame) -> DataFrame:
    """Publish and return daily sketches for estimating active users over any date range."""
    table = lake.gold("daily_user_sketches")
    table.replace(daily_user_sketches(trades))
    return table.read()


def publish_estimates(
    lake: Lake,
    name: str,
    estimates: DataFrame,
    actual: str,
    predicted: str,
    baseline: str,
) -> DataFrame:
    """Publish and return holdout predictions, and report model and baseline error metrics."""
    table = lake.gold(name)
    metrics_table = lake.audit(f"{name}_errors")
    table.replace(estimates)
    metrics_table.replace(
        compute_holdout_errors(table.read(), actual, model=predicted, baseline=baseline)
    )
    log.info("%s: %s", name, metrics_table.read().first())
    return table.read()
