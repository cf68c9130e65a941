"""Jobs that maintain the user dimension table."""

from functools import partial

from pyspark.sql import DataFrame

from tapelake.execution import run_concurrently
from tapelake.lake import COUNTRY_HISTORY, Lake
from tapelake.operators import users as rules
from tapelake.sources.keyed import UpsertTable
from tapelake.sources.tables import WriteResult


class UserDimension:
    """One row per user with their current country, plus an audit table of rejected updates."""

    def __init__(self, lake: Lake) -> None:
        table_spec = (rules.DIMENSION_COLUMNS, rules.UPDATE_ORDER, ("bucket", "'all'"))
        self._users = UpsertTable(lake.spark, lake.path("silver/users"), *table_spec)
        self.rejected = lake.audit("rejected_user_updates")

    def create_if_missing(self, registry: DataFrame) -> None:
        """Start the dimension as ``registry``, unless it exists already."""
        if not self._users.table.exists():
            self._users.replace(rules.as_dimension(registry))

    def read(self) -> DataFrame:
        """Read the current snapshot of the dimension."""
        return self._users.read()

    def upsert(self, updates: DataFrame) -> dict[str, WriteResult]:
        """Atomically upsert valid ``updates`` and quarantine those missing a user or country.

        Idempotent: reapplying the same updates changes neither table.
        """
        writes = {
            "users": partial(self._apply, updates.filter(rules.is_valid_update())),
            "rejected": partial(self._reject, updates.filter(~rules.is_valid_update())),
        }
        return run_concurrently(self.rejected.spark, writes)

    def remove(self, users: DataFrame) -> None:
        """Delete ``users`` from the dimension, rewriting it only if any of them are present."""
        self._users.remove(users.select("user_id"))

    def version(self) -> int:
        """Return the table version, which increases with every write."""
        return self._users.table.version().number

    def _apply(self, updates: DataFrame) -> WriteResult:
        return self._users.merge(
            updates.withColumnRenamed("update_id", "last_update_id")
        )

    def _reject(self, updates: DataFrame) -> WriteResult:
        if self.rejected.exists():
            updates = updates.join(self.rejected.read(), "update_id", "left_anti")
        result = self.rejected.append(updates.distinct())
        self.rejected.pack()
        return result


def publish_history(lake: Lake, registry: DataFrame, updates: DataFrame) -> WriteResult:
    """Rebuild the user country history table."""
    return lake.gold(COUNTRY_HISTORY).replace(rules.country_history(registry, updates))
