"""Lookup of plans and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tapelake.plans import (
    bronze,
    dashboard,
    gold,
    market,
    models,
    polling,
    quality,
    silver,
    streams,
    users,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    polling,
    bronze,
    silver,
    gold,
    dashboard,
    quality,
    market,
    users,
    models,
    streams,
)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of ``name``, or ``None`` if there is none.

    The query references input tables by name. ``{{other}}`` expands to the text of ``other.sql``.
    """
    file = resources.files(__package__) / "sql" / f"{name}.sql"
    if not file.is_file():
        return None
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({get_reference_sql(match[1])})",
        file.read_text(encoding="utf-8"),
    )
