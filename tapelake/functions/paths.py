"""Column expressions for file names and date partition paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_GLOB_TOKEN = re.compile(r"\[(!?)([^\]]+)\]|.", re.DOTALL)
_WILDCARDS = {"*": ".*", "?": "."}


def _glob_token_to_regex(token: re.Match[str]) -> str:
    negated, char_class = token.groups()
    if char_class is None:
        return _WILDCARDS.get(token[0], re.escape(token[0]))
    ranges = "-".join(re.escape(part) for part in char_class.split("-"))
    return f"[^{ranges}]" if negated else f"[{ranges}]"


def matches_glob(name: Column, pattern: str) -> Column:
    """Check that ``name`` fully matches a case-sensitive glob with ``*``, ``?`` and ``[a-z]``."""
    return name.rlike(rf"(?s)^{_GLOB_TOKEN.sub(_glob_token_to_regex, pattern)}\z")


def date_partition_path(day: Column) -> Column:
    """A date as ``year=2026/month=01/day=02``."""
    return F.regexp_replace(
        day.cast("string"), r"^(.+)-(..)-(..)$", "year=$1/month=$2/day=$3"
    )


def folder_date(path: Column) -> Column:
    """Parse the date from a path's ``year=/month=/day=`` partition prefix, or return null."""
    pattern = r"(?s)^year=(\d{4})/month=(\d\d?)/day=(\d\d?)/.*"
    return F.when(
        path.rlike(pattern),
        F.regexp_replace(path, pattern, "$1-$2-$3").try_cast("date"),
    )


def with_suffix(name: Column, suffix: Column) -> Column:
    """Insert ``_<suffix>`` before the file extension of ``name``."""
    extension = F.regexp_extract(name, r"\.[^.]*\z", 0)
    stem = F.left(name, F.length(name) - F.length(extension))
    return F.concat(stem, F.lit("_"), suffix, extension)
