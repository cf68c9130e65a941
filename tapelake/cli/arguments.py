"""CLI subcommand and option definitions."""

import argparse
from collections.abc import Callable
from datetime import date, timedelta
from typing import NoReturn

from tapelake.cli import commands
from tapelake.lake import TICK_EXPORT
from tapelake.operators.ingest import DEFAULT_PATTERN
from tapelake.plans.catalog import all_plans
from tapelake.schemas import ASSET_SYMBOL
from tapelake.sources.landing import LAYOUTS


class _Parser(argparse.ArgumentParser):
    """Parser that raises on invalid options, as exit code 2 is reserved for failed validation."""

    def error(self, message: str) -> NoReturn:
        raise ValueError(f"{message}\n{self.format_usage()}")


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _parse_seconds(text: str) -> timedelta:
    if not float(text) > 0:
        raise argparse.ArgumentTypeError("must be more than 0 seconds")
    return timedelta(seconds=float(text))


def _parse_name_list(text: str) -> list[str]:
    return [name for name in text.split(",") if name]


def _parse_rename_map(text: str) -> dict[str, str]:
    pairs = [pair.split("=") for pair in _parse_name_list(text)]
    if any(len(pair) != 2 for pair in pairs):
        raise argparse.ArgumentTypeError("must look like price=unit_price,volume=units")
    return dict(pairs)


def _path_option(help_text: str, required: bool = True) -> dict:
    return {"metavar": "PATH", "required": required, "help": help_text}


_OPTIONS = {
    "--lake": _path_option("root folder of the lake"),
    "--landing": _path_option(
        "the landing zone; by default the lake's folder 'landing'", False
    ),
    "--layout": {
        "choices": LAYOUTS,
        "default": "files",
        "help": "form of the landing zone",
    },
    "--pattern": {"default": DEFAULT_PATTERN, "help": "names of the files to take"},
    "--inherit": _path_option(
        "an earlier bronze zone: date folders of files, or a table of files", False
    ),
    "--members": {
        "type": _parse_rename_map,
        "help": "record members that producers name differently, as in price=unit_price",
    },
    "--asset": {"default": ASSET_SYMBOL, "help": "symbol of the polled asset"},
    "--polls": _path_option("Parquet table of exchange polls"),
    "--trades": _path_option("Parquet table of newly arrived trades"),
    "--updates": _path_option("Parquet table of user updates"),
    "--ids": _path_option("Parquet table with the user_id of each user to erase"),
    "--export": {
        "required": True,
        "metavar": "FOLDER",
        "help": "name of the export's folder",
    },
    "--to": _path_option("new folder for the result"),
    "--release": {
        "action": "store_true",
        "help": "also let archived files leave landing",
    },
    "--data": _path_option("folder that holds the input tables as <name>.parquet"),
    "--output": _path_option(
        "new folder for the result; without it, the first rows are shown", False
    ),
    "--users": {
        "metavar": "SOURCE",
        "help": "Parquet table or jdbc: address of the users; by default the lake's dimension",
    },
    "--users-table": {"default": "users", "help": "table name in the database"},
    "--users-login": {
        "help": f"database user; its password is in ${commands.PASSWORD_ENV_VAR}"
    },
    "--exchanges": {
        "type": _parse_name_list,
        "help": "comma-separated names; by default all",
    },
    "--limit": {"type": _parse_positive_int, "help": "most files to take at a time"},
    "--dry-run": {
        "action": "store_true",
        "help": "show what would be moved and write nothing",
    },
    "--every": {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "keep running at this interval",
    },
    "--times": {"type": _parse_positive_int, "help": "stop after this many runs"},
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first UTC date",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last UTC date, included",
    },
    "--top": {"type": int, "default": 10, "help": "number of countries, from 5 to 30"},
    "--table": {
        "default": TICK_EXPORT,
        "help": "the exported table; by default %(default)s",
    },
    "--keep": {
        "type": _parse_positive_int,
        "default": 3,
        "help": "finished export runs to keep",
    },
    "--increment": {
        "type": int,
        "required": True,
        "help": "rising number of this increment",
    },
    "plan": {
        "choices": list(all_plans()),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": list(commands.STREAMS)},
}
_LAKE_OPTIONS = "--lake --inherit --members"
_LANDING_OPTIONS = "--landing --layout --pattern --limit"
_USER_OPTIONS = "--users --users-table --users-login"
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "envelopes": (commands.envelopes, "--lake --polls --landing --exchanges --asset"),
    "validate": (commands.validate, "--lake --polls"),
    "ingest": (
        commands.ingest,
        f"{_LAKE_OPTIONS} {_LANDING_OPTIONS} --dry-run --every --times",
    ),
    "silver": (commands.refresh_silver, _LAKE_OPTIONS),
    "gold": (commands.refresh_gold, f"--lake {_USER_OPTIONS}"),
    "catch-up": (commands.catch_up, f"{_LAKE_OPTIONS} {_USER_OPTIONS}"),
    "cycle": (
        commands.run_cycles,
        f"{_LAKE_OPTIONS} {_LANDING_OPTIONS} {_USER_OPTIONS} --every --times",
    ),
    "dashboard": (commands.dashboard, "--lake --first --last --exchanges --top"),
    "upsert-users": (commands.upsert_users, f"--lake --updates {_USER_OPTIONS}"),
    "merge-trades": (commands.merge_trades, "--lake --trades"),
    "add-trades": (commands.add_trades, "--lake --trades --increment"),
    "backfill": (commands.backfill, f"{_LAKE_OPTIONS} --first --last"),
    "quarantine": (commands.quarantine, _LAKE_OPTIONS),
    "replay": (commands.replay, _LAKE_OPTIONS),
    "sweep": (
        commands.sweep_landing,
        f"{_LAKE_OPTIONS} --landing --layout --release --dry-run",
    ),
    "erase-users": (commands.erase_users, f"{_LAKE_OPTIONS} --ids {_USER_OPTIONS}"),
    "add-history": (commands.add_history, "--lake"),
    "restore-export": (commands.restore_export, "--lake --export --to"),
    "compact": (commands.compact, "--lake --inherit"),
    "retention": (commands.retention, "--lake --table --keep"),
    "stream": (commands.stream, "job --lake --members --data --limit --every"),
    "stream-ingest": (
        commands.stream_ingest,
        f"{_LAKE_OPTIONS} {_LANDING_OPTIONS} --every",
    ),
    "query": (commands.query, "plan --data --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the command's handler as ``run``."""
    parser = _Parser(
        prog="tapelake", description="Jobs of a lake of trades and exchange prices."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, inherit=None, members=None)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
