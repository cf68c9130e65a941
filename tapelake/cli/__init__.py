"""Command-line interface. Each command prints its reports as JSON Lines.

The exit code is 0 on success, 1 if a job is rejected or fails, and 2 if polls fail validation.
"""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapelake.cli.arguments import build_parser
from tapelake.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    try:
        args = build_parser().parse_args(argv)
        spark = SparkSession.getActiveSession() or build_session(args.master)
        return args.run(spark, args) or 0
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(f"tapelake: {error}", file=sys.stderr)
        return 1
