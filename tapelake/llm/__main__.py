"""Runs one corpus query on a folder of input tables, and writes its result as Parquet."""

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tapelake.llm import queries
from tapelake.session import build_session
from tapelake.sources.filesystem import Folder
from tapelake.sources.tables import write_and_count

_QUERIES = (
    queries.html_main_text,
    queries.host_quality_rules,
    queries.language_identification,
    queries.template_line_dedup,
    queries.suffix_array_dedup,
    queries.minhash_near_dedup,
    queries.embedding_near_dedup,
    queries.token_counts,
    queries.byte_bpe_round_trip,
    queries.source_mixing,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a query and print a one-line JSON summary. Return 1 on bad input or existing output."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        # Fail fast: Spark would only check the output path after most of the work is done.
        if Folder(spark, args.output).exists():
            raise FileExistsError(f"{args.output} exists already.")
        row_count = write_and_count(args.query(spark, args.data), args.output)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"tapelake.llm: {error}", file=sys.stderr)
        return 1
    print(json.dumps({"path": args.output, "rows": row_count}))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tapelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.set_defaults(query=query)
    return parser


if __name__ == "__main__":
    raise SystemExit(main())
