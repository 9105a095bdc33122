"""Run a named corpus query on a data directory and write the result as Parquet."""

import argparse
import inspect

from pyspark.sql import SparkSession

from hazegrid.llm import queries
from hazegrid.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Run the CLI: ``python -m hazegrid.llm QUERY --data DATA --output RESULT``."""
    queries_by_name = dict(
        inspect.getmembers(queries, lambda member: inspect.getmodule(member) is queries)
    )
    parser = argparse.ArgumentParser(prog="hazegrid.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the Parquet tables that the query reads",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
