"""Run a predefined query on a corpus and write the result: `python -m orbitloom.llm QUERY CORPUS OUTPUT`."""

import argparse
from collections.abc import Sequence

from orbitloom.llm.queries import QUERIES
from orbitloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query in the active Spark session, creating one if needed."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m orbitloom.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument("corpus", help="folder with one <table>.parquet for each table")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
