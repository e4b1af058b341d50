"""Command-line interface. Run with ``python -m shelfrank.llm <query> <tables> <output>`` or ``spark-submit``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfrank.llm import queries
from shelfrank.session import build_session
from shelfrank.sources.store import Store

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write the result to a table of the same name and print the output path."""
    parser = ArgumentParser(
        "shelfrank.llm",
        description="Prepare a text corpus for training.",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument("tables", help="a folder of input tables")
    parser.add_argument("output", help="folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"shelfrank {args.query}")
    store = Store(spark, args.output)
    try:
        store.replace(args.query, QUERIES[args.query](spark, args.tables))
    except FileNotFoundError as error:
        raise SystemExit(f"shelfrank.llm: {error}") from error
    store.publish()
    print(*store.folders(args.query))


if __name__ == "__main__":
    main()
