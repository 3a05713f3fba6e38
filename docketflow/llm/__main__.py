"""Command-line entry point: run one corpus query and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from docketflow.llm import queries
from docketflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        "docketflow.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            docstring = inspect.getdoc(query)
            subparser = subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--input", required=True, help="the corpus folder to read"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
    args = parser.parse_args(argv)
    args.query(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
