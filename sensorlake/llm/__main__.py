"""Run a predefined corpus query: ``python -m sensorlake.llm NAME --data FOLDER --output FOLDER``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from sensorlake.cluster import get_session
from sensorlake.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m sensorlake.llm",
        description="Prepare a text corpus for model training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    ):
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of corpus tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="new folder to write the result to, as Parquet",
        )
        if "path" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--path", help="where to keep the cache, sequences, shards or archives"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    query(get_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
