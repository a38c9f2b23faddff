"""Run a corpus operator with production settings: ``python -m fleetweave.llm``."""

import argparse
import inspect
from collections.abc import Sequence

from fleetweave import build_session, scratch_scope
from fleetweave.llm import queries
from fleetweave.sinks.tables import publish_table
from fleetweave.storage.versions import VersionedFolder

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query, publish its result and print the output directory."""
    parser = argparse.ArgumentParser(prog="fleetweave.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True)
    for name, query in QUERIES.items():
        command = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("--tables", required=True, help="folder of corpus tables")
        command.add_argument(
            "--output", required=True, help="folder for the result and any files"
        )
    args = parser.parse_args(argv)

    spark = build_session(f"fleetweave {args.query}")
    query = QUERIES[args.query]
    writes_files = "output" in inspect.signature(query).parameters
    options = {"output": f"{args.output}/files"} if writes_files else {}
    with scratch_scope():
        publish_table(query(spark, args.tables, **options), f"{args.output}/result")
    print(VersionedFolder(spark, f"{args.output}/result").current_path())


if __name__ == "__main__":
    main()
