"""Map dependencies between machines from a fleet's socket logs."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from fleetweave import catalog
from fleetweave.operators.connections import PortOrder
from fleetweave.operators.history import StoredGraph
from fleetweave.plans.answers import LOG_REPORTS, query_logs
from fleetweave.plans.backfill import backfill_graphs
from fleetweave.plans.daily import map_dependencies
from fleetweave.plans.ingest import LogArchive
from fleetweave.plans.upkeep import RUNS_PER_COMMIT, replay_runs
from fleetweave.session import build_session
from fleetweave.sinks.delivery import WRITERS
from fleetweave.sinks.exports import EXPORTS
from fleetweave.sinks.graphdb import CREATE_INDEX
from fleetweave.sinks.store import GraphStore
from fleetweave.sinks.tables import publish_table
from fleetweave.sources.logs import stream_run_logs, stream_socket_lines
from fleetweave.sources.tables import FleetTables
from fleetweave.storage.scratch import scratch_scope
from fleetweave.storage.versions import VersionedFolder
from fleetweave.streaming import activity, graph
from fleetweave.streaming.exports import CurrentExports
from fleetweave.streaming.job import StreamJob

Command = Callable[[SparkSession, argparse.Namespace], None]

_ACTIVITY_STREAMS = {
    "server_load": activity.ServerLoad,
    "dependency_sessions": activity.DependencySessions,
    "socket_pairs": activity.SocketPairs,
    "silent_hosts": activity.SilentHosts,
}
_STORE_STREAMS = ("graph_store", "new_dependencies")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{catalog.summary(name)}" for name in sorted(catalog.QUERIES)
            )
        )
        return
    if args.command == "stream" and args.name in _STORE_STREAMS and not args.store:
        parser.error(f"the {args.name} stream needs --store")
    if args.command == "query" and catalog.accepts_option(
        args.name, "run_time"
    ) != bool(args.run_time):
        parser.error(
            f"{args.name} {'takes no' if args.run_time else 'needs a'} --run-time"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetweave").setLevel(logging.INFO)
    with scratch_scope():
        args.run(build_session(f"fleetweave {args.command}"), args)


def _map_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the dependency graph from a text log, export it and update the store."""
    map_dependencies(
        spark,
        args.log,
        args.output,
        args.store,
        args.run_time or datetime.now(timezone.utc),
        args.port_order,
        initial_store=_load_initial_graph(spark, args),
        single_file=args.single_file,
        open_session=args.graph_db,
        writers=args.db_writers,
        index_statement=args.db_index,
    )
    _print_current_paths(spark, args.output, EXPORTS)


def _ingest_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest text logs from multiple runs into a record table and a quarantine table."""
    LogArchive(spark, args.output).load(args.log, args.runs)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load text logs, then run reports or a SQL query against the netstat view."""
    results = query_logs(
        spark, args.log, args.output, args.sql, args.report, args.port_order
    )
    _print_current_paths(spark, args.output, results)


def _replay_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay unapplied runs from a log table into the store, in order."""
    store = GraphStore(spark, args.store, _load_initial_graph(spark, args))
    lines = FleetTables(spark, args.tables).socket_lines
    replay_runs(store, lines, args.port_order, runs_per_commit=args.runs_per_commit)


def _backfill_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill graphs for the runs in a log table that are missing from the output."""
    lines = FleetTables(spark, args.tables).socket_lines
    backfill_graphs(lines, args.output, args.port_order, args.redo)


def _query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a directory of fleet tables, and write its result or show the first rows."""
    options = {"run_time": args.run_time} if args.run_time else {}
    if args.output and catalog.accepts_option(args.name, "output"):
        options["output"] = f"{args.output}/files"
    result = catalog.QUERIES[args.name](spark, args.tables, **options)
    if args.output:
        publish_table(result, f"{args.output}/result")
    else:
        result.show(truncate=60)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from a stream of Parquet log files."""
    lines = stream_socket_lines(spark, args.source, args.files_per_batch)
    _build_stream_job(spark, args).start(lines, args.interval).awaitTermination()


def _watch_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the three exports for the latest run as text logs arrive."""
    job = CurrentExports(spark, args.output, args.port_order)
    print(job.location, flush=True)
    lines = stream_run_logs(spark, args.source, args.files_per_batch)
    job.start(lines, args.interval).awaitTermination()


def _current_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the current version directory of an output."""
    print(VersionedFolder(spark, args.output).current_path())


def _superseded_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the old version directories of an output that are safe to remove."""
    for version_dir in VersionedFolder(spark, args.output).superseded():
        print(version_dir)


def _print_current_paths(
    spark: SparkSession, parent_dir: str, names: Iterable[str]
) -> None:
    for name in names:
        print(
            name,
            VersionedFolder(spark, f"{parent_dir}/{name}").current_path(),
            sep="\t",
        )


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.name in _ACTIVITY_STREAMS:
        return _ACTIVITY_STREAMS[args.name](spark, args.output)
    if args.name == "dependency_edges":
        return graph.DependencyEdges(spark, args.output, args.port_order)
    stored_graph = GraphStore(
        spark, args.store, _load_initial_graph(spark, args)
    ).read()
    if args.name == "graph_store":
        return graph.GraphStoreFeed(spark, args.output, stored_graph, args.port_order)
    return graph.NewDependencies(
        spark, args.output, stored_graph.relationships, args.port_order
    )


def _load_initial_graph(
    spark: SparkSession, args: argparse.Namespace
) -> StoredGraph | None:
    return StoredGraph.of(FleetTables(spark, args.initial)) if args.initial else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command("map", _map_command)
    command.add_argument(
        "--log", required=True, help="text file, or folder of text files"
    )
    command.add_argument("--output", required=True, help="folder for the three exports")
    command.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO time; default: now"
    )
    command.add_argument(
        "--single-file", action="store_true", help="write each export whole"
    )
    command.add_argument(
        "--graph-db",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="also publish through the database sessions that this function opens",
    )
    command.add_argument(
        "--db-writers", type=int, default=WRITERS, help="sessions at once"
    )
    command.add_argument(
        "--db-index", default=CREATE_INDEX, help="statement that indexes names"
    )
    _add_store_options(command, required=True)

    command = add_command("ingest", _ingest_command)
    command.add_argument("--log", required=True, help="folder of run=<key> folders")
    command.add_argument("--output", required=True, help="folder for the two tables")
    command.add_argument(
        "--runs", nargs="+", metavar="KEY", help="load only these runs"
    )

    command = add_command("ask", _ask)
    command.add_argument(
        "--log", help="folder of run=<key> folders; default: those loaded before"
    )
    command.add_argument(
        "--output", required=True, help="folder for the records and the results"
    )
    command.add_argument("--sql", help="statement to answer")
    command.add_argument("--report", nargs="+", choices=sorted(LOG_REPORTS), default=())
    _add_port_order(command)

    command = add_command("replay", _replay_command)
    command.add_argument(
        "--tables", required=True, help="folder with socket_lines.parquet"
    )
    command.add_argument("--runs-per-commit", type=int, default=RUNS_PER_COMMIT)
    _add_store_options(command, required=True)

    command = add_command("backfill", _backfill_command)
    command.add_argument(
        "--tables", required=True, help="folder with socket_lines.parquet"
    )
    command.add_argument("--output", required=True, help="folder for the triplet text")
    command.add_argument(
        "--redo",
        nargs="+",
        type=datetime.fromisoformat,
        default=(),
        help="runs to write again",
    )
    _add_port_order(command)

    command = add_command("query", _query_command)
    command.add_argument("name", choices=sorted(catalog.QUERIES), metavar="NAME")
    command.add_argument("--tables", required=True, help="folder of fleet tables")
    command.add_argument(
        "--output", help="folder for the result and any files of the query"
    )
    command.add_argument(
        "--run-time", type=datetime.fromisoformat, help="for retention queries"
    )

    command = add_command("stream", _stream)
    command.add_argument(
        "name", choices=["dependency_edges", *_STORE_STREAMS, *_ACTIVITY_STREAMS]
    )
    _add_stream_options(command)
    _add_store_options(command, required=False)

    command = add_command("watch", _watch_command)
    _add_stream_options(command)
    _add_port_order(command)

    for name, handler in (
        ("current", _current_command),
        ("superseded", _superseded_command),
    ):
        add_command(name, handler).add_argument(
            "--output", required=True, help="folder of versions"
        )
    return parser


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--source", required=True, help="folder in which the files arrive"
    )
    command.add_argument(
        "--output", required=True, help="folder for the tables and checkpoint"
    )
    command.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up, then stop"
    )
    command.add_argument("--files-per-batch", type=int)


def _add_store_options(command: argparse.ArgumentParser, required: bool) -> None:
    command.add_argument(
        "--store", required=required, help="folder of the persistent graph"
    )
    command.add_argument(
        "--initial", help="folder of fleet tables that a new store starts from"
    )
    _add_port_order(command)


def _add_port_order(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--port-order",
        choices=[order.value for order in PortOrder],
        default=PortOrder.LEXICAL.value,
        help="compare ports as text (default) or as numbers",
    )
