"""Export and graph store jobs that read a directory of fleet tables.

Jobs write to ``output``, or to a scratch directory by default, and return the written data. Unless
a job operates per run, it treats the whole log as a single run at the latest run time. Input
tables are never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetweave.operators import history
from fleetweave.operators.connections import parse_log_connections
from fleetweave.operators.dependencies import (
    get_dependency_pairs,
    build_labelled_pairs,
    with_vertex_names,
)
from fleetweave.operators.graph import dependency_graph, get_endpoint_names
from fleetweave.operators.queries import DEFAULT_RUN_TIME
from fleetweave.operators.runs import get_latest_run_time
from fleetweave.plans.backfill import backfill_graphs
from fleetweave.plans.upkeep import RUNS_PER_COMMIT, refresh_store, replay_runs
from fleetweave.sinks import gexf, graphdb, journal, sigma, triplets
from fleetweave.sinks.store import GraphStore
from fleetweave.sinks.tables import publish_table
from fleetweave.sources.tables import FleetTables
from fleetweave.storage.scratch import new_scratch_path
from fleetweave.storage.versions import VersionedFolder


def sigma_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependency graph's nodes with Sigma export styling."""
    return sigma.sigma_nodes(
        dependency_graph(FleetTables(spark, data_dir).socket_lines)
    )


def sigma_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependency graph's edges with Sigma export styling."""
    return sigma.sigma_edges(
        dependency_graph(FleetTables(spark, data_dir).socket_lines)
    )


def write_sigma_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dependency graph as a Sigma JSON document."""
    output = output or new_scratch_path(spark)
    sigma.write_sigma_json(
        dependency_graph(FleetTables(spark, data_dir).socket_lines), output
    )
    return sigma.read_sigma_json(spark, output)


def write_gexf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dependency graph as a GEXF document."""
    output = output or new_scratch_path(spark)
    gexf.write_gexf(dependency_graph(FleetTables(spark, data_dir).socket_lines), output)
    return gexf.read_gexf(spark, output)


def write_triplets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dependency graph as text, one line per edge."""
    output = output or new_scratch_path(spark)
    triplets.write_triplets(
        dependency_graph(FleetTables(spark, data_dir).socket_lines), output
    )
    return triplets.read_triplets(spark, output)


def write_graph_db(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dry-run the graph database write and return the contents of the batches it would send."""
    lines = FleetTables(spark, data_dir).socket_lines
    with VersionedFolder(spark, output or new_scratch_path(spark)).publish() as version:
        open_session = journal.make_journal_session_factory(
            spark, f"{version.path}/journal"
        )
        graphdb.write_graph_db(
            dependency_graph(lines), get_latest_run_time(lines), open_session
        )
    return journal.get_received_items(
        journal.read_journal(spark, f"{version.path}/journal")
    )


def dependency_map_per_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing runs and return each run's graph, with vertex ids assigned per run."""
    lines = FleetTables(spark, data_dir).socket_lines
    return backfill_graphs(lines, output or new_scratch_path(spark))


def refresh_graph_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the log into the stored graph and expire entries not seen for 30 days."""
    tables = FleetTables(spark, data_dir)
    store = _open_store(tables, output)
    refresh_store(store, tables.socket_lines, get_latest_run_time(tables.socket_lines))
    return store.read().listing()


def replay_graph_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> DataFrame:
    """Replay the log's runs against the stored graph in chronological order."""
    tables = FleetTables(spark, data_dir)
    store = _open_store(tables, output)
    replay_runs(store, tables.socket_lines, runs_per_commit=runs_per_commit)
    return store.read().listing()


def expire_stored_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply only the retention policy and report whether each node and relationship expired."""
    store = _open_store(FleetTables(spark, data_dir), output)
    before = store.read()
    store.commit(history.expire_graph(before, run_time))
    return history.build_expiry_report(before, store.read())


def upsert_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the log's vertices into the stored nodes and report the outcome for each."""
    tables = FleetTables(spark, data_dir)
    lines = tables.socket_lines
    vertices = get_endpoint_names(
        with_vertex_names(get_dependency_pairs(parse_log_connections(lines)))
    )
    merged = history.upsert_nodes(
        tables.stored_nodes, vertices, get_latest_run_time(lines)
    )
    return publish_table(merged, output or new_scratch_path(spark))


def upsert_relationships(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the log's edges into the stored relationships and report old and new labels."""
    tables = FleetTables(spark, data_dir)
    edges = with_vertex_names(
        build_labelled_pairs(parse_log_connections(tables.socket_lines))
    )
    merged = history.upsert_relationships(tables.stored_relationships, edges)
    return publish_table(merged, output or new_scratch_path(spark))


def repair_stored_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore nodes, addresses and categories that are missing after partial writes."""
    repaired = history.repair_nodes(
        history.StoredGraph.of(FleetTables(spark, data_dir))
    )
    return publish_table(repaired, output or new_scratch_path(spark))


def _open_store(tables: FleetTables, output: str | None) -> GraphStore:
    path = output or new_scratch_path(tables.spark)
    return GraphStore(tables.spark, path, initial=history.StoredGraph.of(tables))
