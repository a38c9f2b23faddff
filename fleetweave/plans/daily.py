"""Daily job that reads a text log, writes three graph exports and updates the graph store."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from fleetweave.functions.times import as_utc
from fleetweave.operators.connections import PortOrder
from fleetweave.operators.graph import Graph, dependency_graph
from fleetweave.operators.history import StoredGraph
from fleetweave.plans.upkeep import merge_run
from fleetweave.session import run_concurrently
from fleetweave.sinks.delivery import WRITERS, SessionFactory
from fleetweave.sinks.exports import write_exports
from fleetweave.sinks.graphdb import CREATE_INDEX, write_graph_db
from fleetweave.sinks.store import GraphStore
from fleetweave.sources.logs import read_log
from fleetweave.storage.scratch import materialize


def map_dependencies(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    store_path: str,
    run_time: datetime,
    port_order: PortOrder | str = PortOrder.LEXICAL,
    *,
    initial_store: StoredGraph | None = None,
    single_file: bool = False,
    open_session: SessionFactory | None = None,
    writers: int = WRITERS,
    index_statement: str = CREATE_INDEX,
) -> Graph:
    """Build the dependency graph from the log at ``log_path``, write it to all sinks and return it.

    The exports overwrite ``sigma``, ``gexf`` and ``triplets`` under ``output_path``. The store is
    seeded from ``initial_store`` on its first run. If ``open_session`` is given, the graph is also
    published to a graph database using ``writers`` concurrent sessions.

    Malformed lines are dropped. A log with no connections produces empty exports and leaves the
    store unchanged. The job is safe to rerun after a failure.
    """
    store = GraphStore(spark, store_path, initial_store)
    store.require_in_order(as_utc(run_time))

    graph = dependency_graph(read_log(spark, log_path), port_order)
    graph = replace(graph, triplets=materialize(graph.triplets))
    run_concurrently(
        spark,
        lambda: write_exports(graph, output_path, single_file),
        lambda: merge_run(store, graph.triplets, run_time),
    )
    if open_session is not None:
        write_graph_db(
            graph,
            run_time,
            open_session,
            writers=writers,
            index_statement=index_statement,
        )
    return graph
