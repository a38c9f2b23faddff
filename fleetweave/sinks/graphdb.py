"""Write a graph to a Cypher-compatible database.

The caller supplies the connection and credentials. Values are passed as query parameters, never
interpolated into statements. All rows are upserted with MERGE, so task retries are idempotent.
"""

from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit, struct

from fleetweave.functions.times import as_utc
from fleetweave.operators.graph import Graph
from fleetweave.operators.history import (
    RETENTION,
    get_cutoff_millis,
    build_node_columns,
)
from fleetweave.sinks.delivery import BATCH_SIZE, WRITERS, BatchWriter, SessionFactory

CREATE_INDEX = (
    "CREATE INDEX nodes_by_name IF NOT EXISTS FOR (node:Nodes) ON (node.name)"
)
MERGE_NODES = """\
UNWIND $rows AS row
MERGE (node:Nodes {name: row.node_name})
SET node.ip = row.ip, node.category = row.category,
    node.lastupdatetime = row.lastupdatetime, node.timestamp = row.timestamp_ms"""
MERGE_RELATIONSHIPS = """\
UNWIND $rows AS row
MATCH (client:Nodes {name: row.src_name})
MATCH (server:Nodes {name: row.dst_name})
MERGE (client)-[dependency:CONNECTS_TO]->(server)
SET dependency.type = row.rel_type"""
DELETE_EXPIRED = (
    "MATCH (node:Nodes) WHERE node.timestamp <= $cutoff_ms DETACH DELETE node"
)


def write_graph_db(
    graph: Graph,
    run_time: datetime,
    session_factory: SessionFactory,
    batch_size: int = BATCH_SIZE,
    writers: int = WRITERS,
    retention: timedelta = RETENTION,
    index_statement: str = CREATE_INDEX,
) -> None:
    """Create the index, upsert all nodes and then all relationships, and delete expired nodes.

    See :class:`BatchWriter` for batching and retries. Older servers require an ``index_statement``
    in their own syntax. Nothing is sent if the graph is empty, e.g. after a failed run.
    """
    if graph.vertices.isEmpty():
        return
    batch_writer = BatchWriter(session_factory, batch_size, writers)
    batch_writer.send(index_statement)
    node_struct = struct(*build_node_columns(col("name"), lit(as_utc(run_time))))
    batch_writer.send_rows(MERGE_NODES, graph.vertices, node_struct)
    relationship_struct = struct("src_name", "dst_name", col("label").alias("rel_type"))
    batch_writer.send_rows(
        MERGE_RELATIONSHIPS, graph.numbered_triplets, relationship_struct
    )
    batch_writer.send(DELETE_EXPIRED, cutoff_ms=get_cutoff_millis(run_time, retention))
