"""Queries that expose each dependency map stage as a flat table, given a fleet data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from fleetweave.functions.lines import FIELDS
from fleetweave.operators import connections, dependencies, graph, history, records
from fleetweave.operators.connections import PortOrder
from fleetweave.operators.dependencies import PAIR_KEY
from fleetweave.operators.numbering import with_row_number
from fleetweave.sources.tables import FleetTables

CONNECTIONS_VIEW = "socket_connections"

# Fallback run time for retention when none is provided and there is no log to derive it from.
DEFAULT_RUN_TIME = datetime(2025, 3, 18, 2, tzinfo=timezone.utc)

_CONNECTION_COLUMNS = ("line_id", "hostname", *PAIR_KEY, "port", "process")


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line into an ``is_valid`` flag and the six record fields."""
    return records.parse_records(_load_socket_lines(spark, data_dir)).select(
        "line_id", "is_valid", *FIELDS
    )


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log into records, dropping malformed lines."""
    return records.parse_valid_records(_load_socket_lines(spark, data_dir)).select(
        "line_id", *FIELDS
    )


def orient_connections(
    spark: SparkSession, data_dir: str, view: str = CONNECTIONS_VIEW
) -> DataFrame:
    """Return each record's client, server, port and process, and register them as a temp view."""
    oriented = _load_oriented_connections(spark, data_dir, PortOrder.LEXICAL)
    oriented.createOrReplaceTempView(view)
    return oriented


def orient_connections_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's client, server, port and process, comparing ports numerically."""
    return _load_oriented_connections(spark, data_dir, PortOrder.NUMERIC)


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connections between two different addresses."""
    return connections.parse_log_connections(
        _load_socket_lines(spark, data_dir)
    ).select(*_CONNECTION_COLUMNS)


def dependency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct client-server pairs in sorted order."""
    return dependencies.get_dependency_pairs(drop_self_loops(spark, data_dir)).orderBy(
        *PAIR_KEY
    )


def dependency_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct port and process combinations for each client-server pair."""
    return dependencies.dependency_services(drop_self_loops(spark, data_dir))


def process_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports per dependency and process, with the dependency's total service count."""
    return dependencies.format_process_ports(dependency_services(spark, data_dir))


def edge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dependency with its space-separated processes and its service count."""
    rollup = dependencies.roll_up_connections(drop_self_loops(spark, data_dir))
    return rollup.withColumn("processes", array_join("processes.process", " "))


def edge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dependency with a label listing its processes and ports."""
    return dependencies.build_labelled_pairs(drop_self_loops(spark, data_dir))


def role_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per address and role, with its first pair in sort order."""
    return _load_role_vertices(spark, data_dir).select(
        "name",
        "ip",
        "category",
        col("first_seen.ip_s").alias("first_client"),
        col("first_seen.ip_d").alias("first_server"),
    )


def vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex per address and role, with consecutive IDs."""
    return graph.assign_vertex_ids(_load_role_vertices(spark, data_dir))


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's labelled edges with the IDs and names of both endpoints."""
    return graph.dependency_graph(_load_socket_lines(spark, data_dir)).triplets


def dependency_map_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's triplets using numeric port order, so port 80 identifies the server."""
    return graph.dependency_graph(
        _load_socket_lines(spark, data_dir), PortOrder.NUMERIC
    ).triplets


def vertex_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the address and category from each stored node's name."""
    return graph.with_vertex_attributes(
        _load_stored_vertices(spark, data_dir).select("name")
    )


def resolve_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored edges with node IDs assigned in name order, dropping dangling edges."""
    vertices = with_row_number(
        _load_stored_vertices(spark, data_dir).select("name"), ["name"], "id"
    )
    edges = graph.resolve_edges(_load_stored_edges(spark, data_dir), vertices)
    return edges.select("src", "dst", "label")


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored relationships to their nodes, using the default vertex for missing nodes."""
    edges = _load_stored_edges(spark, data_dir)
    vertices = _load_stored_vertices(spark, data_dir)
    return graph.with_endpoint_attributes(edges, vertices).select(
        "src_name",
        "dst_name",
        "src_ip",
        "src_category",
        "dst_ip",
        "dst_category",
        "label",
    )


def expire_nodes(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the stored nodes that have not expired."""
    return history.expire_nodes(FleetTables(spark, data_dir).stored_nodes, run_time)


def detach_relationships(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the stored relationships that do not reference an expired node."""
    tables = FleetTables(spark, data_dir)
    expired_nodes = tables.stored_nodes.filter(history.is_expired(run_time))
    return history.detach_relationships(tables.stored_relationships, expired_nodes)


def stored_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored labels into rows so the graph can be queried by process and port."""
    return history.parse_stored_services(
        FleetTables(spark, data_dir).stored_relationships
    )


def _load_socket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return FleetTables(spark, data_dir).socket_lines


def _load_oriented_connections(
    spark: SparkSession, data_dir: str, port_order: PortOrder
) -> DataFrame:
    valid_records = records.parse_valid_records(_load_socket_lines(spark, data_dir))
    return connections.orient_connections(valid_records, port_order).select(
        *_CONNECTION_COLUMNS
    )


def _load_role_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.build_role_vertices(
        dependencies.get_dependency_pairs(drop_self_loops(spark, data_dir))
    )


def _load_stored_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return FleetTables(spark, data_dir).stored_nodes.withColumnRenamed(
        "node_name", "name"
    )


def _load_stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return FleetTables(spark, data_dir).stored_relationships.withColumnRenamed(
        "rel_type", "label"
    )
