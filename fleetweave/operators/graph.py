"""Build the dependency graph of numbered client and server vertices and labelled edges."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from fleetweave.functions.vertices import (
    client_name,
    address_from_name,
    category_from_name,
    server_name,
)
from fleetweave.operators.connections import PortOrder, parse_log_connections
from fleetweave.operators.dependencies import build_labelled_pairs, with_vertex_names
from fleetweave.operators.numbering import with_row_number
from fleetweave.storage.scratch import materialize

DEFAULT_VERTEX = "none"
TRIPLET_COLUMNS = ("src", "src_name", "dst", "dst_name", "label")

_ENDPOINTS = ("src", "dst")


@dataclass(frozen=True)
class Graph:
    """A dependency graph represented as vertex and triplet DataFrames.

    The schemas are ``vertices(id, name, ip, category)`` and
    ``triplets(src, src_name, dst, dst_name, label)``. IDs are valid only within one graph;
    vertex names are stable across runs.
    """

    vertices: DataFrame
    triplets: DataFrame

    @property
    def edges(self) -> DataFrame:
        """The triplets without their vertex names."""
        return self.triplets.drop("src_name", "dst_name")

    @cached_property
    def numbered_triplets(self) -> DataFrame:
        """The triplets with a sequential ``id`` in ``(src, dst)`` order, shared across sinks."""
        return with_row_number(self.triplets, _ENDPOINTS, "id")


def dependency_graph(
    lines: DataFrame,
    port_order: PortOrder | str = PortOrder.LEXICAL,
    by: Sequence[str] = (),
) -> Graph:
    """Build a graph from log lines, or one graph per ``by`` group. The log is read once."""
    return build_connection_graph(parse_log_connections(lines, port_order), by)


def build_connection_graph(connections: DataFrame, by: Sequence[str] = ()) -> Graph:
    """Build a graph from connections that already have client and server roles."""
    pairs = materialize(build_labelled_pairs(connections, by))
    vertices = assign_vertex_ids(build_role_vertices(pairs, by), by)
    edges = resolve_edges(with_vertex_names(pairs), vertices, by)
    return Graph(vertices, edges.select(*by, *TRIPLET_COLUMNS))


def build_role_vertices(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one vertex per address and role, with ``name``, ``ip``, ``category`` and ``first_seen``.

    ``first_seen`` is the vertex's first occurrence in the sorted pairs, with each pair's client
    ordered before its server.
    """

    def build_endpoint(name: Column, slot: int) -> Column:
        return struct(name.alias("name"), lit(slot).alias("slot"))

    endpoints = inline(
        array(
            build_endpoint(client_name("ip_s"), 0),
            build_endpoint(server_name("ip_d"), 1),
        )
    )
    return with_vertex_attributes(
        pairs.select(*by, "ip_s", "ip_d", endpoints)
        .groupBy(*by, "name")
        .agg(F.min(struct("ip_s", "ip_d", "slot")).alias("first_seen"))
    )


def assign_vertex_ids(vertices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign consecutive zero-based IDs to role vertices in order of first appearance."""
    numbered = with_row_number(vertices, ["first_seen"], "id", by)
    return numbered.select(*by, "id", "name", "ip", "category")


def with_vertex_attributes(vertices: DataFrame) -> DataFrame:
    """Add ``ip`` and ``category`` columns parsed from ``name``."""
    name = col("name")
    return vertices.withColumns(
        {"ip": address_from_name(name), "category": category_from_name(name)}
    )


def get_endpoint_names(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct ``src_name`` and ``dst_name`` values as a ``name`` column."""
    return edges.select(
        *by, explode(array("src_name", "dst_name")).alias("name")
    ).distinct()


def resolve_edges(
    edges: DataFrame, vertices: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Look up ``src`` and ``dst`` IDs by vertex name, dropping edges with an unmatched endpoint."""
    for endpoint in _ENDPOINTS:
        id_lookup = vertices.select(
            *by, col("name").alias(f"{endpoint}_name"), col("id").alias(endpoint)
        )
        edges = edges.join(id_lookup, [*by, f"{endpoint}_name"])
    return edges


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Join source and destination vertex names onto ``(src, dst, label)`` edges."""
    for endpoint in _ENDPOINTS:
        name_lookup = vertices.select(
            col("id").alias(endpoint), col("name").alias(f"{endpoint}_name")
        )
        edges = edges.join(name_lookup, endpoint)
    return edges.select(*TRIPLET_COLUMNS)


def build_graph(
    vertices: DataFrame, edges: DataFrame, default_name: str = DEFAULT_VERTEX
) -> Graph:
    """Build a graph from ``(id, name)`` and ``(src, dst, label)`` tables, keeping every edge.

    Endpoint IDs missing from ``vertices`` are added as vertices named ``default_name``.
    """
    missing_vertices = (
        edges.select(explode(array(*_ENDPOINTS)).alias("id"))
        .distinct()
        .join(vertices, "id", "left_anti")
        .withColumn("name", lit(default_name))
    )
    all_vertices = materialize(
        with_vertex_attributes(
            vertices.select("id", "name").unionByName(missing_vertices)
        )
    )
    return Graph(all_vertices, triplets(all_vertices, edges))


def with_endpoint_attributes(
    edges: DataFrame, vertices: DataFrame, default_ip: str = DEFAULT_VERTEX
) -> DataFrame:
    """Look up each endpoint's IP and category by name. Unmatched endpoints get ``default_ip``."""
    for endpoint in _ENDPOINTS:
        ip_col = f"{endpoint}_ip"
        vertex_lookup = vertices.select(
            col("name").alias(f"{endpoint}_name"),
            col("ip").alias(ip_col),
            col("category").alias(f"{endpoint}_category"),
            lit(True).alias("_known"),
        )
        edges = (
            edges.join(vertex_lookup, f"{endpoint}_name", "left")
            .withColumn(ip_col, when(col("_known"), col(ip_col)).otherwise(default_ip))
            .drop("_known")
        )
    return edges
