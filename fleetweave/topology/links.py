"""Client-server links and edge list transformations for the graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from fleetweave.functions.vertices import (
    CLIENT_SUFFIX,
    SERVER_SUFFIX,
    address_from_name,
)
from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import materialize


def stored_links(relationships: DataFrame) -> DataFrame:
    """Extract ``client``, ``server`` and ``label`` from relationships, excluding self-loops."""
    src, dst = col("src_name"), col("dst_name")
    return (
        relationships.filter(src.endswith(CLIENT_SUFFIX) & dst.endswith(SERVER_SUFFIX))
        .select(
            address_from_name(src).alias("client"),
            address_from_name(dst).alias("server"),
            col("rel_type").alias("label"),
        )
        .filter(col("client") != col("server"))
    )


def to_directed_edges(links: DataFrame) -> DataFrame:
    """Convert each link to a directed edge from client to server."""
    return links.select(col("client").alias("src"), col("server").alias("dst"))


def to_undirected_edges(links: DataFrame) -> DataFrame:
    """Convert links to deduplicated undirected edges, with the smaller address as ``src``."""
    return canonicalize_edges(to_directed_edges(links)).distinct()


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints so that ``src`` is the smaller one."""
    return edges.withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_columns = edges.drop("src", "dst").columns
    return edges.select(
        inline(array(struct("src", "dst"), reversed_edge)), *other_columns
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``degree``, the number of incident edges."""
    endpoints = edges.select(explode(array("src", "dst")).alias("vertex"))
    return endpoints.groupBy("vertex").agg(count("*").alias("degree"))


def join_vertex_values(edges: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Join a value per ``vertex`` to the edges, as ``src_<column>`` and ``dst_<column>``."""
    counts = edges.withColumn("count", lit(1))
    for endpoint in ("src", "dst"):
        lookup = values.select("vertex", column).toDF(endpoint, f"{endpoint}_{column}")
        edges = salted_join(edges, lookup, [endpoint], counts=counts)
    return edges


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its ``label``, keeping self-loops and parallel edges."""
    labelled = join_vertex_values(edges, labels, "label").drop("src", "dst")
    return labelled.withColumnsRenamed({"src_label": "src", "dst_label": "dst"})


def relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Map labels to those of the contracted graph, leaving unmatched labels unchanged."""
    joined = salted_join(
        labels, label_mapping.toDF("label", "merged"), ["label"], "left"
    )
    return joined.select("vertex", coalesce("merged", "label").alias("label"))


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Replace each ``label`` by its smallest ``vertex``, and add the group's ``size``."""
    aggregates = F.min("vertex").alias("name"), count("*").alias("count")
    groups = materialize(labels.groupBy("label").agg(*aggregates))
    joined = salted_join(labels, groups, ["label"], counts=groups)
    return joined.select("vertex", "name", "count").toDF("vertex", "label", "size")
