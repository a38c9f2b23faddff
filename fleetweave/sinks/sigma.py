"""Read and write graphs as styled JSON for the Sigma viewer, with one element per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    length,
    lit,
    ltrim,
    struct,
    substring,
    to_json,
    when,
)

from fleetweave.functions.hashing import uniform_hash
from fleetweave.functions.vertices import SERVER_CATEGORY
from fleetweave.operators.graph import Graph
from fleetweave.sinks import documents

# Display settings for the Sigma viewer.
CLIENT_COLOR = "rgb(255,51,51)"
SERVER_COLOR = "rgb(1,179,255)"
EDGE_COLOR = "rgb(0,0,0)"
NODE_SIZE = "55.5"
CANVAS_ORIGIN = 3
MAX_LABEL = 30

_ELEMENT_SCHEMA = (
    "id string, label string, x double, y double, size string, color string, category string, "
    "ip string, source string, target string"
)


def sigma_nodes(
    graph: Graph, seed: int = 0, layout: DataFrame | None = None
) -> DataFrame:
    """Build styled nodes with coordinates between 3 and 4 on both axes.

    ``layout`` optionally provides ``x`` and ``y`` in [0, 1], keyed by ``node_name``. Other nodes
    get coordinates from a hash of their name, so their positions are stable across runs.
    """
    nodes_df = graph.vertices
    coords = {axis: uniform_hash(lit(seed), lit(axis), "name") for axis in ("x", "y")}
    if layout is not None:
        nodes_df = nodes_df.join(
            layout.select(col("node_name").alias("name"), *coords), "name", "left"
        )
        coords = {axis: coalesce(axis, fallback) for axis, fallback in coords.items()}
    color = when(col("category") == SERVER_CATEGORY, SERVER_COLOR).otherwise(
        CLIENT_COLOR
    )
    return nodes_df.select(
        col("id").cast("string"),
        col("ip").alias("label"),
        *[(coord + CANVAS_ORIGIN).alias(axis) for axis, coord in coords.items()],
        lit(NODE_SIZE).alias("size"),
        color.alias("color"),
        "category",
        "ip",
    )


def sigma_edges(graph: Graph, max_label_length: int = MAX_LABEL) -> DataFrame:
    """Build styled edges with 1-based ids, truncating long labels with an ellipsis."""
    label = col("label")
    truncated = concat(substring(label, 1, max_label_length), lit("..."))
    return graph.numbered_triplets.select(
        (col("id") + 1).cast("string").alias("id"),
        when(length(label) > max_label_length, truncated)
        .otherwise(label)
        .alias("label"),
        col("src").cast("string").alias("source"),
        col("dst").cast("string").alias("target"),
        lit(EDGE_COLOR).alias("color"),
    )


def write_sigma_json(
    graph: Graph, path: str, single_file: bool = False, layout: DataFrame | None = None
) -> str:
    """Replace the JSON document at ``path`` and return the directory containing its part files."""
    spark = graph.vertices.sparkSession
    sections = [
        documents.build_static_section(spark, '{"nodes":['),
        _format_array_items(
            sigma_nodes(graph, layout=layout), graph.vertices.agg(F.min("id")).scalar()
        ),
        documents.build_static_section(spark, '],"edges":['),
        _format_array_items(sigma_edges(graph), lit(1)),
        documents.build_static_section(spark, "]}"),
    ]
    return documents.write_lines(documents.concat_sections(sections), path, single_file)


def read_sigma_json(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_sigma_json` output as one row per element, with a ``kind`` column."""
    items_df = documents.read_lines(spark, path).select(
        ltrim("value", lit(",")).alias("item")
    )
    elements_df = items_df.filter(col("item").startswith('{"id":')).select(
        inline(array(from_json("item", _ELEMENT_SCHEMA, {"mode": "FAILFAST"})))
    )
    kind = when(col("source").isNull(), "node").otherwise("edge")
    return elements_df.select(kind.alias("kind"), "*")


def _format_array_items(elements_df: DataFrame, first_id: Column) -> DataFrame:
    """Serialize rows as JSON array items.

    All items except the first get a leading comma, so no task needs to know which item is last.
    """
    numeric_id = col("id").cast("bigint")
    separator = when(numeric_id == first_id, "").otherwise(",")
    json_line = concat(separator, to_json(struct(*elements_df.columns)))
    return documents.build_section(elements_df, json_line, [numeric_id])
