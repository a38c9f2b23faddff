"""Read and write graphs as static, directed GEXF 1.2 documents with one element per line."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    format_string,
    from_xml,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    unhex,
    when,
)

from fleetweave.functions.text import escape_xml_attribute
from fleetweave.operators.graph import Graph, get_endpoint_names
from fleetweave.session import default_settings
from fleetweave.sinks import documents
from fleetweave.storage.scratch import materialize
from fleetweave.storage.versions import VersionedFolder

# Static GEXF 1.2 markup surrounding the node and edge elements.
_GEXF_HEADER = """\
<?xml version="1.0" encoding="UTF-8"?>
<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">
<graph mode="static" defaultedgetype="directed">
<nodes>"""
_GEXF_SECTION_SEPARATOR = "</nodes>\n<edges>"
_GEXF_FOOTER = "</edges>\n</graph>\n</gexf>"

_ATTRIBUTES = ("id", "source", "target", "label")
_INDEX_SCHEMA = "title string, document string"
_READABLE_NAME_LENGTH = 40
# Matches the threshold above which Spark launches a parallel file listing job.
_FOLDERS_PER_TASK = 32


def write_gexf(graph: Graph, path: str, single_file: bool = False) -> str:
    """Replace the GEXF document at ``path`` and return the directory containing its part files."""
    spark = graph.vertices.sparkSession
    node_xml = _format_node(col("id"), col("name"))
    edge_xml = _format_edge(col("src"), col("dst"), col("label"))
    sections = [
        documents.build_static_section(spark, _GEXF_HEADER),
        documents.build_section(graph.vertices, node_xml, ["id"]),
        documents.build_static_section(spark, _GEXF_SECTION_SEPARATOR),
        documents.build_section(graph.edges, edge_xml, ["src", "dst"]),
        documents.build_static_section(spark, _GEXF_FOOTER),
    ]
    return documents.write_lines(documents.concat_sections(sections), path, single_file)


def read_gexf(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_gexf` output as one row per element, with a ``kind`` column."""
    id_casts = {name: col(name).cast("bigint") for name in ("id", "source", "target")}
    return _parse_elements(documents.read_lines(spark, path)).withColumns(id_casts)


def write_gexf_collection(edges_df: DataFrame, path: str) -> str:
    """Write named, labelled edges as one GEXF document per ``title``, replacing ``path``.

    The returned directory contains each document's part files under ``documents/document=<name>``
    and an ``index`` table mapping titles to those names. Large documents are written by multiple
    tasks. Node ids are hex-encoded names, so they need no numbering step and are stable across
    documents.
    """
    spark = edges_df.sparkSession
    titles_df = (
        edges_df.select("title")
        .distinct()
        .withColumn("document", _make_folder_name(col("title")))
    )
    with VersionedFolder(spark, path).publish() as version:
        titles_df.write.parquet(f"{version.path}/index")
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{version.path}/index")
        sections = [
            documents.build_section(index_df, lit(_GEXF_HEADER)),
            documents.build_section(
                get_endpoint_names(edges_df, ["title"]), lit(""), ["name"]
            ),
            documents.build_section(index_df, lit(_GEXF_SECTION_SEPARATOR)),
            documents.build_section(edges_df, col("label"), ["src_name", "dst_name"]),
            documents.build_section(index_df, lit(_GEXF_FOOTER)),
        ]
        lines_df = documents.concat_sections(
            sections, ["title"], _make_folder_name, _format_collection_line()
        )
        lines_df = lines_df.withColumnRenamed("title", "document")
        lines_df.write.partitionBy("document").text(f"{version.path}/documents")
    return version.path


def read_gexf_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read the edges written by :func:`write_gexf_collection`, with their endpoint labels.

    Almost all labels can be decoded from the node id, so only nodes whose label differs are
    joined to the edges.
    """
    version_path = VersionedFolder(spark, path).current_path()
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{version_path}/index")
    document_name = regexp_extract(
        "_metadata.file_path", r"/document=([^/]+)/[^/]+\z", 1
    )
    with default_settings(spark, _get_small_file_settings(index_df.count())):
        lines_df = spark.read.text(
            f"{version_path}/documents", lineSep="\n", recursiveFileLookup=True
        )
        elements_df = materialize(
            _parse_elements(lines_df.withColumn("document", document_name))
        )
    nodes_df = elements_df.filter(col("kind") == "node").select(
        "document", "id", "label"
    )
    relabelled_df = materialize(
        nodes_df.filter(~_decode_node_name("id").eqNullSafe(col("label")))
    )
    edges_df = elements_df.filter(col("kind") == "edge")
    for id_col, name_col in (("source", "src_name"), ("target", "dst_name")):
        edges_df = edges_df.join(
            relabelled_df.toDF("document", id_col, name_col),
            ["document", id_col],
            "left",
        )
        edges_df = edges_df.withColumn(
            name_col, coalesce(name_col, _decode_node_name(id_col))
        )
    return edges_df.join(index_df, "document").select(
        "title", "src_name", "dst_name", "label"
    )


def _decode_node_name(id_col: str) -> Column:
    return unhex(id_col).cast("string")


def _get_small_file_settings(num_dirs: int) -> dict[str, str]:
    """Return Spark settings tuned for reading many small files.

    By default, Spark uses one listing task per directory and assumes a 4 MB open cost per file.
    """
    listing_tasks = max(math.ceil(num_dirs / _FOLDERS_PER_TASK), 1)
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "64k",
    }


def _format_collection_line() -> Column:
    """Format a row as a node, an edge or static markup, based on its ``position`` sort key.

    The key contains one name for a node, two for an edge and none for static markup.
    """
    num_names = array_size("position")
    first_key = get("position", 0)
    second_key = get("position", 1)
    return (
        when(num_names == 1, _format_node(F.hex(first_key), first_key))
        .when(
            num_names == 2,
            _format_edge(F.hex(first_key), F.hex(second_key), col("value")),
        )
        .otherwise(col("value"))
    )


def _format_node(node_id: Column, name: Column) -> Column:
    return format_string(
        '<node id="%s" label="%s"/>', node_id, escape_xml_attribute(name)
    )


def _format_edge(source: Column, target: Column, label: Column) -> Column:
    label = escape_xml_attribute(label)
    return format_string(
        '<edge source="%s" target="%s" label="%s"/>', source, target, label
    )


def _parse_elements(lines_df: DataFrame) -> DataFrame:
    schema = ", ".join(f"_{name} string" for name in _ATTRIBUTES)
    element = from_xml(
        "value", schema, {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}
    )
    return (
        lines_df.withColumn("kind", regexp_extract("value", "^<(node|edge) ", 1))
        .filter(col("kind") != "")
        .select("*", inline(array(element)).alias(*_ATTRIBUTES))
        .drop("value")
    )


def _make_folder_name(title: Column) -> Column:
    """Build a unique, portable directory name from a readable title slug and a hash suffix."""
    slug = substring(
        regexp_replace(title, "[^A-Za-z0-9-]", "_"), 1, _READABLE_NAME_LENGTH
    )
    return concat_ws("-", slug, substring(sha2(title, 256), 1, 32))
