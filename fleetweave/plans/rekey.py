"""Migrate a legacy graph database whose nodes are keyed on per-run vertex ids.

Vertex ids are not stable across runs, so such a database has duplicate nodes for one machine and
spurious relationships between machines that never communicated. Rekeying leaves one node per name,
which :func:`fleetweave.sinks.graphdb.write_graph_db` then keeps up to date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    struct,
    timestamp_millis,
    when,
)

from fleetweave.operators.graph import triplets
from fleetweave.operators.history import build_node_columns
from fleetweave.operators.numbering import with_row_number
from fleetweave.sinks.delivery import BatchWriter
from fleetweave.sinks.graphdb import CREATE_INDEX, MERGE_RELATIONSHIPS
from fleetweave.sinks.tables import publish_table
from fleetweave.storage.scratch import save

NAME_NODES = """\
UNWIND $rows AS row
MATCH (node:Nodes {id: row.src})
SET node.name = row.node_name,
    node.lastupdatetime = row.lastupdatetime, node.timestamp = row.timestamp_ms"""
DELETE_RELATIONSHIPS = """\
UNWIND $rows AS row
MATCH (:Nodes {id: row.src})-[dependency:CONNECTS_TO]->(:Nodes {id: row.dst})
DELETE dependency"""
DELETE_NODES = """\
UNWIND $rows AS row
MATCH (node:Nodes {id: row.src})
DETACH DELETE node"""

_ENDPOINT_NAME_COLUMNS = ["src_name", "dst_name"]
_TEXT_COLUMNS = ["node_name", "dst_name", "rel_type"]
# Each group of plan items is written with its own Cypher statement.
_GROUPS = _KEPT_NODES, _REMOVED_NODES, _KEPT_RELATIONSHIPS, _REMOVED_RELATIONSHIPS = (
    range(4)
)


def plan_rekeying(
    nodes: DataFrame, relationships: DataFrame, valid_edges: DataFrame
) -> DataFrame:
    """Assign each legacy item a ``kind`` and an ``outcome``: ``kept``, ``merged`` or ``dropped``.

    ``nodes`` has ``id``, ``name`` and ``timestamp_ms``, and ``relationships`` has ``src``, ``dst``
    and ``label``, as exported from the database. A relationship is dropped unless its endpoint
    names match a ``src_name`` and ``dst_name`` pair in ``valid_edges``. Items are deduplicated by
    name, keeping the one with the lowest ids.
    """
    node_items = nodes.select(
        lit("node").alias("kind"),
        col("id").alias("src"),
        lit(-1).cast("bigint").alias("dst"),
        col("name").alias("node_name"),
        lit(None).cast("string").alias("dst_name"),
        "timestamp_ms",
        lit(None).cast("string").alias("rel_type"),
        _dedup_outcome_expr(["name"], ["id"]).alias("outcome"),
    )
    valid_pairs = valid_edges.select(
        *_ENDPOINT_NAME_COLUMNS, lit(True).alias("is_true")
    ).distinct()
    outcome = when(
        col("is_true"), _dedup_outcome_expr(_ENDPOINT_NAME_COLUMNS, ["src", "dst"])
    ).otherwise("dropped")
    relationship_items = (
        triplets(nodes, relationships)
        .join(valid_pairs, _ENDPOINT_NAME_COLUMNS, "left")
        .withColumns({"kind": lit("relationship"), "outcome": outcome})
        .withColumnsRenamed({"src_name": "node_name", "label": "rel_type"})
        .drop("is_true")
    )
    return node_items.unionByName(relationship_items, allowMissingColumns=True)


def rekey_database(
    plan: DataFrame,
    writer: BatchWriter,
    quarantine_path: str,
    index_statement: str = CREATE_INDEX,
) -> DataFrame:
    """Execute a plan from :func:`plan_rekeying` and return it.

    Dropped relationships are first saved to ``quarantine_path``. Nothing is deleted until the kept
    relationships are attached to the kept nodes. Each kept node takes the latest timestamp among
    its duplicates; otherwise retention would expire a machine that is still in use. The plan is
    safe to rerun.
    """
    staged = save(
        plan, starts=array(*[count_if(_item_group_expr() < group) for group in _GROUPS])
    )
    dropped = staged.frame.filter("kind = 'relationship' AND outcome = 'dropped'")
    publish_table(dropped.drop("kind", "timestamp_ms", "outcome"), quarantine_path)
    items = _number_plan_items(staged.frame)

    def send_group(
        statement: str, df: DataFrame, group: int, *fields: Column | str
    ) -> None:
        index_in_group = col("place") - staged.metrics["starts"][group]
        numbered = df.filter(col("group") == group).withColumn("id", index_in_group)
        writer.send_rows(statement, numbered, struct(*fields))

    # The legacy database stores ids as strings.
    src, dst = (col(id_col).cast("string").alias(id_col) for id_col in ("src", "dst"))
    nodes = items.filter(col("group").isin(_KEPT_NODES, _REMOVED_NODES))
    latest = timestamp_millis(
        F.max("timestamp_ms").over(Window.partitionBy("node_name"))
    )
    timestamped = nodes.withColumn("latest", latest)
    name = col("node_name")
    writer.send(index_statement)
    send_group(
        NAME_NODES,
        timestamped,
        _KEPT_NODES,
        src,
        *build_node_columns(name, col("latest"))
    )
    renamed = items.withColumnRenamed("node_name", "src_name")
    send_group(
        MERGE_RELATIONSHIPS,
        renamed,
        _KEPT_RELATIONSHIPS,
        *_ENDPOINT_NAME_COLUMNS,
        "rel_type"
    )
    send_group(DELETE_RELATIONSHIPS, items, _REMOVED_RELATIONSHIPS, src, dst)
    send_group(DELETE_NODES, items, _REMOVED_NODES, src)
    return staged.frame


def _number_plan_items(plan: DataFrame) -> DataFrame:
    """Return each item's payload columns with its ``group`` and global row number, ``place``.

    Items are stored in that order, so reading one group can skip the others.
    """
    # Deleting a relationship requires only its ids, so null out the text columns.
    text_cols = {
        name: when(_item_group_expr() != _REMOVED_RELATIONSHIPS, col(name))
        for name in _TEXT_COLUMNS
    }
    items = plan.withColumns({"group": _item_group_expr(), **text_cols}).drop(
        "kind", "outcome"
    )
    return with_row_number(
        items.dropna(subset="group"), ["group", "src", "dst"], "place"
    )


def _item_group_expr() -> Column:
    """Return each item's group. Items with no kind or outcome get null and are not sent."""
    is_node = col("kind") == "node"
    is_relationship = col("kind") == "relationship"
    is_kept = col("outcome") == "kept"
    return (
        when(is_node & is_kept, _KEPT_NODES)
        .when(is_node & ~is_kept, _REMOVED_NODES)
        .when(is_relationship & is_kept, _KEPT_RELATIONSHIPS)
        .when(is_relationship & ~is_kept, _REMOVED_RELATIONSHIPS)
    )


def _dedup_outcome_expr(name_cols: list[str], id_cols: list[str]) -> Column:
    row_number = F.row_number().over(Window.partitionBy(*name_cols).orderBy(*id_cols))
    return when(row_number == 1, "kept").otherwise("merged")
