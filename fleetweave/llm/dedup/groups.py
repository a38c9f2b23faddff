"""Collapse exact duplicates into graph *nodes*, and map connected components back to rows.

Each row has a 128-bit content fingerprint (``FINGERPRINT_COLUMNS``), null if the row cannot match
anything, and a ``claim`` struct: the sort key whose minimum determines the component's ``leader``.
Rows with the same fingerprint form one node, so exact duplicates add no cost to similarity search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    monotonically_increasing_id,
    struct,
)

from fleetweave.llm.common.frames import materialize
from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import StagedTable
from fleetweave.topology.islands import label_connected_components

FINGERPRINT_COLUMNS = ["print_high", "print_low"]


def leader_sort_key(id_column: str, *tie_breakers: str) -> Column:
    """Build the ``claim`` sort key for choosing a leader: ascending ``id``, nulls last."""
    row_id = col(id_column)
    fields = [row_id.isNull().alias("missing"), row_id.alias("id"), *tie_breakers]
    return struct(*fields).alias("claim")


def deduplicate_by_fingerprint(df: DataFrame, *content_columns: str) -> StagedTable:
    """Return one ``node`` per fingerprint with its row ``count``, minimum ``claim`` and content."""
    deduplicated = (
        df.dropna(subset=FINGERPRINT_COLUMNS)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            count("*").alias("count"),
            F.min("claim").alias("claim"),
            *[first(name).alias(name) for name in content_columns],
        )
    )
    # Sort so that a retried task assigns the same node ids.
    ordered = deduplicated.sortWithinPartitions(*FINGERPRINT_COLUMNS)
    return materialize(ordered.withColumn("node", monotonically_increasing_id()))


def label_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the (``src``, ``dst``) edge list with its component ``label``."""
    return label_connected_components(edges).toDF("node", "label")


def with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``label`` from :func:`label_components`. Isolated nodes use their own id."""
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def with_leaders(
    df: DataFrame, nodes: DataFrame, labels: DataFrame, *node_columns: str
) -> DataFrame:
    """Join each row to its component's ``leader`` and the ``node_columns`` of its node."""
    projected = nodes.select(
        *FINGERPRINT_COLUMNS, "node", "count", "claim", *node_columns
    )
    labelled = materialize(with_component_labels(projected, labels)).frame
    aggregates = F.min("claim").alias("leader"), count("*").alias("count")
    components = materialize(labelled.groupBy("label").agg(*aggregates)).frame
    node_leaders = salted_join(
        labelled, components.drop("count"), ["label"], counts=components
    )
    lookup = node_leaders.select(*FINGERPRINT_COLUMNS, "leader", *node_columns)
    joined = salted_join(df, lookup, FINGERPRINT_COLUMNS, "left")
    return joined.withColumn("leader", coalesce("leader", "claim"))


def membership_columns() -> list[Column]:
    """Return ``component_id`` (the leader's id) and ``kept`` (whether the row has that id)."""
    leader_id = col("leader.id")
    return [
        leader_id.alias("component_id"),
        col("claim.id").eqNullSafe(leader_id).alias("kept"),
    ]
