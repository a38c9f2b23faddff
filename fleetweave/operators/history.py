"""Maintain the persistent graph across runs with upserts, retention and repair.

Nodes are keyed by name and carry the timestamp of the last run they appeared in. Relationships
have no timestamp, so a stale relationship is retained until one of its nodes expires.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    date_format,
    explode,
    get,
    inline,
    lead,
    lit,
    max_by,
    split,
    struct,
    unix_millis,
    when,
)

from fleetweave.functions.labels import parse_label_entries
from fleetweave.functions.times import as_utc, epoch_millis, utc_date
from fleetweave.functions.vertices import address_from_name, category_from_name
from fleetweave.operators.graph import get_endpoint_names
from fleetweave.operators.runs import collect_run_times
from fleetweave.sources.tables import FleetTables
from fleetweave.storage.scratch import materialize

RETENTION = timedelta(days=30)
LAST_UPDATE_DATE_FORMAT = "dd-MM-yyyy"

NODE_COLUMNS = ("node_name", "ip", "category", "lastupdatetime", "timestamp_ms")
RELATIONSHIP_COLUMNS = ("src_name", "dst_name", "rel_type")

_RELATIONSHIP_KEY = ["src_name", "dst_name"]
_BEFORE_FIRST_RUN = -1


@dataclass(frozen=True)
class StoredGraph:
    """The node and relationship tables of the persistent graph."""

    nodes: DataFrame
    relationships: DataFrame

    @classmethod
    def of(cls, tables: FleetTables) -> Self:
        """Load the stored graph from a directory of fleet tables."""
        return cls(tables.stored_nodes, tables.stored_relationships)

    def listing(self) -> DataFrame:
        """Union both tables, tagged by ``kind``. Relationships use their client as ``node_name``."""
        nodes = self.nodes.select(
            lit("node").alias("kind"),
            "node_name",
            lit("").alias("dst_name"),
            *self.nodes.drop("node_name").columns,
        )
        relationships = self.relationships.withColumnRenamed("src_name", "node_name")
        return nodes.unionByName(
            relationships.withColumn("kind", lit("relationship")),
            allowMissingColumns=True,
        )


def build_node_columns(name: Column, run_time: Column) -> list[Column]:
    """Build the :data:`NODE_COLUMNS` expressions for a vertex seen at ``run_time``."""
    return [
        name.alias("node_name"),
        address_from_name(name).alias("ip"),
        category_from_name(name).alias("category"),
        date_format(utc_date(run_time), LAST_UPDATE_DATE_FORMAT).alias(
            "lastupdatetime"
        ),
        unix_millis(run_time).alias("timestamp_ms"),
    ]


def upsert_nodes(
    stored: DataFrame, vertices: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert vertices by ``name``, leaving the other stored nodes unchanged.

    ``outcome`` is ``inserted``, ``updated`` or ``kept``.
    """
    node_columns = build_node_columns(col("name"), lit(as_utc(run_time)))
    incoming = vertices.select("name", struct(*node_columns).alias("new"))
    existing = stored.select(
        col("node_name").alias("name"), struct(*NODE_COLUMNS).alias("old")
    )
    outcome = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    merged = existing.join(incoming, "name", "full").withColumn(
        "node", coalesce("new", "old")
    )
    return merged.select("node.*", outcome.alias("outcome"))


def upsert_relationships(stored: DataFrame, edges: DataFrame) -> DataFrame:
    """Upsert edges by endpoint names. Existing labels are overwritten, never merged.

    ``old_type`` is the previously stored label. ``outcome`` is ``inserted``, ``changed``,
    ``same`` or ``kept``.
    """
    label = col("label")
    old_type = col("rel_type")
    outcome = (
        when(label.isNull(), "kept")
        .when(old_type.isNull(), "inserted")
        .when(label == old_type, "same")
        .otherwise("changed")
    )
    return stored.join(
        edges.select(*_RELATIONSHIP_KEY, "label"), _RELATIONSHIP_KEY, "full"
    ).select(
        *_RELATIONSHIP_KEY,
        coalesce(label, old_type).alias("rel_type"),
        old_type.alias("old_type"),
        outcome.alias("outcome"),
    )


def get_cutoff_millis(run_time: datetime, retention: timedelta = RETENTION) -> int:
    """Return the inclusive expiry cutoff for ``run_time`` in epoch milliseconds."""
    return epoch_millis(as_utc(run_time) - retention)


def is_expired(run_time: datetime, retention: timedelta = RETENTION) -> Column:
    """Check whether a node's timestamp is at or before the cutoff. Null timestamps never expire."""
    return coalesce(
        col("timestamp_ms") <= get_cutoff_millis(run_time, retention), lit(False)
    )


def expire_nodes(
    nodes: DataFrame, run_time: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Filter out expired nodes."""
    return nodes.filter(~is_expired(run_time, retention))


def detach_relationships(
    relationships: DataFrame, deleted_nodes: DataFrame
) -> DataFrame:
    """Drop relationships that reference a deleted node.

    An endpoint that was never stored does not count as deleted.
    """
    for endpoint in _RELATIONSHIP_KEY:
        deleted_names = deleted_nodes.select(col("node_name").alias(endpoint))
        relationships = relationships.join(deleted_names, endpoint, "left_anti")
    return relationships.select(*RELATIONSHIP_COLUMNS)


def expire_graph(
    graph: StoredGraph, run_time: datetime, retention: timedelta = RETENTION
) -> StoredGraph:
    """Delete expired nodes and their relationships."""
    return StoredGraph(
        expire_nodes(graph.nodes, run_time, retention).select(*NODE_COLUMNS),
        detach_relationships(
            graph.relationships, graph.nodes.filter(is_expired(run_time, retention))
        ),
    )


def build_expiry_report(before: StoredGraph, after: StoredGraph) -> DataFrame:
    """List nodes and relationships in ``before``, flagged ``expired`` if missing from ``after``."""
    join_keys = ["kind", "node_name", "dst_name"]
    retained = after.listing().select(*join_keys, lit(False).alias("expired"))
    return (
        before.listing()
        .select(*join_keys)
        .join(retained, join_keys, "left")
        .fillna({"expired": True})
    )


def apply_run(
    stored: StoredGraph,
    edges: DataFrame,
    run_time: datetime,
    retention: timedelta = RETENTION,
) -> StoredGraph:
    """Upsert one run's named, labelled edges and their nodes, then apply retention."""
    upserted = StoredGraph(
        upsert_nodes(stored.nodes, get_endpoint_names(edges), run_time),
        upsert_relationships(stored.relationships, edges),
    )
    return expire_graph(upserted, run_time, retention)


def apply_runs(
    stored: StoredGraph, edges: DataFrame, retention: timedelta = RETENTION
) -> StoredGraph:
    """Apply all runs in ``edges`` in a single batch.

    Equivalent to calling :func:`apply_run` for each ``run_time`` in order, but the store is
    rewritten only once. A node is retained unless its latest timestamp expires. A relationship is
    retained unless either endpoint has a timestamp that expires and is no older than the
    relationship's last upsert.
    """
    run_times = collect_run_times(edges)
    if not run_times:
        return stored
    edges = edges.withColumn(
        "run_no", array_position(lit(run_times), col("run_time")) - 1
    )
    cutoffs = [get_cutoff_millis(run_time, retention) for run_time in run_times]
    node_expiry = materialize(_compute_node_expiry(stored.nodes, edges, cutoffs))

    to_upsert = node_expiry.filter(col("last_run").isNotNull() & col("alive"))
    replaced_or_expired = node_expiry.filter(
        col("last_run").isNotNull() | ~col("alive")
    )
    nodes = to_upsert.select(
        *build_node_columns(col("node_name"), col("last_run"))
    ).unionByName(stored.nodes.join(replaced_or_expired, "node_name", "left_anti"))

    relationships = (
        edges.select(*_RELATIONSHIP_KEY, col("label").alias("rel_type"), "run_no")
        .unionByName(stored.relationships.withColumn("run_no", lit(_BEFORE_FIRST_RUN)))
        .groupBy(*_RELATIONSHIP_KEY)
        .agg(
            max_by("rel_type", "run_no").alias("rel_type"),
            F.max("run_no").alias("run_no"),
        )
    )
    expirations = node_expiry.filter(col("last_lapse").isNotNull()).select(
        "node_name", "last_lapse"
    )
    for endpoint in _RELATIONSHIP_KEY:
        is_detached = (col(endpoint) == col("node_name")) & (
            col("last_lapse") >= col("run_no")
        )
        relationships = relationships.join(expirations, is_detached, "left_anti")
    return StoredGraph(nodes, relationships.select(*RELATIONSHIP_COLUMNS))


def _compute_node_expiry(
    stored_nodes: DataFrame, edges: DataFrame, cutoffs: list[int]
) -> DataFrame:
    """Compute ``last_run``, ``last_lapse`` and the ``alive`` flag for each node.

    ``last_lapse`` is the run number of the node's latest expired observation. Each observation is
    checked against the cutoff of the last run before the node reappears, or of the final run if it
    never does.
    """
    observations = (
        get_endpoint_names(edges, ["run_no", "run_time"])
        .withColumnRenamed("name", "node_name")
        .withColumn("timestamp_ms", unix_millis("run_time"))
        .unionByName(
            stored_nodes.select(
                "node_name", "timestamp_ms", lit(_BEFORE_FIRST_RUN).alias("run_no")
            ),
            allowMissingColumns=True,
        )
    )
    next_seen_run = lead("run_no").over(
        Window.partitionBy("node_name").orderBy("run_no")
    )
    cutoff = get(
        lit(cutoffs), (coalesce(next_seen_run, lit(len(cutoffs))) - 1).cast("int")
    )
    last_expired_run = F.max(when(col("lapses"), col("run_no")))
    return (
        observations.withColumn("lapses", col("timestamp_ms") <= cutoff)
        .groupBy("node_name")
        .agg(
            F.max("run_time").alias("last_run"),
            last_expired_run.alias("last_lapse"),
            (~last_expired_run.eqNullSafe(F.max("run_no"))).alias("alive"),
        )
    )


def repair_nodes(graph: StoredGraph) -> DataFrame:
    """Add missing endpoint nodes and backfill null addresses and categories from node names.

    ``outcome`` is ``added``, ``filled`` or ``intact``. Missing timestamps stay null.
    """
    endpoints = get_endpoint_names(graph.relationships).withColumnRenamed(
        "name", "node_name"
    )
    name = col("node_name")
    outcome = (
        when(col("stored").isNull(), "added")
        .when(col("ip").isNull() | col("category").isNull(), "filled")
        .otherwise("intact")
    )
    return (
        graph.nodes.withColumn("stored", lit(True))
        .join(endpoints, "node_name", "full")
        .select(
            name,
            coalesce("ip", address_from_name(name)).alias("ip"),
            coalesce("category", category_from_name(name)).alias("category"),
            "lastupdatetime",
            "timestamp_ms",
            outcome.alias("outcome"),
        )
    )


def parse_stored_services(relationships: DataFrame) -> DataFrame:
    """Parse stored labels into one row per relationship, ``process`` and ``port``."""
    return (
        relationships.select(
            *_RELATIONSHIP_KEY, inline(parse_label_entries(col("rel_type")))
        )
        .select(
            *_RELATIONSHIP_KEY, "process", explode(split("ports", ",")).alias("port")
        )
        .filter(col("port") != "")
        .distinct()
    )
