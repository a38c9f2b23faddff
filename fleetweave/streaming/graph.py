"""Streaming dependency graph jobs. Late data is never dropped, and arrival order is irrelevant."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from fleetweave.functions.labels import format_services
from fleetweave.operators.connections import PortOrder, parse_log_connections
from fleetweave.operators.dependencies import PAIR_KEY, with_vertex_names
from fleetweave.operators.history import (
    NODE_COLUMNS,
    RETENTION,
    StoredGraph,
    detach_relationships,
    build_node_columns,
    upsert_relationships,
)
from fleetweave.storage.scratch import save
from fleetweave.streaming.job import StreamJob, UpsertJob
from fleetweave.streaming.tables import UpsertTable

_RELATIONSHIP_KEY = ["src_name", "dst_name"]


class DependencyEdges(UpsertJob):
    """Maintains each pair's label, count and latest run. State size scales with the labels."""

    schema = (
        "ip_s string, ip_d string, label string, conn_count bigint, last_run timestamp"
    )
    key = PAIR_KEY

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        port_order: PortOrder | str = PortOrder.LEXICAL,
    ) -> None:
        super().__init__(spark, path)
        self._port_order = port_order

    def updates(self, lines: DataFrame) -> DataFrame:
        services = sort_array(collect_set(struct("process", "port")))
        return (
            parse_log_connections(lines, self._port_order)
            .groupBy(*PAIR_KEY)
            .agg(services.alias("services"), F.max("run_time").alias("last_run"))
            .select(
                *PAIR_KEY,
                format_services(col("services")).alias("label"),
                size("services").cast("bigint").alias("conn_count"),
                "last_run",
            )
        )


class NewDependencies(StreamJob):
    """Maintains one alert, with its earliest line, for each pair that is not in ``known_pairs``.

    The alerts are the job's only state, so known pairs add nothing to its size.
    """

    schema = "ip_s string, ip_d string, first_run timestamp, line_id bigint, port string, process string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        known_pairs: DataFrame,
        port_order: PortOrder | str = PortOrder.LEXICAL,
    ) -> None:
        super().__init__(spark, path)
        self._known = known_pairs
        self._port_order = port_order
        self.table = UpsertTable(
            spark, f"{self.path}/table", self.schema, _get_earliest_lines
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def _write_batch(self, lines: DataFrame, batch_id: int) -> None:
        connections = parse_log_connections(lines, self._port_order)
        pairs = _get_earliest_lines(
            connections.withColumnRenamed("run_time", "first_run")
        )
        new_pairs = with_vertex_names(pairs).join(
            self._known, _RELATIONSHIP_KEY, "left_anti"
        )
        self.table.upsert(new_pairs.drop(*_RELATIONSHIP_KEY), batch_id)


class GraphStoreFeed(StreamJob):
    """Upserts nodes and relationships on top of ``stored_graph`` and serves the unexpired ones.

    A relationship's label comes from its latest run only, even if that run spans several batches
    or arrives out of order. Retention is applied on read because a late line can reactivate a node.
    The tables are the job's only state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored_graph: StoredGraph,
        port_order: PortOrder | str = PortOrder.LEXICAL,
        retention: timedelta = RETENTION,
    ) -> None:
        super().__init__(spark, path)
        self._stored = stored_graph
        self._port_order = port_order
        self._retention = retention
        self.nodes = UpsertTable(
            spark,
            f"{self.path}/nodes",
            "node_name string, last_run timestamp",
            _get_last_run_per_node,
        )
        self.relationships = UpsertTable(
            spark,
            f"{self.path}/relationships",
            "src_name string, dst_name string, last_run timestamp, "
            "services array<struct<process: string, port: string>>",
            lambda changes: _get_latest_services(
                changes.select("*", inline("services"))
            ),
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._write_batch)

    def graph(self) -> StoredGraph:
        """Return the stored graph for analysis, with the stream's changes and retention applied."""
        nodes, relationships, cutoff = self._merged()
        is_live = coalesce(col("timestamp_ms") > cutoff, lit(True))
        expired = nodes.filter(~is_live)
        return StoredGraph(
            nodes.filter(is_live), detach_relationships(relationships, expired)
        )

    def result(self) -> DataFrame:
        nodes, relationships, cutoff = self._merged()
        timestamps = nodes.select("node_name", "timestamp_ms")
        return (
            relationships.join(
                timestamps.toDF("src_name", "src_ms"), "src_name", "left"
            )
            .join(timestamps.toDF("dst_name", "dst_ms"), "dst_name", "left")
            .filter(coalesce(least("src_ms", "dst_ms") > cutoff, lit(True)))
            .select(*_RELATIONSHIP_KEY, "rel_type", "src_ms", "dst_ms")
        )

    def _merged(self) -> tuple[DataFrame, DataFrame, Column]:
        """Return all nodes, all relationships and the inclusive expiry cutoff in milliseconds."""
        edges = self.relationships.read().withColumn(
            "label", format_services(col("services"))
        )
        updated_nodes = self.nodes.read().select(
            build_node_columns(col("node_name"), col("last_run"))
        )
        unchanged_nodes = self._stored.nodes.join(
            updated_nodes, "node_name", "left_anti"
        ).select(*NODE_COLUMNS)
        latest_ms = updated_nodes.agg(F.max("timestamp_ms")).scalar()
        cutoff = latest_ms - self._retention // timedelta(milliseconds=1)
        return (
            updated_nodes.union(unchanged_nodes),
            upsert_relationships(self._stored.relationships, edges),
            cutoff,
        )

    def _write_batch(self, lines: DataFrame, batch_id: int) -> None:
        services = (
            parse_log_connections(lines, self._port_order)
            .groupBy(*PAIR_KEY, "process", "port")
            .agg(F.max("run_time").alias("last_run"))
        )
        edges = save(_get_latest_services(with_vertex_names(services)))
        endpoints = edges.frame.select(
            explode(array(*_RELATIONSHIP_KEY)).alias("node_name"), "last_run"
        )
        try:
            self.nodes.upsert(_get_last_run_per_node(endpoints), batch_id)
            self.relationships.upsert(edges.frame, batch_id)
        finally:
            edges.folder.discard()


def _get_earliest_lines(lines: DataFrame) -> DataFrame:
    earliest = F.min(struct("first_run", "line_id", "port", "process")).alias(
        "earliest"
    )
    return lines.groupBy(*PAIR_KEY).agg(earliest).select(*PAIR_KEY, "earliest.*")


def _get_last_run_per_node(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("node_name").agg(F.max("last_run").alias("last_run"))


def _get_latest_services(services: DataFrame) -> DataFrame:
    """Return each relationship with the sorted, distinct ``services`` of its latest run."""
    return (
        services.select(*_RELATIONSHIP_KEY, "last_run", "process", "port")
        .withColumn(
            "latest", F.max("last_run").over(Window.partitionBy(*_RELATIONSHIP_KEY))
        )
        .filter(col("last_run") == col("latest"))
        .groupBy(*_RELATIONSHIP_KEY, "last_run")
        .agg(sort_array(collect_set(struct("process", "port"))).alias("services"))
    )
