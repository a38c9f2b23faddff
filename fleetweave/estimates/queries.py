"""Approximate queries that run on a directory of fleet tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetweave.estimates import reach, similarity, sketches
from fleetweave.operators.connections import parse_log_traffic
from fleetweave.sinks.tables import publish_table
from fleetweave.sources.tables import FleetTables
from fleetweave.storage.scratch import new_scratch_path
from fleetweave.topology.links import stored_links


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches per port and use them to estimate distinct clients and dependencies."""
    daily_sketches = sketches.build_daily_port_sketches(
        parse_log_traffic(FleetTables(spark, data_dir).socket_lines)
    )
    return sketches.estimate_distinct_clients(
        publish_table(daily_sketches, output or new_scratch_path(spark))
    )


def approx_heavy_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that account for at least 0.1% of all connections."""
    return sketches.find_heavy_hitter_services(
        parse_log_traffic(FleetTables(spark, data_dir).socket_lines)
    )


def approx_pool_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles and the maximum of connection pool sizes for each port."""
    return sketches.estimate_pool_size_quantiles(
        parse_log_traffic(FleetTables(spark, data_dir).socket_lines)
    )


def approx_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of direct and transitive dependents of each machine."""
    return reach.estimate_blast_radius(
        stored_links(FleetTables(spark, data_dir).stored_relationships)
    )


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's betweenness centrality in the dependency graph."""
    return reach.betweenness(
        stored_links(FleetTables(spark, data_dir).stored_relationships)
    )


def approx_similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client pairs with similar server sets, such as exact or drifted replicas."""
    links = stored_links(FleetTables(spark, data_dir).stored_relationships)
    return similarity.find_similar_clients(links)
