"""Query entry points that analyse the stored graph in a directory of fleet tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetweave.operators.history import StoredGraph
from fleetweave.sinks.gexf import read_gexf_collection
from fleetweave.sources.tables import FleetTables
from fleetweave.storage.scratch import new_scratch_path
from fleetweave.topology import (
    applications,
    chokepoints,
    communities,
    cores,
    criticality,
    islands,
    layout,
    neighbourhoods,
    reach,
)
from fleetweave.topology.links import stored_links


def address_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct dependencies and dependents of each address."""
    return neighbourhoods.address_degrees(_load_links(spark, data_dir))


def mutual_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mutually dependent machine pairs, whether genuine or caused by a reversed edge."""
    return neighbourhoods.mutual_dependencies(_load_links(spark, data_dir))


def indirect_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each server's dependents exactly two hops away, and find the main intermediary."""
    return neighbourhoods.indirect_dependents(_load_links(spark, data_dir))


def equivalent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients that have exactly the same servers."""
    return neighbourhoods.equivalent_clients(_load_links(spark, data_dir))


def cluster_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each address."""
    return neighbourhoods.cluster_triangles(_load_links(spark, data_dir))


def dependency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the dependency graph."""
    return islands.dependency_components(_load_links(spark, data_dir))


def server_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each machine's criticality with PageRank."""
    return criticality.server_criticality(_load_links(spark, data_dir))


def retirement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct and transitive dependents of each retiring host."""
    return reach.retirement_impact(
        _load_links(spark, data_dir), _load_inventory(spark, data_dir)
    )


def exposure_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path to each known host from an address outside the inventory."""
    return reach.exposure_paths(
        _load_links(spark, data_dir), _load_inventory(spark, data_dir)
    )


def application_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each application's transitive dependencies, which must be recovered before it works."""
    return reach.application_closure(
        _load_links(spark, data_dir), _load_inventory(spark, data_dir)
    )


def dependency_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's core number, a measure of how tightly coupled it is."""
    return cores.dependency_cores(_load_links(spark, data_dir))


def choke_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articulation points: machines whose removal would disconnect others from the graph."""
    return chokepoints.choke_points(_load_links(spark, data_dir))


def move_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of machines to migrate together."""
    return communities.move_groups(_load_links(spark, data_dir))


def graph_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coordinates for the stored nodes that keep dependent machines close."""
    return layout.graph_layout(StoredGraph.of(FleetTables(spark, data_dir)))


def write_application_graphs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one GEXF document per application, and return the edges they contain."""
    output = output or new_scratch_path(spark)
    links = _load_links(spark, data_dir)
    inventory = _load_inventory(spark, data_dir)
    applications.write_application_graphs(links, inventory, output)
    return read_gexf_collection(spark, output).withColumnRenamed("title", "application")


def _load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_links(FleetTables(spark, data_dir).stored_relationships)


def _load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return FleetTables(spark, data_dir).host_inventory
