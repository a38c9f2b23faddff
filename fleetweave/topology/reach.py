"""Reachability analyses: retirement impact, exposure paths and application dependencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct

from fleetweave.operators.inventory import get_inventory_addresses, build_owner_lookup
from fleetweave.topology.links import contract_edges, to_directed_edges
from fleetweave.topology.traversal import Network, to_initial_frontier, shortest_paths

ROUTE_SEPARATOR = " > "


def retirement_impact(links: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each retiring host's transitive dependents, with their hop count and next hop."""
    retiring = inventory.filter(col("lifecycle") == "retiring").select(
        col("ip").alias("vertex")
    )
    paths = _shortest_paths_with_predecessors(
        Network.of(to_directed_edges(links)).reversed(), retiring.distinct()
    )
    return paths.toDF("retiring_ip", "dependent_ip", "hops", "next_ip")


def application_closure(links: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the transitive closure of application dependencies, with minimum hop counts."""
    applications = build_owner_lookup(inventory, "application").toDF("vertex", "label")
    network = Network.of(
        contract_edges(to_directed_edges(links), applications).filter("src <> dst")
    )
    paths = _shortest_paths_with_predecessors(network, network.vertices)
    return paths.drop("trail").toDF("application", "needed", "hops")


def exposure_paths(links: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find the shortest path to each known address from any address outside the inventory.

    Ties are broken by the smallest client address on the last hop.
    """
    network = Network.of(to_directed_edges(links))
    known_vertices = get_inventory_addresses(inventory).toDF("vertex")
    unknown_vertices = network.vertices.join(known_vertices, "vertex", "left_anti")

    def build_path_state(previous: Column, entry_ip: Column, route: Column) -> Column:
        return struct(
            previous.alias("last"), entry_ip.alias("entry_ip"), route.alias("route")
        )

    vertex = col("vertex")
    sources = unknown_vertices.withColumns(
        {"origin": lit(0), "trail": build_path_state(vertex, vertex, vertex)}
    )
    extended_route = concat("trail.route", lit(ROUTE_SEPARATOR), vertex)
    extend_expr = build_path_state(
        col("previous"), col("trail.entry_ip"), extended_route
    )
    paths = shortest_paths(network, sources, extend_expr).filter(col("hops") > 0)
    return paths.select(vertex.alias("ip"), "hops", "trail.entry_ip", "trail.route")


def _shortest_paths_with_predecessors(
    network: Network, origins: DataFrame
) -> DataFrame:
    """Find shortest paths of at least one hop, with the smallest predecessor as ``trail``."""
    paths = shortest_paths(
        network, to_initial_frontier(origins, col("vertex")), col("previous")
    )
    return paths.filter(col("hops") > 0).select("origin", "vertex", "hops", "trail")
