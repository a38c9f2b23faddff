"""Connected components of the dependency graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, xxhash64

from fleetweave.storage.scratch import materialize, save
from fleetweave.topology.links import (
    symmetrize_edges,
    contract_edges,
    to_directed_edges,
    canonicalize_labels,
    relabel,
)
from fleetweave.topology.traversal import Network, PropagationStep, chain_steps


def dependency_components(links: DataFrame) -> DataFrame:
    """Return each address with its component ID (the smallest member address) and size."""
    components = canonicalize_labels(
        label_connected_components(to_directed_edges(links))
    )
    return components.toDF("ip", "component", "component_size")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``vertex`` a ``label``, an arbitrary representative vertex of its component.

    Each round labels every vertex with the minimum-hash vertex within a few hops, then contracts
    vertices that share a label. The graph shrinks geometrically, so even a long chain needs only
    O(log n) contractions.
    """
    levels: list[DataFrame] = []
    network = Network.of(symmetrize_edges(edges))
    while True:
        priority = struct(xxhash64("vertex", lit(len(levels))).alias("hash"), "vertex")
        initial_state = network.vertices.withColumns(
            {"ticket": priority, "active": lit(True)}
        )
        propagated = chain_steps(
            initial_state, PropagationStep(network, ["ticket"], F.min)
        )
        staged = save(propagated, active=count_if("active"))
        levels.append(
            staged.frame.select("vertex", col("ticket.vertex").alias("label"))
        )
        if not staged.metrics["active"]:
            return reduce(
                lambda coarse, fine: materialize(relabel(fine, coarse)),
                reversed(levels),
            )
        network = Network.of(
            contract_edges(network.edges, levels[-1]).filter("src <> dst")
        )
