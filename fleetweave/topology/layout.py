"""Graph layout coordinates that place dependent machines near each other."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    cos,
    count,
    greatest,
    hypot,
    lit,
    sin,
    sqrt,
    when,
)

from fleetweave.functions.hashing import uniform_hash
from fleetweave.functions.vertices import address_from_name
from fleetweave.operators.graph import get_endpoint_names
from fleetweave.operators.history import StoredGraph
from fleetweave.storage.scratch import discard, materialize, save
from fleetweave.topology.links import (
    symmetrize_edges,
    stored_links,
    to_undirected_edges,
)
from fleetweave.topology.traversal import Network, chain_steps

SMOOTHING_PASSES = 3

_AXES = ("u", "v", "w")
_SELF_WEIGHT = 0.3
_INITIAL_POSITION_WEIGHT = 0.03
_JITTER = 0.01


def graph_layout(graph: StoredGraph, passes: int = SMOOTHING_PASSES) -> DataFrame:
    """Compute ``x`` and ``y`` in [0, 1] for every stored node and endpoint, keyed by ``node_name``.

    Addresses start at hashed positions on a sphere and move iteratively towards their neighbours,
    weighted by inverse degree. Constraining them to the sphere keeps the layout from collapsing
    without needing all-pairs repulsion. An equal-area projection centred on the hubs then maps the
    sphere to 2D, and a small jitter separates an address's client and server nodes.

    Each of the ``passes`` runs four smoothing steps. This is a visual setting, not a convergence
    limit: more passes tighten each cluster until its members overlap.
    """
    edges = symmetrize_edges(
        materialize(to_undirected_edges(stored_links(graph.relationships)))
    )
    weights = edges.groupBy("src").agg((1 / count("*")).alias("weight"))
    network = Network.of(edges.join(materialize(weights), "src"))
    initial = _initial_position(col("vertex"))
    names = (
        graph.nodes.select("node_name")
        .union(get_endpoint_names(graph.relationships))
        .distinct()
    )
    return (
        names.withColumn("vertex", address_from_name(col("node_name")))
        .join(
            _orient_hubs_to_pole(_smooth_positions(network, passes), network),
            "vertex",
            "left",
        )
        .withColumns({axis: coalesce(axis, initial[axis]) for axis in _AXES})
        .select("node_name", col("vertex").alias("ip"), *_project_to_disc())
    )


def _smooth_positions(network: Network, passes: int) -> DataFrame:
    """Return each vertex's position on the unit sphere after Laplacian smoothing."""
    initial = _initial_position(col("vertex"))

    def blend(axis: str) -> Column:
        neighbour_mean = F.sum(col(axis) * col("weight")) / F.sum("weight")
        current = F.max(when(~col("moved"), col(axis)))
        return (
            neighbour_mean
            + _SELF_WEIGHT * current
            + _INITIAL_POSITION_WEIGHT * initial[axis]
        ).alias(axis)

    blended = [blend(axis) for axis in _AXES]
    unit_vector = {axis: col(axis) / hypot(hypot("u", "v"), "w") for axis in _AXES}

    def smooth(positions: DataFrame) -> DataFrame:
        messages = network.step(positions.withColumn("active", lit(True)))
        return messages.groupBy("vertex").agg(*blended).withColumns(unit_vector)

    positions, superseded = network.vertices.withColumns(initial), []
    for _ in range(passes):
        staged = save(chain_steps(positions, smooth))
        discard(*superseded)
        positions, superseded = staged.frame, [staged]
    return positions


def _initial_position(vertex: Column) -> dict[str, Column]:
    """Hash a vertex name to a uniformly distributed point on the unit sphere."""
    height = 2 * uniform_hash(vertex, lit("height")) - 1
    angle = math.tau * uniform_hash(vertex, lit("angle"))
    radius = sqrt(1 - height * height)
    return {"u": radius * cos(angle), "v": radius * sin(angle), "w": height}


def _orient_hubs_to_pole(positions: DataFrame, network: Network) -> DataFrame:
    """Reflect the sphere so that hubs lie near the pole that projects to the layout's centre."""
    weighted_sums = [F.sum(col(axis) * col("leaving") ** 2) for axis in _AXES]
    u, v, w = (
        positions.join(network.degrees, "vertex")
        .agg(*weighted_sums)
        .fillna(0.0)
        .first()
    )
    normal = {"u": u, "v": v, "w": w - math.hypot(u, v, w)}
    length = math.hypot(*normal.values()) or 1.0
    offset = sum(col(axis) * (normal[axis] / length) for axis in _AXES)
    return positions.withColumns(
        {axis: col(axis) - 2 * offset * (normal[axis] / length) for axis in _AXES}
    )


def _project_to_disc() -> list[Column]:
    """Map the sphere onto a disc inside the unit square with Lambert's equal-area projection."""
    radius = (0.5 - _JITTER) * sqrt(greatest(1 - col("w"), lit(0.0)) / 2)
    angle = atan2("v", "u")
    coordinates = []
    for axis, direction in (("x", cos(angle)), ("y", sin(angle))):
        jitter = _JITTER * (uniform_hash("node_name", lit(axis)) - 0.5)
        coordinates.append((0.5 + radius * direction + jitter).alias(axis))
    return coordinates
