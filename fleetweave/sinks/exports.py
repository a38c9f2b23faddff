"""Concurrent export of a graph to Sigma JSON, GEXF and triplets."""

from functools import partial

from fleetweave.operators.graph import Graph
from fleetweave.session import run_concurrently
from fleetweave.sinks.gexf import write_gexf
from fleetweave.sinks.sigma import write_sigma_json
from fleetweave.sinks.triplets import write_triplets

EXPORTS = {"sigma": write_sigma_json, "gexf": write_gexf, "triplets": write_triplets}


def write_exports(graph: Graph, path: str, single_file: bool = False) -> dict[str, str]:
    """Replace each of :data:`EXPORTS` under ``path`` and return each format's output directory."""
    jobs = [
        partial(write, graph, f"{path}/{name}", single_file)
        for name, write in EXPORTS.items()
    ]
    return dict(zip(EXPORTS, run_concurrently(graph.vertices.sparkSession, *jobs)))
