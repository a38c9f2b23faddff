"""Fleetweave maps dependencies between machines from a fleet's socket logs."""

from fleetweave.operators.connections import PortOrder
from fleetweave.operators.graph import Graph, dependency_graph
from fleetweave.plans.daily import map_dependencies
from fleetweave.session import build_session, configure
from fleetweave.sinks.store import GraphStore
from fleetweave.sources.logs import read_log
from fleetweave.sources.tables import FleetTables
from fleetweave.storage.scratch import scratch_scope

__all__ = [
    "FleetTables",
    "Graph",
    "GraphStore",
    "PortOrder",
    "build_session",
    "configure",
    "dependency_graph",
    "map_dependencies",
    "read_log",
    "scratch_scope",
]
