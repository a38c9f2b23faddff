"""Persist the graph as two Parquet tables that are updated in a single atomic commit."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from fleetweave.operators.history import NODE_COLUMNS, RELATIONSHIP_COLUMNS, StoredGraph
from fleetweave.session import run_concurrently
from fleetweave.sources.tables import SCHEMAS, FleetTables
from fleetweave.storage.versions import VersionedFolder

_TABLES = ("stored_nodes", "stored_relationships")


class GraphStore:
    """A versioned graph store at ``path`` that tracks which runs have been applied.

    Before the first commit, reads return ``initial`` if given, or an empty graph. Each version
    uses the :class:`FleetTables` layout, so stored-graph queries can read it directly.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: StoredGraph | None = None
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._initial = initial

    def read(self) -> StoredGraph:
        """Return the latest committed snapshot of both tables, unaffected by later commits."""
        version = self._versions.latest()
        if version is not None:
            return StoredGraph.of(FleetTables(self._spark, version.path))
        if self._initial is not None:
            return self._initial
        return StoredGraph(
            *[self._spark.createDataFrame([], SCHEMAS[name]) for name in _TABLES]
        )

    def runs(self) -> list[datetime]:
        """Return the timestamps of all applied runs in ascending order."""
        return [
            datetime.fromisoformat(run)
            for run in self._versions.manifest().get("runs", [])
        ]

    def require_in_order(self, run_time: datetime) -> None:
        """Reject a run older than the latest applied run, as it would move timestamps backwards."""
        applied_runs = self.runs()
        if applied_runs and run_time < applied_runs[-1]:
            raise ValueError(
                f"The run of {run_time.isoformat()} is older than the stored run of "
                f"{applied_runs[-1].isoformat()}."
            )

    def commit(self, graph: StoredGraph, runs: Iterable[datetime] = ()) -> None:
        """Atomically replace the stored graph with ``graph`` and record ``runs`` as applied."""
        applied_runs = sorted({*self.runs(), *runs})
        nodes_df = graph.nodes.select(*NODE_COLUMNS)
        relationships_df = graph.relationships.select(*RELATIONSHIP_COLUMNS)
        with self._versions.publish() as version:
            node_path, relationship_path = (
                f"{version.path}/{name}.parquet" for name in _TABLES
            )
            run_concurrently(
                self._spark,
                lambda: nodes_df.write.parquet(node_path),
                lambda: relationships_df.write.parquet(relationship_path),
            )
            version.manifest["runs"] = [run.isoformat() for run in applied_runs]
