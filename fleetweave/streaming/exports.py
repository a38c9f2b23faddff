"""Publish the latest run's graph in all three export formats as its text files arrive."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from fleetweave.functions.times import run_key, parse_run_key
from fleetweave.operators.connections import PortOrder, parse_log_connections
from fleetweave.operators.dependencies import PAIR_KEY, dependency_services
from fleetweave.operators.graph import build_connection_graph, triplets
from fleetweave.operators.partitions import shuffles_for_rows
from fleetweave.sinks.exports import EXPORTS, write_exports
from fleetweave.sinks.gexf import read_gexf
from fleetweave.sinks.sigma import read_sigma_json
from fleetweave.sinks.triplets import parse_triplets, read_triplets
from fleetweave.storage.scratch import materialize, save, scratch_scope
from fleetweave.storage.versions import VersionedFolder
from fleetweave.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_SERVICE_COLUMNS = ("run_time", *PAIR_KEY, "port", "process")


@dataclass(frozen=True)
class ExportSet:
    """A ``run`` key and a mapping from each export format to the folder of its part files."""

    run: str
    folders: dict[str, str]


class CurrentExports(StreamJob):
    """Maintains exports of the latest run that has a connection, from ``run_time`` and ``line``.

    :attr:`location` never changes. Its latest manifest points to one complete set of exports, so
    readers never see mixed versions. The set also stores the run's distinct services, the job's
    only state. A batch that adds none, such as an older run's late file or a duplicate, is skipped.
    """

    schema = (
        "export_format string, run_time timestamp, src bigint, dst bigint, "
        "src_label string, dst_label string, label string"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        port_order: PortOrder | str = PortOrder.LEXICAL,
    ) -> None:
        super().__init__(spark, path)
        self.location = f"{self.path}/current"
        self._versions = VersionedFolder(spark, self.location)
        self._port_order = port_order

    def current(self) -> ExportSet | None:
        """Return the published run and its exports, or ``None`` before the first connection."""
        manifest = self._versions.manifest()
        return ExportSet(manifest["run"], manifest["folders"]) if manifest else None

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        """Return the union of the edges read back from the three current exports."""
        edges = self.spark.createDataFrame([], self.schema)
        version = self._versions.latest()
        for export_format in EXPORTS if version else ():
            metadata_columns = lit(export_format), parse_run_key(
                lit(version.manifest["run"])
            )
            export_edges = _read_edges(
                self.spark, export_format, f"{version.path}/{export_format}"
            )
            edges = edges.union(
                export_edges.select(
                    *metadata_columns, "src", "dst", "src_name", "dst_name", "label"
                )
            )
        return edges

    def _write_batch(self, lines: DataFrame, batch_id: int) -> None:
        # The stream runs in a cloned session, so its config changes do not affect other jobs.
        spark = lines.sparkSession
        version = self._versions.latest()
        previous_manifest = version.manifest if version else {}
        if version:
            lines = lines.filter(
                col("run_time") >= parse_run_key(lit(previous_manifest["run"]))
            )
        connections = parse_log_connections(lines, self._port_order).select(
            *_SERVICE_COLUMNS
        )
        with scratch_scope():
            # Deduplication is memory-intensive, so defer it until the latest run is known.
            staged = save(connections, run=run_key(F.max("run_time")))
            run = staged.metrics["run"]
            if run is None:
                return
            latest_rows = staged.frame.filter(
                col("run_time") == parse_run_key(lit(run))
            )
            if run == previous_manifest.get("run"):
                latest_rows = latest_rows.unionByName(
                    spark.read.parquet(f"{version.path}/services")
                )
            with shuffles_for_rows(spark, latest_rows.count()):
                services = save(dependency_services(latest_rows, ["run_time"]))
                state = {"run": run, "services": services.rows}
                if not state.items() <= previous_manifest.items():
                    self._publish(services.frame, state)

    def _publish(self, services: DataFrame, state: dict) -> None:
        graph = build_connection_graph(services)
        graph = replace(graph, triplets=materialize(graph.triplets))
        with self._versions.publish() as version:
            services.write.parquet(f"{version.path}/services")
            version.manifest.update(state, folders=write_exports(graph, version.path))
        logger.info("The exports of run %s are in %s.", state["run"], version.path)


def _read_edges(spark: SparkSession, export_format: str, path: str) -> DataFrame:
    """Read an export's edges as triplets, using node labels as vertex names."""
    if export_format == "triplets":
        return parse_triplets(read_triplets(spark, path))
    elements = materialize(
        (read_sigma_json if export_format == "sigma" else read_gexf)(spark, path)
    )
    nodes = elements.filter("kind = 'node'").selectExpr(
        "bigint(id) AS id", "label AS name"
    )
    edges = elements.filter("kind = 'edge'")
    return triplets(
        nodes, edges.selectExpr("bigint(source) src", "bigint(target) dst", "label")
    )
