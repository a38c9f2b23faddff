"""K-core decomposition of the dependency graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, desc, least, lit, when

from fleetweave.topology.links import symmetrize_edges, to_undirected_edges
from fleetweave.topology.traversal import Network, settle


def dependency_cores(links: DataFrame) -> DataFrame:
    """Return each address's neighbour count and ``core``, the largest k whose k-core contains it.

    Estimates start at the vertex degree. Each iteration lowers them to the h-index of the
    neighbours' estimates (the largest k such that k neighbours have an estimate of at least k),
    until convergence. Neighbours are aggregated into counts per estimate to limit skew from hubs.
    """
    network = Network.of(symmetrize_edges(to_undirected_edges(links)))
    vertex_degrees = network.degrees.select("vertex", "leaving")
    running_count = F.sum("neighbours").over(
        Window.partitionBy("vertex").orderBy(desc("core"))
    )

    def update_estimates(estimates: DataFrame) -> DataFrame:
        return (
            network.step(estimates.withColumn("active", lit(True)))
            .groupBy("vertex", "core")
            .agg(
                count_if("moved").alias("neighbours"),
                bool_and("moved").alias("foreign"),
            )
            .withColumn("supported", least("core", running_count))
            .groupBy("vertex")
            .agg(F.max("supported"), F.max(when(~col("foreign"), col("core"))))
            .toDF("vertex", "core", "before")
            .select("vertex", "core", (col("core") < col("before")).alias("active"))
        )

    cores = settle(vertex_degrees.toDF("vertex", "core"), update_estimates)
    return vertex_degrees.join(cores, "vertex").toDF("ip", "neighbours", "core")
