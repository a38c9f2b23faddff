"""Aggregate connections into one labelled edge per client-server pair.

Rows are deduplicated before aggregation, so each edge collects only the values in its label,
regardless of its socket count. ``by`` lists additional grouping columns, such as the run time;
each group produces a separate graph.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    size,
    sort_array,
    struct,
)

from fleetweave.functions.labels import format_label
from fleetweave.functions.vertices import client_name, server_name

PAIR_KEY = ("ip_s", "ip_d")


def get_dependency_pairs(connections: DataFrame) -> DataFrame:
    """Return the distinct client-server pairs."""
    return connections.select(*PAIR_KEY).distinct()


def dependency_services(connections: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct port and process combinations for each client-server pair."""
    return connections.select(*by, *PAIR_KEY, "port", "process").distinct()


def collect_process_ports(services: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect sorted ``ports`` per pair and process. ``services`` must already be deduplicated."""
    return services.groupBy(*by, *PAIR_KEY, "process").agg(
        sort_array(collect_list("port")).alias("ports")
    )


def format_process_ports(services: DataFrame) -> DataFrame:
    """Format the ports from :func:`collect_process_ports` as comma-separated strings.

    Also adds ``n_ports`` per process and the pair's total ``conn_count``.
    """
    port_columns = {
        "ports": array_join("ports", ","),
        "n_ports": size("ports").cast("bigint"),
    }
    processes = collect_process_ports(services.repartition(*PAIR_KEY)).withColumns(
        port_columns
    )
    return processes.withColumn(
        "conn_count", F.sum("n_ports").over(Window.partitionBy(*PAIR_KEY))
    )


def roll_up_edges(process_ports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per pair, with sorted ``processes`` and a ``conn_count``.

    ``conn_count`` counts distinct process and port combinations, not sockets.
    """
    return process_ports.groupBy(*by, *PAIR_KEY).agg(
        sort_array(collect_list(struct("process", "ports"))).alias("processes"),
        F.sum(size("ports")).alias("conn_count"),
    )


def edge_labels(rollup: DataFrame) -> DataFrame:
    """Add a ``label`` column listing each pair's processes, ports and count."""
    return rollup.withColumn("label", format_label(col("processes"), col("conn_count")))


def roll_up_connections(connections: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate connections and aggregate them per pair with :func:`roll_up_edges`."""
    # Repartition once so that both aggregations share a single shuffle.
    services = dependency_services(connections, by).repartition(*by, *PAIR_KEY)
    return roll_up_edges(collect_process_ports(services, by), by)


def build_labelled_pairs(connections: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per pair, with its ``conn_count`` and ``label``."""
    return edge_labels(roll_up_connections(connections, by)).drop("processes")


def with_vertex_names(pairs: DataFrame) -> DataFrame:
    """Add the vertex names ``src_name`` and ``dst_name`` to each pair."""
    return pairs.withColumns(
        {"src_name": client_name("ip_s"), "dst_name": server_name("ip_d")}
    )
