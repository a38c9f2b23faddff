"""Service provider and usage reports, where a service is a (server, port) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from fleetweave.functions.network import local_network
from fleetweave.operators.connections import assign_roles
from fleetweave.operators.partitions import estimate_partitions_for_input
from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import materialize

TOP_SERVERS = 10
LONG_LIVED_RUNS = 5

SERVICE_KEY = ["server", "port"]


def service_catalog(traffic: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each service's registered name, main process, usage counts and first and last run.

    The main process is the one that the server itself reported on the most log lines.
    """
    socket_key = [*SERVICE_KEY, "client", "client_port", "run_time"]
    is_server = col("side_1_serves")
    count = col("count")
    server_cols = [
        when(is_server, col(name)).alias(name) for name in ("process", "line_id")
    ]
    socket_window = Window.partitionBy(*socket_key).orderBy("line_id")
    is_new_line = ~lag("line_id").over(socket_window).eqNullSafe(col("line_id"))
    # Sockets and server-reported lines have different keys. One sort per socket deduplicates both.
    partial_counts = (
        traffic.select(*socket_key, *server_cols)
        .repartition(estimate_partitions_for_input(traffic), *socket_key)
        .withColumns(
            {"opens": row_number().over(socket_window) == 1, "votes": is_new_line}
        )
        .selectExpr(
            *SERVICE_KEY,
            """stack(2,
                opens, client, run_time, NULL,
                votes, NULL,   NULL,     process
            ) AS (counts, client, run_time, process)""",
        )
        .filter("counts")
        .groupBy(*SERVICE_KEY, "client", "process")
        .agg(
            F.count("*").alias("count"),
            F.min("run_time").alias("first_run"),
            F.max("run_time").alias("last_run"),
        )
    )
    # Each row now holds either a client's socket count or a process's line count.
    process_sort_key = when(col("process").isNotNull(), struct(-count, "process"))
    usage = partial_counts.groupBy(*SERVICE_KEY).agg(
        min_by("process", process_sort_key).alias("main_process"),
        F.count("client").alias("clients"),
        F.sum(when(col("client").isNotNull(), count)).alias("sockets"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )
    service_names = registry.groupBy("port").agg(
        F.min("service_name").alias("service_name")
    )
    catalog = usage.join(service_names, "port", "left")
    return catalog.select(
        *SERVICE_KEY, "service_name", *usage.drop(*SERVICE_KEY).columns
    )


def top_servers_per_port(traffic: DataFrame, places: int = TOP_SERVERS) -> DataFrame:
    """Return the top servers per port by client count, with their share of the port's clients."""
    edges = _get_distinct_service_clients(traffic)
    port_clients = edges.groupBy("port").agg(
        count_distinct("client").alias("port_clients")
    )
    # Spark applies the top-N limit within each task before shuffling by port.
    rank_window = Window.partitionBy("port").orderBy(desc("clients"), "server")
    top_servers = (
        _count_clients_per_service(edges)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    return top_servers.join(port_clients, "port").select(
        "port",
        col("place").cast("bigint"),
        "server",
        "clients",
        (col("clients") / col("port_clients")).alias("share"),
    )


def sole_providers(traffic: DataFrame) -> DataFrame:
    """Return services with at least one client that uses no other server on that port."""
    edges = _get_distinct_service_clients(traffic)
    sole_client_counts = (
        edges.groupBy("client", "port")
        .agg(F.count("*").alias("servers"), F.min("server").alias("server"))
        .filter(col("servers") == 1)
        .groupBy(*SERVICE_KEY)
        .agg(F.count("*").alias("sole_clients"))
    )
    return sole_client_counts.join(_count_clients_per_service(edges), SERVICE_KEY)


def process_dependencies(traffic: DataFrame) -> DataFrame:
    """Count sockets per client and server process, using '' for an unreported process."""
    is_server = col("side_1_serves")
    process = col("process")
    return (
        traffic.groupBy("run_time", "client", "client_port", *SERVICE_KEY)
        .agg(
            F.min(when(~is_server, process)).alias("client_process"),
            F.min(when(is_server, process)).alias("server_process"),
        )
        .fillna("", ["client_process", "server_process"])
        .groupBy("client", "client_process", *SERVICE_KEY, "server_process")
        .agg(F.count("*").alias("sockets"))
    )


def orient_services_by_listener(
    traffic: DataFrame, listening: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return dependencies with the known listener as the server, regardless of port order.

    ``confirmed`` counts the connections in which exactly one side listens, and ``corrected`` counts
    those whose direction was reversed as a result.
    """
    listeners = materialize(
        listening.join(inventory, "host_id")
        .select("ip", "port", lit(True))
        .dropna()
        .distinct()
    )
    join_keys = {
        "own_listens": ["ip_1", "own_port"],
        "peer_listens": ["ip_2", "peer_port"],
    }
    by_socket = traffic.groupBy(
        "ip_1", "own_port", "ip_2", "peer_port", "side_1_serves"
    )
    sockets = materialize(by_socket.agg(count_distinct("line_id").alias("lines")))
    counts = sockets.withColumn("count", lit(1))
    for flag, join_key in join_keys.items():
        sockets = salted_join(
            sockets, listeners.toDF(*join_key, flag), join_key, "left", counts
        )
    own_listens, peer_listens = map(col, join_keys)
    is_corrected = (own_listens != peer_listens) & (own_listens != col("side_1_serves"))
    flagged = sockets.fillna(False, list(join_keys)).withColumn(
        "is_corrected", is_corrected
    )
    return (
        assign_roles(flagged, col("side_1_serves") != col("is_corrected"))
        .groupBy("client", *SERVICE_KEY)
        .agg(
            F.sum("lines").alias("connections"),
            expr("sum(if(own_listens <> peer_listens, lines, 0)) AS confirmed"),
            expr("sum(if(is_corrected, lines, 0)) AS corrected"),
        )
    )


def long_lived_sockets(
    traffic: DataFrame, min_runs: int = LONG_LIVED_RUNS
) -> DataFrame:
    """Return services with channels that stay open over many runs and would not follow a failover.

    A channel is a (client, client port) pair connected to the service.
    """
    return (
        traffic.groupBy(*SERVICE_KEY, "client", "client_port")
        .agg(count_distinct("run_time").alias("runs"))
        .groupBy(*SERVICE_KEY, "client")
        .agg(
            F.count("*").alias("channels"),
            count_if(col("runs") >= min_runs).alias("long_lived"),
            F.max("runs").alias("max_runs"),
        )
        .groupBy(*SERVICE_KEY)
        .agg(
            F.sum("channels").alias("channels"),
            F.sum("long_lived").alias("long_lived"),
            count_if(col("long_lived") > 0).alias("pinned_clients"),
            F.max("max_runs").alias("max_runs"),
        )
        .filter(col("long_lived") > 0)
    )


def allow_rules(traffic: DataFrame) -> DataFrame:
    """Merge observed ports into the fewest contiguous ranges per client network and server."""
    rule_key = ["client_net", "server"]
    edges = _get_distinct_service_clients(traffic).withColumn(
        "client_net", local_network(col("client"))
    )
    # Gaps and islands: port minus row number is constant across consecutive ports.
    range_id = col("port") - row_number().over(
        Window.partitionBy(*rule_key).orderBy("port")
    )
    port_ranges = (
        edges.select(*rule_key, "port").distinct().withColumn("stretch", range_id)
    )
    return (
        edges.join(port_ranges, [*rule_key, "port"])
        .groupBy(*rule_key, "stretch")
        .agg(
            F.min("port").alias("port_from"),
            F.max("port").alias("port_to"),
            count_distinct("client").alias("clients"),
        )
        .drop("stretch")
    )


def _get_distinct_service_clients(traffic: DataFrame) -> DataFrame:
    return materialize(traffic.select("client", *SERVICE_KEY).distinct())


def _count_clients_per_service(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*SERVICE_KEY).agg(F.count("*").alias("clients"))
