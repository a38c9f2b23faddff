"""Simulate the cascading failures caused by an outage of each data centre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fleetweave.operators.connections import explode_endpoints
from fleetweave.operators.skew import HotKeys, BucketedTable
from fleetweave.reports.rollups import lookup_subnet_values
from fleetweave.storage.scratch import (
    StagedTable,
    materialize,
    read_staged_tables,
    save,
)

_CLIENT_PORT_KEY = ["client", "port"]


def simulate_site_outages(traffic: DataFrame, subnets: DataFrame) -> DataFrame:
    """Return each failed ``ip`` per ``site`` outage, with its ``wave`` and cause, ``lost_port``.

    A site's own addresses fail in wave 0. A client depends on every port it used, and fails once
    all of its servers on any one port have failed. All sites are simulated together, and each wave
    traverses only the edges of newly failed servers. The loop avoids broadcasting tables because
    they all grow with the fleet and would pass through the driver on every iteration.
    """
    staged = save(traffic.select(*_CLIENT_PORT_KEY, "server").distinct())
    edges = staged.frame
    server_counts = materialize(edges.groupBy(*_CLIENT_PORT_KEY).count())
    edges_with_counts = HotKeys.by_count(server_counts, _CLIENT_PORT_KEY).join(
        edges, server_counts.hint("merge")
    )
    bucketed_edges = BucketedTable(
        edges_with_counts, staged.rows, HotKeys.among(edges, ["server"])
    )
    sites = lookup_subnet_values(
        explode_endpoints(edges).select("ip").distinct(), subnets, "site"
    ).dropna()
    waves = [
        save(sites.selectExpr("site", "ip", "0L AS wave", "int(NULL) AS lost_port"))
    ]
    failure_counts: list[StagedTable] = []
    while waves[-1].rows:
        affected_edges = bucketed_edges.join(
            waves[-1].frame.selectExpr("site", "ip AS server")
        )
        failure_counts.append(
            save(
                affected_edges.groupBy("site", *_CLIENT_PORT_KEY, "count").agg(
                    count("*").alias("lost")
                )
            )
        )
        failing_clients = (
            read_staged_tables(failure_counts)
            .groupBy("site", *_CLIENT_PORT_KEY, "count")
            .agg(F.sum("lost").alias("lost"))
            .filter("lost = count")
            .groupBy("site", col("client").alias("ip"))
            .agg(
                lit(len(waves)).cast("bigint").alias("wave"),
                F.min("port").alias("lost_port"),
            )
        )
        already_failed = read_staged_tables(waves).hint("merge")
        waves.append(
            save(failing_clients.join(already_failed, ["site", "ip"], "left_anti"))
        )
    return read_staged_tables(waves)
