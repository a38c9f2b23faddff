"""Frequent itemset mining on the ports each client uses, to derive access policy templates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_list,
    count,
    element_at,
    explode,
    size,
    sort_array,
)

from fleetweave.storage.scratch import materialize

MAX_BUNDLE_SIZE = 4
MIN_CLIENTS = 3
MIN_SUPPORT_ONE_IN = 100


def mine_service_bundles(
    traffic: DataFrame,
    max_size: int = MAX_BUNDLE_SIZE,
    min_clients: int = MIN_CLIENTS,
    support_denominator: int = MIN_SUPPORT_ONE_IN,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` ports.

    An itemset is frequent if at least ``min_clients`` clients use all of its ports and its support
    is at least ``1 / support_denominator``.

    Uses Apriori: only frequent itemsets are extended, one port at a time. Infrequent ports are
    pruned first and identical baskets are aggregated. FP-growth has no itemset size limit, so a few
    port scanners with a hundred ports in common would make it enumerate every subset of them.
    """
    client_ports = materialize(traffic.select("client", "port").distinct())
    total_clients = client_ports.select("client").distinct().count()
    clients = col("clients")
    is_frequent = (clients >= min_clients) & (
        clients * support_denominator >= total_clients
    )

    frequent_ports = (
        client_ports.groupBy("port")
        .agg(count("*").alias("clients"))
        .filter(is_frequent)
    )
    baskets = materialize(
        client_ports.join(materialize(frequent_ports), "port", "left_semi")
        .groupBy("client")
        .agg(sort_array(collect_list("port")).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("clients"))
    )
    higher_ports = F.filter("basket", lambda port: port > element_at("ports", -1))
    itemsets = baskets.withColumn("port", explode("basket")).withColumn(
        "ports", array("port")
    )
    frequent_itemsets = []
    for _ in range(2, max_size + 1):
        candidates = itemsets.withColumn("port", explode(higher_ports))
        candidates = candidates.withColumn("ports", array_append("ports", col("port")))
        support_counts = candidates.groupBy("ports").agg(
            F.sum(clients).alias("clients")
        )
        frequent_itemsets.append(materialize(support_counts.filter(is_frequent)))
        itemsets = candidates.join(frequent_itemsets[-1], "ports", "left_semi")
    return reduce(DataFrame.union, frequent_itemsets).select(
        array_join(col("ports").cast("array<string>"), ",").alias("ports"),
        size("ports").cast("bigint").alias("n_ports"),
        clients,
        (clients / max(total_clients, 1)).alias("support"),
    )
