"""One-hop and two-hop neighbourhood metrics for each address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from fleetweave.functions.hashing import set_digest
from fleetweave.operators.connections import explode_endpoints
from fleetweave.storage.scratch import materialize
from fleetweave.topology.links import join_vertex_values, degrees, to_undirected_edges

HUB_DEGREE = 32


def address_degrees(links: DataFrame) -> DataFrame:
    """Count each address's clients, servers and mutual peers, and classify its role."""
    serves = col("serves")
    peer = when(serves, col("client")).otherwise(col("server"))
    kind = (
        when(col("clients") == 0, "client")
        .when(col("servers") == 0, "server")
        .otherwise("both")
    )
    return (
        explode_endpoints(links)
        .groupBy("ip", peer)
        .agg(bool_or(serves).alias("is_client"), bool_or(~serves).alias("is_server"))
        .groupBy("ip")
        .agg(
            count_if("is_client").alias("clients"),
            count_if("is_server").alias("servers"),
            count_if(col("is_client") & col("is_server")).alias("mutual"),
        )
        .withColumn("kind", kind)
    )


def mutual_dependencies(links: DataFrame) -> DataFrame:
    """Return the address pairs that are linked in both directions, with both labels."""
    is_forward = col("client") < col("server")
    forward = links.filter(is_forward).select("client", "server", "label")
    reverse = links.filter(~is_forward).select("server", "client", "label")
    join_keys = ["ip_a", "ip_b"]
    return forward.toDF(*join_keys, "label_ab").join(
        reverse.toDF(*join_keys, "label_ba"), join_keys
    )


def equivalent_clients(links: DataFrame) -> DataFrame:
    """Group clients with identical server sets, using the smallest client as the group ID.

    Sets are compared by digest to avoid collecting a very large server list into one row.
    """
    clients = materialize(
        links.groupBy("client").agg(
            set_digest("server").alias("digest"), count("*").alias("servers")
        )
    )
    groups = clients.groupBy("digest", "servers").agg(
        F.min("client").alias("group_id"), count("*").alias("group_size")
    )
    grouped = clients.join(materialize(groups), ["digest", "servers"])
    return grouped.select("client", "group_id", "group_size", "servers")


def cluster_triangles(links: DataFrame) -> DataFrame:
    """Compute each address's neighbour count, triangle count and local clustering coefficient.

    Edges are oriented towards their higher-degree endpoint. A vertex then has at most sqrt(2|E|)
    successors and the largest hub has none, so the adjacency lists are small enough to intersect.
    """
    edges = materialize(to_undirected_edges(links))
    vertex_degrees = materialize(degrees(edges))
    endpoints = [
        struct(col(f"{endpoint}_degree"), endpoint) for endpoint in ("src", "dst")
    ]
    endpoints = [
        endpoint.cast("struct<degree: bigint, vertex: string>")
        for endpoint in endpoints
    ]
    oriented = materialize(
        join_vertex_values(edges, vertex_degrees, "degree").select(
            least(*endpoints)["vertex"].alias("src"),
            greatest(*endpoints)["vertex"].alias("dst"),
        )
    )
    successors = oriented.groupBy(col("src").alias("vertex")).agg(
        collect_list("dst").alias("above")
    )
    triangle_counts = (
        join_vertex_values(oriented, materialize(successors), "above")
        .select(
            "src",
            "dst",
            explode(array_intersect("src_above", "dst_above")).alias("top"),
        )
        .select(explode(array("src", "dst", "top")).alias("vertex"))
        .groupBy("vertex")
        .agg(count("*").alias("triangles"))
    )
    degree = col("degree")
    triangles = coalesce("triangles", lit(0))
    clustering = when(degree > 1, 2 * triangles / (degree * (degree - 1.0))).otherwise(
        0.0
    )
    return vertex_degrees.join(triangle_counts, "vertex", "left").select(
        col("vertex").alias("ip"),
        degree.alias("neighbours"),
        triangles.alias("triangles"),
        clustering.alias("clustering"),
    )


def indirect_dependents(links: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Count each server's dependents at one and exactly two hops, and find the main intermediary.

    Paths are enumerated only through addresses with few clients or few servers, which keeps the
    path count linear in the number of links. Clients of *hubs* (addresses with more than
    ``hub_degree`` of both) are aggregated into cohorts that use the same hubs. Counts are exact.
    """
    links = links.select("client", "server")
    vertex_degrees = materialize(address_degrees(links))
    servers = (
        vertex_degrees.filter(col("clients") > 0)
        .select("ip", "clients")
        .toDF("server", "direct")
    )
    hubs = vertex_degrees.filter(least("clients", "servers") > hub_degree).select(
        col("ip").alias("via")
    )
    first_hops = links.toDF("client", "via")
    second_hops = links.toDF("via", "server")
    direct_or_self_pairs = links.union(servers.select("server", "server"))

    non_hub_paths = materialize(
        first_hops.join(hubs, "via", "left_anti")
        .join(second_hops, "via")
        .join(direct_or_self_pairs, ["client", "server"], "left_anti")
        .withColumn("dependents", lit(1))
    )
    cohorts, cohort_paths = _aggregate_cohort_paths(
        first_hops.join(hubs, "via"), second_hops, direct_or_self_pairs
    )

    cohort_dependents = cohort_paths.select("cohort", "server", "dependents").distinct()
    individual_dependents = (
        non_hub_paths.select("client", "server", "dependents")
        .distinct()
        .join(cohorts, "client", "left")
        .join(cohort_dependents, ["cohort", "server"], "left_anti")
    )
    counts = (
        cohort_dependents.unionByName(individual_dependents.drop("client"))
        .groupBy("server")
        .agg(F.sum("dependents").alias("indirect"))
    )
    top_intermediaries = (
        non_hub_paths.drop("client")
        .unionByName(cohort_paths.drop("cohort"))
        .groupBy("server", "via")
        .agg(F.sum("dependents").alias("dependents"))
        .groupBy("server")
        .agg(min_by("via", struct(-col("dependents"), "via")).alias("main_via"))
    )
    return (
        servers.join(counts, "server", "left")
        .join(top_intermediaries, "server", "left")
        .fillna(0)
    )


def _aggregate_cohort_paths(
    hub_links: DataFrame, second_hops: DataFrame, excluded_pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each hub client's ``cohort``, and each cohort's ``dependents`` per hub and server."""
    cohorts = materialize(
        hub_links.groupBy("client").agg(set_digest("via").alias("cohort"))
    )
    member_counts = hub_links.join(cohorts, "client").groupBy("cohort", "via").count()
    excluded_counts = (
        excluded_pairs.join(cohorts, "client").groupBy("cohort", "server").count()
    )
    dependents = col("count") - coalesce("near", lit(0))
    paths = (
        member_counts.join(second_hops, "via")
        .join(
            excluded_counts.withColumnRenamed("count", "near"),
            ["cohort", "server"],
            "left",
        )
        .filter(dependents > 0)
        .select("cohort", "via", "server", dependents.alias("dependents"))
    )
    return cohorts, materialize(paths)
