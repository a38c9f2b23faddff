"""Rollups of address-level dependencies to hosts, applications, environments and zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    last,
    max_by,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    when,
)

from fleetweave.functions.network import IPV4_BITS, ipv4_to_long, network_prefix
from fleetweave.functions.text import ascii_lower
from fleetweave.operators.connections import explode_endpoints
from fleetweave.operators.inventory import build_owner_lookup, enrich_endpoints
from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import materialize

UNKNOWN = "unknown"

_CIDR_PATTERN = r"^([^/]*)/([0-9]{1,2})\z"


def host_dependencies(traffic: DataFrame) -> DataFrame:
    """Aggregate dependencies by hostname, merging each host's changed and secondary addresses.

    An address resolves to its last reported hostname as of each run, or to itself if it has none.
    """
    observed = traffic.select(
        "run_time", "client", "server", "port", "side_1_serves", "hostname"
    )
    observed = materialize(observed.distinct())
    names = materialize(_resolve_hostnames_as_of_run(observed))
    enriched = observed
    for role in ("client", "server"):
        enriched = enriched.join(
            names.toDF(role, "run_time", f"{role}_name"), [role, "run_time"]
        )
    return (
        enriched.filter(col("client_name") != col("server_name"))
        .groupBy("client_name", "server_name")
        .agg(
            count_distinct("port").alias("ports"),
            F.min("run_time").alias("first_run"),
            F.max("run_time").alias("last_run"),
        )
    )


def _resolve_hostnames_as_of_run(observed: DataFrame) -> DataFrame:
    short_name = ascii_lower(substring_index("hostname", ".", 1))
    reported_name = when(col("serves") == col("side_1_serves"), short_name)
    names = (
        explode_endpoints(observed)
        .groupBy("ip", "run_time")
        .agg(F.min(reported_name).alias("name"))
    )
    latest = last("name", ignorenulls=True).over(
        Window.partitionBy("ip").orderBy("run_time")
    )
    return names.select("ip", "run_time", coalesce(latest, "ip").alias("name"))


def aggregate_application_dependencies(
    traffic: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Count client-server pairs, ports and sockets for each pair of applications."""
    edges = traffic.groupBy("client", "server", "port").agg(
        count_distinct("run_time", "client_port").alias("sockets")
    )
    application_cols = ["client_application", "server_application"]
    return (
        enrich_endpoints(
            edges, build_owner_lookup(inventory, "application"), "application", "left"
        )
        .fillna(UNKNOWN, application_cols)
        .groupBy(*application_cols)
        .agg(
            count_distinct("client", "server").alias("pairs"),
            count_distinct("port").alias("ports"),
            F.sum("sockets").alias("sockets"),
        )
    )


def find_cross_environment_dependencies(
    traffic: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return dependencies between different known environments, with their processes."""
    observed = traffic.select(
        "client", "server", "port", "run_time", "process"
    ).distinct()
    return (
        enrich_endpoints(
            observed,
            build_owner_lookup(inventory, "environment"),
            "environment",
            "inner",
        )
        .filter(col("client_environment") != col("server_environment"))
        .groupBy("client", "server", "port", "client_environment", "server_environment")
        .agg(
            count_distinct("run_time").alias("runs"),
            F.max("run_time").alias("last_run"),
            array_join(sort_array(collect_set("process")), " ").alias("processes"),
        )
    )


def zone_matrix(traffic: DataFrame, subnets: DataFrame) -> DataFrame:
    """Count client-server pairs and distinct servers by client zone, server zone and port."""
    edges = materialize(traffic.select("client", "server", "port").distinct())
    addresses = explode_endpoints(edges).select("ip").distinct()
    zones = materialize(
        lookup_subnet_values(addresses, subnets, "zone_name").toDF("ip", "zone")
    )
    return (
        enrich_endpoints(edges, zones, "zone", "left")
        .fillna(UNKNOWN, ["client_zone", "server_zone"])
        .groupBy("client_zone", "server_zone", "port")
        .agg(count("*").alias("pairs"), count_distinct("server").alias("servers"))
    )


def lookup_subnet_values(
    addresses: DataFrame, subnets: DataFrame, value_col: str
) -> DataFrame:
    """Look up ``value_col`` for each ``ip`` by IPv4 longest prefix match, dropping unmatched IPs.

    Each address is exploded into its prefixes so the lookup is an equi-join, not a range join.
    """
    length = regexp_extract("cidr", _CIDR_PATTERN, 2).try_cast("int")
    prefix = network_prefix(
        ipv4_to_long(regexp_extract("cidr", _CIDR_PATTERN, 1)), length
    )
    cidr_blocks = subnets.filter(length <= IPV4_BITS).select(
        "subnet_id", value_col, length.alias("length"), prefix.alias("prefix")
    )
    prefixes = (
        addresses.withColumn("number", ipv4_to_long(col("ip")))
        .withColumn("lengths", cidr_blocks.agg(collect_set("length")).scalar())
        .withColumn("length", explode("lengths"))
        .withColumn("prefix", network_prefix(col("number"), col("length")))
        .select("ip", "length", "prefix")
    )
    longest_match = max_by(value_col, struct("length", "subnet_id")).alias(value_col)
    return (
        salted_join(prefixes, cidr_blocks, ["length", "prefix"])
        .groupBy("ip")
        .agg(longest_match)
    )
