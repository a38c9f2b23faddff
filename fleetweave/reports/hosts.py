"""Reconcile the fleet's reference tables with observed host activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from fleetweave.functions.network import parse_port
from fleetweave.functions.text import normalize_process_name
from fleetweave.functions.times import as_utc
from fleetweave.operators.connections import explode_endpoints
from fleetweave.operators.inventory import get_inventory_addresses
from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import materialize

RECENT_WINDOW = timedelta(days=7)
RARE_ONE_IN = 100


def find_unknown_endpoints(traffic: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find observed IPs missing from the inventory. ``reports`` flags those that send logs."""
    pairs = traffic.groupBy("client", "server").agg(
        F.min("run_time").alias("first_run"),
        F.max("run_time").alias("last_run"),
        bool_or("side_1_serves").alias("server_reports"),
        bool_or(~col("side_1_serves")).alias("client_reports"),
    )
    is_server = col("serves")
    is_reporting = when(is_server, col("server_reports")).otherwise(
        col("client_reports")
    )
    addresses = (
        explode_endpoints(pairs)
        .groupBy("ip")
        .agg(
            count_if(is_server).alias("clients"),
            count_if(~is_server).alias("servers"),
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
            bool_or(is_reporting).alias("reports"),
        )
    )
    return addresses.join(get_inventory_addresses(inventory), "ip", "left_anti")


def find_unused_listeners(
    records: DataFrame, listening: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find listening ports on reporting hosts that have no matching socket record.

    Ports are matched by number or service name. ``exposed`` flags listeners bound to a wildcard
    address.
    """
    observed = materialize(records.select("host_id", "port_1").dropna().distinct())
    service_ports = materialize(
        registry.selectExpr("service_name AS port_1", "port").distinct()
    )
    resolved = salted_join(observed, service_ports, ["port_1"]).select(
        "host_id", "port"
    )
    used = observed.select("host_id", parse_port(col("port_1")).alias("port")).union(
        resolved
    )
    listeners = listening.groupBy("host_id", "port").agg(
        F.min("process").alias("process"),
        (count_if(col("bind_ip").isin("0.0.0.0", "::")) > 0).alias("exposed"),
    )
    candidates = listeners.join(
        observed.select("host_id").distinct(), "host_id", "left_semi"
    )
    return candidates.join(used, ["host_id", "port"], "left_anti")


def build_decommission_review(
    traffic: DataFrame,
    inventory: DataFrame,
    now: datetime,
    lookback: timedelta = RECENT_WINDOW,
) -> DataFrame:
    """Count each host's recent clients and servers and check them against its lifecycle state.

    ``verdict`` is ``still_used`` for a retired or retiring host with clients, ``idle`` for an
    active host without connections, and otherwise ``ok``.
    """
    pairs = traffic.groupBy("client", "server").agg(F.max("run_time").alias("last_run"))
    is_recent = col("last_run") > lit(as_utc(now) - lookback)
    activity = (
        explode_endpoints(pairs)
        .groupBy("ip")
        .agg(
            count_if(is_recent & col("serves")).alias("clients"),
            count_if(is_recent & ~col("serves")).alias("servers"),
            F.max("last_run").alias("last_run"),
        )
    )
    lifecycle = col("lifecycle")
    clients = col("clients")
    servers = col("servers")
    verdict = (
        when(lifecycle.isin("retired", "retiring") & (clients > 0), "still_used")
        .when((lifecycle == "active") & (clients + servers == 0), "idle")
        .otherwise("ok")
    )
    return (
        inventory.join(materialize(activity), "ip", "left")
        .fillna(0, ["clients", "servers"])
        .select("host_id", "clients", "servers", "last_run", verdict.alias("verdict"))
    )


def build_address_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of IP ownership. Current rows have a null ``valid_to``.

    In each run, an IP's owner is the host that sent the most lines from it.
    """
    owners = (
        records.filter(col("host_id").isNotNull() & (col("ip_1") != col("ip_2")))
        .groupBy(col("ip_1").alias("ip"), "run_time", "host_id")
        .agg(count_distinct("line_id").alias("lines"))
        .groupBy("ip", "run_time")
        .agg(min_by("host_id", struct(-col("lines"), "host_id")).alias("host_id"))
    )
    ip_window = Window.partitionBy("ip").orderBy("run_time")
    owner_changed = ~lag("host_id").over(ip_window).eqNullSafe(col("host_id"))
    runs_left = count("*").over(Window.partitionBy("ip")) - row_number().over(ip_window)
    flagged = owners.withColumns({"is_handover": owner_changed, "runs_left": runs_left})
    return flagged.filter("is_handover").select(
        "ip",
        "host_id",
        col("run_time").alias("valid_from"),
        lead("run_time").over(ip_window).alias("valid_to"),
        (col("runs_left") - lead("runs_left", default=-1).over(ip_window)).alias(
            "runs_seen"
        ),
    )


def find_rare_processes(
    records: DataFrame, inventory: DataFrame, one_in_n: int = RARE_ONE_IN
) -> DataFrame:
    """Find the programs on each host that are rare for the host's role.

    A program is rare if it runs on only one of the role's hosts, or on at most 1 in ``one_in_n``.
    """
    roles = inventory.select("host_id", "host_role").dropna()
    programs = records.select("host_id", "process").distinct()
    programs = programs.select(
        "host_id", normalize_process_name(col("process")).alias("program")
    )
    programs = materialize(programs.distinct().join(roles, "host_id"))

    role_sizes = programs.groupBy("host_role").agg(
        count_distinct("host_id").alias("role_hosts")
    )
    program_hosts = col("program_hosts")
    rare_programs = (
        programs.groupBy("host_role", "program")
        .agg(count("*").alias("program_hosts"))
        .join(materialize(role_sizes), "host_role")
        .filter((program_hosts == 1) | (program_hosts * one_in_n <= col("role_hosts")))
    )
    return programs.join(materialize(rare_programs), ["host_role", "program"]).select(
        "host_id", "program", "host_role", "program_hosts", "role_hosts"
    )
