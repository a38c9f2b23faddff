"""Entry points that run each report against a directory of fleet tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetweave.operators.connections import parse_log_connections, parse_log_traffic
from fleetweave.operators.records import parse_valid_records
from fleetweave.operators.runs import get_latest_run_time
from fleetweave.reports import hosts, outages, quality, rollups, services, trends
from fleetweave.sinks.tables import publish_table
from fleetweave.sources.tables import FleetTables
from fleetweave.storage.scratch import new_scratch_path


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, malformed and duplicate log lines and timestamp anomalies per run."""
    return quality.summarize_log_quality(FleetTables(spark, data_dir).socket_lines)


def invalid_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses and ports that parse but fail validation."""
    return quality.find_invalid_field_values(
        parse_valid_records(FleetTables(spark, data_dir).socket_lines)
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive runs that active hosts missed."""
    tables = FleetTables(spark, data_dir)
    return quality.find_collection_gaps(
        parse_valid_records(tables.socket_lines), tables.host_inventory
    )


def port_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direction errors per port caused by comparing ports as strings."""
    return quality.audit_port_order(_load_traffic(spark, data_dir))


def stale_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unused stored relationships that retention will never remove."""
    tables = FleetTables(spark, data_dir)
    connections = parse_log_connections(tables.socket_lines)
    return quality.find_stale_relationships(connections, tables.stored_relationships)


def unknown_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients and servers that are missing from the inventory."""
    tables = FleetTables(spark, data_dir)
    return hosts.find_unknown_endpoints(
        parse_log_traffic(tables.socket_lines), tables.host_inventory
    )


def unused_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening ports with no observed connections."""
    tables = FleetTables(spark, data_dir)
    records = parse_valid_records(tables.socket_lines)
    return hosts.find_unused_listeners(
        records, tables.listening_sockets, tables.port_registry
    )


def decommission_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hosts as still used, idle or OK from their lifecycle and the log's last week."""
    tables = FleetTables(spark, data_dir)
    as_of = get_latest_run_time(tables.socket_lines)
    return hosts.build_decommission_review(
        parse_log_traffic(tables.socket_lines), tables.host_inventory, as_of
    )


def address_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the history of address-to-host assignments as a table."""
    history = hosts.build_address_history(
        parse_valid_records(FleetTables(spark, data_dir).socket_lines)
    )
    return publish_table(history, output or new_scratch_path(spark))


def rare_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return socket-owning processes that are rare for their host's role."""
    tables = FleetTables(spark, data_dir)
    return hosts.find_rare_processes(
        parse_valid_records(tables.socket_lines), tables.host_inventory
    )


def service_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every service in use, with its name, process, client count and first and last run."""
    tables = FleetTables(spark, data_dir)
    return services.service_catalog(
        parse_log_traffic(tables.socket_lines), tables.port_registry
    )


def top_servers_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten servers per port by client count."""
    return services.top_servers_per_port(_load_traffic(spark, data_dir))


def sole_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services that are a single point of failure for at least one client."""
    return services.sole_providers(_load_traffic(spark, data_dir))


def process_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dependencies between client processes and server processes."""
    return services.process_dependencies(_load_traffic(spark, data_dir))


def listener_oriented_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dependencies oriented by known listening ports, falling back to the lower port."""
    tables = FleetTables(spark, data_dir)
    return services.orient_services_by_listener(
        parse_log_traffic(tables.socket_lines),
        tables.listening_sockets,
        tables.host_inventory,
    )


def long_lived_sockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services whose clients keep sockets open for days."""
    return services.long_lived_sockets(_load_traffic(spark, data_dir))


def allow_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate firewall rules, by client network and port range, that allow observed traffic."""
    return services.allow_rules(_load_traffic(spark, data_dir))


def host_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dependencies by hostname instead of by address."""
    return rollups.host_dependencies(_load_traffic(spark, data_dir))


def application_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dependencies by application."""
    tables = FleetTables(spark, data_dir)
    return rollups.aggregate_application_dependencies(
        parse_log_traffic(tables.socket_lines), tables.host_inventory
    )


def cross_environment_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dependencies that cross environments, such as development to production."""
    tables = FleetTables(spark, data_dir)
    traffic = parse_log_traffic(tables.socket_lines)
    return rollups.find_cross_environment_dependencies(traffic, tables.host_inventory)


def zone_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between network zones by port."""
    tables = FleetTables(spark, data_dir)
    return rollups.zone_matrix(parse_log_traffic(tables.socket_lines), tables.subnets)


def site_outage_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the cascading machine failures caused by a data centre outage."""
    tables = FleetTables(spark, data_dir)
    return outages.simulate_site_outages(
        parse_log_traffic(tables.socket_lines), tables.subnets
    )


def dependency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies that were added, were removed or changed ports in each run."""
    return trends.dependency_changes(_load_traffic(spark, data_dir))


def dependency_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long and how consistently each dependency was observed."""
    return trends.dependency_lifetimes(_load_traffic(spark, data_dir))


def rolling_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each server's daily, rolling 7-day and first-time clients."""
    return trends.rolling_client_counts(_load_traffic(spark, data_dir))


def connection_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in which a server's socket count was far above its baseline."""
    return trends.connection_spikes(_load_traffic(spark, data_dir))


def fan_out_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that connected to many new services in one run, as a scan or worm would."""
    return trends.fan_out_bursts(_load_traffic(spark, data_dir))


def _load_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_traffic(FleetTables(spark, data_dir).socket_lines)
