"""Ingest text logs once, then run SQL queries and reports on the ingested records."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetweave.operators.connections import (
    PortOrder,
    orient_connections,
    records_to_traffic,
)
from fleetweave.plans.ingest import LogArchive
from fleetweave.reports import rollups, services, trends
from fleetweave.sinks.tables import publish_table

VIEW_NAME = "netstat"
STATEMENT = "statement"
# Reports that require only socket records, without line ids, senders or fleet reference tables.
LOG_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        rollups.host_dependencies,
        services.allow_rules,
        services.long_lived_sockets,
        services.process_dependencies,
        services.sole_providers,
        services.top_servers_per_port,
        trends.connection_spikes,
        trends.dependency_changes,
        trends.dependency_lifetimes,
        trends.fan_out_bursts,
        trends.rolling_client_counts,
    )
}

# Prevent jobs that share a session from replacing the temp view while another resolves its query.
_view_lock = threading.Lock()


def query_logs(
    spark: SparkSession,
    log_path: str | None,
    output_path: str,
    statement: str | None = None,
    reports: Sequence[str] = (),
    port_order: PortOrder | str = PortOrder.LEXICAL,
) -> dict[str, DataFrame]:
    """Ingest the run folders in ``log_path``, then write the results of a SQL query and reports.

    Records are stored in ``archive`` under ``output_path``. If ``log_path`` is None, previously
    ingested records are used. ``statement`` may query the view ``netstat(hostname, ip_s, ip_d,
    port, process, run_time)``. Each result overwrites a table under ``output_path``, named
    ``statement`` or after its report. The results are returned keyed by table name.
    """
    if unknown := sorted(set(reports) - LOG_REPORTS.keys()):
        raise ValueError(f"{unknown} are not among the reports {sorted(LOG_REPORTS)}.")
    archive = LogArchive(spark, f"{output_path}/archive")
    if log_path is not None:
        archive.load(log_path)
    records = archive.records()
    connections = orient_connections(records, port_order)
    view = connections.select("hostname", "ip_s", "ip_d", "port", "process", "run_time")
    with _view_lock:
        view.createOrReplaceTempView(VIEW_NAME)
        results = {STATEMENT: spark.sql(statement)} if statement else {}
    results |= {
        name: LOG_REPORTS[name](records_to_traffic(records)) for name in reports
    }
    return {
        name: publish_table(df, f"{output_path}/{name}") for name, df in results.items()
    }
