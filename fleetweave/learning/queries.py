"""Entry points for the machine learning jobs, each reading a directory of fleet tables.

Jobs that accept ``output`` save their model and held-out metrics there, defaulting to a scratch
directory.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetweave.learning import (
    anomalies,
    bundles,
    clusters,
    forecast,
    roles,
    sides,
    suggestions,
)
from fleetweave.operators.connections import parse_log_traffic
from fleetweave.operators.records import parse_valid_records
from fleetweave.sources.tables import FleetTables
from fleetweave.storage.scratch import new_scratch_path


def host_role_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each host's role from its sockets."""
    tables = FleetTables(spark, data_dir)
    result = roles.classify_roles(
        parse_valid_records(tables.socket_lines), tables.host_inventory
    )
    return result.publish(output or new_scratch_path(spark))


def server_side_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict whether each line's sender is the server, using known listening ports as labels."""
    tables = FleetTables(spark, data_dir)
    result = sides.classify_sides(
        parse_log_traffic(tables.socket_lines), tables.listening_sockets
    )
    return result.publish(output or new_scratch_path(spark))


def dependency_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict five additional servers per client, evaluated against the last five runs."""
    result = suggestions.predict_dependencies(_load_traffic(spark, data_dir))
    return result.publish(output or new_scratch_path(spark))


def address_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into eight clusters by traffic profile."""
    return clusters.cluster_by_behaviour(_load_traffic(spark, data_dir))


def server_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each server's socket count in the latest run from earlier runs."""
    return forecast.forecast_server_load(_load_traffic(spark, data_dir))


def service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four ports that many clients use together."""
    return bundles.mine_service_bundles(_load_traffic(spark, data_dir))


def host_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score per host and run, with the least likely peer, port or program."""
    tables = FleetTables(spark, data_dir)
    return anomalies.host_anomaly_scores(
        parse_valid_records(tables.socket_lines), tables.host_inventory
    )


def _load_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_traffic(FleetTables(spark, data_dir).socket_lines)
