"""Assign client and server roles. The server is the side with the lower port, otherwise side 2."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from fleetweave.functions.network import is_port_number, parse_port
from fleetweave.operators.records import parse_valid_records


class PortOrder(StrEnum):
    """How two ports are compared.

    ``LEXICAL`` compares strings, so ``50000`` sorts before ``80`` and that edge is reversed.
    It is the default because stored graphs were built with it. ``NUMERIC`` compares numerically
    when both ports are numbers, and is recommended for new graphs.
    """

    LEXICAL = "lexical"
    NUMERIC = "numeric"

    def side_1_serves(self) -> Column:
        """Return a condition that is true when ``port_1`` sorts before ``port_2`` in this order."""
        port_1, port_2 = col("port_1"), col("port_2")
        if self is PortOrder.NUMERIC:
            return coalesce(parse_port(port_1) < parse_port(port_2), port_1 < port_2)
        return port_1 < port_2


def orient_connections(
    records: DataFrame, port_order: PortOrder | str = PortOrder.LEXICAL
) -> DataFrame:
    """Replace each record's endpoints with client ``ip_s``, server ``ip_d`` and server ``port``."""
    side_1_is_server = PortOrder(port_order).side_1_serves()
    role_columns = {
        "ip_s": _choose_column(side_1_is_server, "ip_2", "ip_1"),
        "ip_d": _choose_column(side_1_is_server, "ip_1", "ip_2"),
        "port": _choose_column(side_1_is_server, "port_1", "port_2"),
    }
    return records.withColumns(role_columns).drop("ip_1", "port_1", "ip_2", "port_2")


def drop_self_loops(connections: DataFrame) -> DataFrame:
    """Keep only connections between two different, non-empty addresses."""
    return connections.filter("ip_s <> ip_d AND ip_s <> '' AND ip_d <> ''")


def parse_log_connections(
    lines: DataFrame, port_order: PortOrder | str = PortOrder.LEXICAL
) -> DataFrame:
    """Parse log lines into connections for building the graph, keeping ports as raw strings."""
    return drop_self_loops(orient_connections(parse_valid_records(lines), port_order))


def parse_log_traffic(lines: DataFrame) -> DataFrame:
    """Parse log lines and apply :func:`records_to_traffic` to the valid records."""
    return records_to_traffic(parse_valid_records(lines))


def records_to_traffic(records: DataFrame) -> DataFrame:
    """Convert records to *traffic*, the connections with numeric ports used by reports and models.

    Self-loops are dropped. Each remaining record keeps its columns and gains ``client``,
    ``client_port``, ``server``, ``port`` and ``side_1_serves``, which is true if the server logged
    the line. ``own_port`` and ``peer_port`` are ``port_1`` and ``port_2`` cast to integers.
    """
    port_1, port_2 = col("port_1"), col("port_2")
    is_valid = (
        (col("ip_1") != col("ip_2")) & is_port_number(port_1) & is_port_number(port_2)
    )
    port_columns = {
        "own_port": port_1.try_cast("int"),
        "peer_port": port_2.try_cast("int"),
    }
    traffic = records.filter(is_valid).withColumns(port_columns)
    return assign_roles(traffic, col("own_port") < col("peer_port"))


def assign_roles(traffic: DataFrame, side_1_is_server: Column) -> DataFrame:
    """Assign client and server roles using the given ``side_1_is_server`` condition."""
    return traffic.withColumns(
        {
            "side_1_serves": side_1_is_server,
            "client": _choose_column(side_1_is_server, "ip_2", "ip_1"),
            "client_port": _choose_column(side_1_is_server, "peer_port", "own_port"),
            "server": _choose_column(side_1_is_server, "ip_1", "ip_2"),
            "port": _choose_column(side_1_is_server, "own_port", "peer_port"),
        }
    )


def explode_endpoints(pairs: DataFrame) -> DataFrame:
    """Explode each pair into a ``client`` row and a ``server`` row, adding ``ip`` and ``serves``."""
    endpoints = [
        struct(col(role).alias("ip"), lit(role == "server").alias("serves"))
        for role in ("client", "server")
    ]
    return pairs.select("*", inline(array(*endpoints)))


def count_pool_sockets(traffic: DataFrame) -> DataFrame:
    """Count distinct ``sockets`` reported by either endpoint per run, client, server and port."""
    return traffic.groupBy("run_time", "client", "server", "port").agg(
        count_distinct("client_port").alias("sockets")
    )


def count_server_sockets(traffic: DataFrame) -> DataFrame:
    """Count distinct ``sockets`` reported by either endpoint per server and run."""
    return traffic.groupBy("server", "run_time").agg(
        count_distinct("client", "client_port", "port").alias("sockets")
    )


def _choose_column(condition: Column, if_true: str, if_false: str) -> Column:
    return when(condition, col(if_true)).otherwise(col(if_false))
