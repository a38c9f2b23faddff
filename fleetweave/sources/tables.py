"""Schemas and readers for the Parquet tables that describe a fleet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "socket_lines": (
        "line_id bigint, run_time timestamp, host_id bigint, collected_at timestamp, line string"
    ),
    "stored_nodes": (
        "node_name string, ip string, category string, lastupdatetime string, timestamp_ms bigint"
    ),
    "stored_relationships": "src_name string, dst_name string, rel_type string",
    "host_inventory": (
        "host_id bigint, hostname string, ip string, application string, environment string, "
        "host_role string, lifecycle string"
    ),
    "listening_sockets": "host_id bigint, bind_ip string, port int, process string",
    "subnets": "subnet_id bigint, cidr string, site string, zone_name string",
    "port_registry": "port int, service_name string",
}


@dataclass(frozen=True)
class FleetTables:
    """Reader for a directory with one ``<table>.parquet`` file or subdirectory per table used."""

    spark: SparkSession
    folder: str

    @property
    def socket_lines(self) -> DataFrame:
        """Raw log lines. Redelivered lines appear as exact duplicate rows."""
        return self._read("socket_lines")

    @property
    def stored_nodes(self) -> DataFrame:
        """Vertices persisted by previous runs, one row per name."""
        return self._read("stored_nodes")

    @property
    def stored_relationships(self) -> DataFrame:
        """Labelled edges persisted by previous runs, one row per ``(src_name, dst_name)``."""
        return self._read("stored_relationships")

    @property
    def host_inventory(self) -> DataFrame:
        """Manually maintained host inventory, one row per id. IP addresses may not be unique."""
        return self._read("host_inventory")

    @property
    def listening_sockets(self) -> DataFrame:
        """Listening ports for a subset of hosts."""
        return self._read("listening_sockets")

    @property
    def subnets(self) -> DataFrame:
        """Subnet definitions. CIDR ranges can be nested."""
        return self._read("subnets")

    @property
    def port_registry(self) -> DataFrame:
        """Lookup table for the service names that some hosts log instead of port numbers."""
        return self._read("port_registry")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
