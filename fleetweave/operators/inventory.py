"""Look up IP addresses in the host inventory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import materialize


def get_inventory_addresses(inventory: DataFrame) -> DataFrame:
    """Return the distinct non-null ``ip`` values in the inventory."""
    return inventory.select("ip").dropna().distinct()


def build_owner_lookup(inventory: DataFrame, column: str) -> DataFrame:
    """Map each ``ip`` to its host's ``column`` value, dropping null results.

    If several hosts share an IP, the one with the highest ``host_id`` is used.
    """
    hosts_by_ip = inventory.filter(col("ip").isNotNull()).groupBy("ip")
    return materialize(
        hosts_by_ip.agg(max_by(column, "host_id").alias(column)).dropna()
    )


def enrich_endpoints(
    pairs: DataFrame, lookup: DataFrame, column: str, how: str
) -> DataFrame:
    """Join an ``(ip, column)`` lookup to pairs as ``client_<column>`` and ``server_<column>``."""
    counts = pairs.withColumn("count", lit(1))
    for role in ("client", "server"):
        role_lookup = lookup.select(
            col("ip").alias(role), col(column).alias(f"{role}_{column}")
        )
        pairs = salted_join(pairs, role_lookup, [role], how, counts)
    return pairs
