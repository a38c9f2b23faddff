"""Set similarity join on clients' servers, without comparing all clients of a shared server.

Clients with identical server sets are grouped and compared once. Each group's servers are sorted by
ascending frequency. The first servers shared by two similar groups must appear early in both lists,
so only those prefixes are used as join keys (prefix filtering). There are no false negatives.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    xxhash64,
)

from fleetweave.operators.numbering import with_row_number
from fleetweave.storage.scratch import materialize
from fleetweave.topology.neighbourhoods import equivalent_clients

MIN_SERVERS = 5
MIN_SIMILARITY = 0.75

# Keeps floating-point error from discarding a candidate that lies exactly on the threshold.
_EPSILON = 1e-9


def find_similar_clients(
    links: DataFrame,
    min_servers: int = MIN_SERVERS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find client pairs whose server sets have a Jaccard similarity of at least ``min_similarity``.

    Clients with fewer than ``min_servers`` servers are excluded.
    """
    members = equivalent_clients(links).filter(col("servers") >= min_servers)
    members = materialize(members.select("client", "group_id", "servers"))
    groups = members.filter("client = group_id")
    group_servers = links.join(groups, "client").select("group_id", "servers", "server")
    group_servers = group_servers.join(
        materialize(group_servers.groupBy("server").count()), "server"
    )
    group_servers = with_row_number(
        group_servers, ["count", "server"], "place", by=["group_id"]
    )
    group_servers = materialize(
        group_servers.select("group_id", "servers", "server", "place")
    )

    candidates = _find_candidate_pairs(
        group_servers, min_similarity - _EPSILON, min_servers
    )
    self_pairs = groups.selectExpr(
        "group_id a", "group_id b", "servers shared", "1D similarity"
    )
    client_a = col("client_a")
    client_b = col("client_b")
    return (
        _verify(candidates, group_servers)
        .unionByName(self_pairs)
        .filter(col("similarity") >= min_similarity)
        .join(members.select("group_id", "client").toDF("a", "client_a"), "a")
        .join(members.select("group_id", "client").toDF("b", "client_b"), "b")
        .filter((col("a") != col("b")) | (client_a < client_b))
        .select(
            least(client_a, client_b),
            greatest(client_a, client_b),
            "shared",
            "similarity",
        )
        .toDF("client_a", "client_b", "shared", "similarity")
    )


@dataclass(frozen=True)
class _JoinKeyLevel:
    """Join keys of a given length, with their estimated pair count and row count if extended.

    Each ``key`` hashes one possible combination of a group's first shared servers, ending at
    position ``place``. ``most`` is the resulting upper bound on the overlap: the group's server
    count minus the servers skipped.
    """

    rows: DataFrame
    pairs: float
    longer_rows: int


def _find_candidate_pairs(
    needs: DataFrame, threshold: float, min_servers: int
) -> DataFrame:
    """Find pairs of groups ``a`` and ``b`` that share a join key, smaller server set first.

    When even the rarest servers have many clients, single-server keys produce too many pairs. Keys
    are then extended one server at a time, as long as that is cheaper and reduces the pair count.
    """
    initial_keys = needs.withColumns(
        {"key": xxhash64("server"), "most": expr("servers - place")}
    )
    level = _estimate_join_cost(initial_keys, threshold)
    for _ in range(1, math.ceil(threshold * min_servers)):
        if level.pairs <= level.longer_rows:
            break
        next_level = _estimate_join_cost(
            _extend_join_keys(level.rows, needs), threshold
        )
        if next_level.pairs >= level.pairs:
            break
        level = next_level

    join_keys = level.rows.select("key", "group_id", "servers", "most")
    return (
        join_keys.filter(_passes_smaller_set_filter(threshold))
        .toDF("key", "a", "size_a", "most_a")
        .join(join_keys.toDF("key", "b", "size_b", "most_b"), "key")
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(_jaccard(least("most_a", "most_b")) >= threshold)
        .select("a", "size_a", "b", "size_b")
        .distinct()
    )


def _estimate_join_cost(join_keys: DataFrame, threshold: float) -> _JoinKeyLevel:
    overlap_slack = col("most") - ceil(threshold * col("servers"))
    prefix_keys = materialize(
        join_keys.drop("server").withColumn("spare", overlap_slack).filter("spare >= 0")
    )
    key_costs = prefix_keys.groupBy("key").agg(
        (count_if(_passes_smaller_set_filter(threshold)) * (count("*") - 1.0)).alias(
            "pairs"
        ),
        F.sum(col("spare") + 1).alias("longer_rows"),
    )
    return _JoinKeyLevel(
        prefix_keys,
        *key_costs.agg(F.sum("pairs"), F.sum("longer_rows")).fillna(0).first()
    )


def _extend_join_keys(join_keys: DataFrame, needs: DataFrame) -> DataFrame:
    return (
        join_keys.withColumn("skipped", expr("explode(sequence(0, spare))"))
        .withColumns(
            {"place": expr("place + 1 + skipped"), "most": expr("most - skipped")}
        )
        .join(needs.drop("servers"), ["group_id", "place"])
        .withColumn("key", xxhash64("key", "server"))
        .drop("skipped")
    )


def _passes_smaller_set_filter(threshold: float) -> Column:
    """Check the stricter overlap bound that applies to the smaller set in a pair."""
    return col("most") >= 2 * threshold / (1 + threshold) * col("servers")


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size_a") + col("size_b") - overlap)


def _verify(candidates: DataFrame, needs: DataFrame) -> DataFrame:
    group_servers = needs.select("group_id", "server")
    return (
        candidates.join(group_servers.toDF("a", "server"), "a")
        .join(group_servers.toDF("b", "server"), ["b", "server"])
        .groupBy("a", "size_a", "b", "size_b")
        .agg(count("*").alias("shared"))
        .select("a", "b", "shared", _jaccard(col("shared")).alias("similarity"))
    )
