"""Approximate all-pairs path metrics for the stored graph, whose exact cost can be quadratic."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sqrt,
    when,
    xxhash64,
)

from fleetweave.functions.hashing import uniform_hash
from fleetweave.operators.numbering import with_row_number
from fleetweave.operators.partitions import ROWS_PER_TASK
from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import (
    StagedTable,
    discard,
    materialize,
    read_staged_tables,
    save,
)
from fleetweave.topology.links import join_vertex_values, to_directed_edges
from fleetweave.topology.traversal import Network, PropagationStep

# 2^11 registers give a standard error of 2.3%.
_REGISTER_BITS = 11
# An 18% standard error is acceptable for sampling probabilities, which do not bias the estimates.
_COARSE_REGISTER_BITS = 5
# Number of standard errors that must fit within the per-vertex and total error tolerances. The
# total needs about two because vertices that are not on any sampled path report zero variance.
_PER_VERTEX_Z_SCORE = 4.5
_SUM_Z_SCORE = 2.2
# Minimum expected number of sampled origins for a vertex whose score equals the error tolerance.
_EXPECTED_SAMPLE_HITS = 15
_INITIAL_SAMPLE_SIZE = 2_000
_SLOWEST_GROWTH, _FASTEST_GROWTH = 2, 16
_VISIT_KEY = ["origin", "vertex"]


def estimate_blast_radius(links: DataFrame) -> DataFrame:
    """Return each address's ``direct`` client count and estimated transitive ``dependents``."""
    network = Network.of(to_directed_edges(links))
    dependents = greatest(col("upstream") - 1, "entering")
    counts = network.degrees.join(estimate_upstream_counts(network), "vertex")
    return counts.select("vertex", "entering", dependents).toDF(
        "ip", "direct", "dependents"
    )


def estimate_upstream_counts(
    network: Network, register_bits: int = _REGISTER_BITS
) -> DataFrame:
    """Estimate how many vertices can reach each ``vertex``, including itself.

    Each vertex merges its predecessors' HyperLogLog sketches into its own until convergence.
    """
    initial_sketch = hll_sketch_agg(xxhash64("vertex"), register_bits).alias("sketch")
    merge_step = PropagationStep(
        network, ["sketch"], hll_union_agg, measure=hll_sketch_estimate
    )
    sketches = merge_step.settle(network.vertices.groupBy("vertex").agg(initial_sketch))
    return sketches.select("vertex", hll_sketch_estimate("sketch").alias("upstream"))


def betweenness(
    links: DataFrame, max_error: float = 0.15, sum_error: float = 0.3
) -> DataFrame:
    """Return an unbiased betweenness centrality estimate per address, using Brandes's algorithm.

    Each round samples origins for forward and backward searches, with a probability that increases
    with their reachable set size. Sampling continues until the standard errors put each estimate's
    error within ``max_error`` times the largest score, and the total error within ``sum_error``
    times the sum of scores. If this requires sampling every address, the scores are exact.
    """
    forward_network = Network.of(to_directed_edges(links))
    vertex_ids = materialize(
        with_row_number(forward_network.vertices, ["vertex"], "number")
    )
    network = Network.of(
        _union_with_reversed_graph(
            join_vertex_values(forward_network.edges, vertex_ids, "number")
        )
    )
    origins = _compute_origin_weights(network)
    round_shares: list[StagedTable] = []
    prev_rate = 0.0
    rate = _INITIAL_SAMPLE_SIZE / (origins.metrics["weight"] or 1)
    while True:
        sample_df = origins.frame.filter(
            (col("ticket") >= prev_rate) & (col("ticket") < rate)
        )
        round_shares.append(_path_shares(network, materialize(sample_df)))
        estimates = _estimate_from_sample(
            read_staged_tables(round_shares), origins.frame, rate
        )
        rate_multiplier = _required_rate_multiplier(
            estimates, rate, max_error, sum_error
        )
        if rate_multiplier <= 1 or rate * (origins.metrics["lightest"] or 1) >= 1:
            scores = vertex_ids.join(estimates.frame, "number", "left")
            return (
                scores.select("vertex", "value").fillna(0.0).toDF("ip", "betweenness")
            )
        prev_rate = rate
        rate = rate * min(max(rate_multiplier, _SLOWEST_GROWTH), _FASTEST_GROWTH)


def _required_rate_multiplier(
    estimates: StagedTable, rate: float, max_error: float, sum_error: float
) -> float:
    """Estimate the factor by which the sampling rate must grow to meet the error tolerances.

    Variance is inversely proportional to the rate.
    """
    if not estimates.rows:
        return math.inf
    metrics = estimates.metrics
    tolerance = max_error * metrics["largest"]
    return max(
        (_PER_VERTEX_Z_SCORE * metrics["worst"] / tolerance) ** 2,
        (_SUM_Z_SCORE * metrics["spread"] / (sum_error * metrics["total"])) ** 2,
        # An origin contributes at most its weight, so at least score * rate sampled origins are
        # expected to contribute to a given score.
        _EXPECTED_SAMPLE_HITS / (tolerance * rate),
    )


def _union_with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Union the graph (even vertex IDs) with its reverse (odd IDs) so one search covers both."""
    stack_expr = "stack(2, 2 * src_number, 2 * dst_number, 2 * dst_number + 1, 2 * src_number + 1)"
    return edges.selectExpr(f"{stack_expr} AS (src, dst)")


def _compute_origin_weights(network: Network) -> StagedTable:
    """Compute each vertex's sampling ``weight`` and sampling threshold (``ticket``).

    A vertex is sampled once the rate exceeds its threshold, i.e. with probability
    ``rate * weight``. The weight is its reachable set size plus the mean size, so that small
    components are sampled too. ``lean`` is its reachability imbalance, from -1 to 1: positive if it
    has more ancestors than descendants.
    """
    reach_counts = materialize(
        estimate_upstream_counts(network.reversed(), _COARSE_REGISTER_BITS)
    )
    reach = col("upstream")
    bidirectional_reach = F.sum(reach).over(Window.partitionBy(expr("vertex DIV 2")))
    weight = reach + reach_counts.agg(avg("upstream")).scalar()
    imbalance = (bidirectional_reach - 2 * reach) / bidirectional_reach
    weighted_df = reach_counts.withColumn("lean", imbalance).select(
        "vertex", "lean", weight.alias("weight")
    )
    origins = weighted_df.withColumn(
        "ticket", uniform_hash("vertex", lit(0)) / col("weight")
    )
    return save(origins, weight=F.sum("weight"), lightest=F.min("weight"))


def _estimate_from_sample(
    shares: DataFrame, origins: DataFrame, rate: float
) -> StagedTable:
    """Compute the Horvitz-Thompson ``value`` and standard ``error`` for each vertex ``number``.

    Sampling gives poor estimates for vertices adjacent to the origins. To compensate, a vertex is
    credited only with the fraction of each path that precedes it, and the reverse search accounts
    for the rest (the linear scaling of Geisberger, Sanders and Schultes). The larger its
    reachability imbalance, the more weight goes to unscaled paths from the direction with more
    origins. Any such combination is unbiased.
    """
    inclusion_prob = least(rate * col("weight"), lit(1.0))
    imbalance = col("lean")
    coefficients = {
        "whole": greatest(imbalance, lit(0.0)) ** 2,
        "behind": 1 - imbalance**2,
    }
    term_pairs = [(a, b) for a in coefficients for b in coefficients]
    sums = shares.groupBy("vertex").agg(
        *[F.sum(col(a) / inclusion_prob).alias(a) for a in coefficients],
        *[
            F.sum((1 - inclusion_prob) * col(a) * col(b) / inclusion_prob**2).alias(
                a + b
            )
            for a, b in term_pairs
        ],
    )
    score = sum(coefficients[a] * col(a) for a in coefficients)
    variance = sum(
        coefficients[a] * coefficients[b] * col(a + b) for a, b in term_pairs
    )
    estimates = (
        sums.join(origins.select("vertex", "lean"), "vertex")
        .groupBy(expr("vertex DIV 2 AS number"))
        .agg(F.sum(score).alias("value"), sqrt(F.sum(variance)).alias("error"))
    )
    error_metrics = {"worst": F.max("error"), "spread": F.sum("error")}
    return save(
        estimates, largest=F.max("value"), total=F.sum("value"), **error_metrics
    )


def _path_shares(network: Network, origins: DataFrame) -> StagedTable:
    """Compute each ``vertex``'s share of shortest paths per origin, with the origin's ``weight``.

    ``whole`` counts each path in full; ``behind`` scales it by the fraction preceding the vertex.
    Shares are accumulated from the deepest BFS level back towards the origin.
    """
    levels = _levels(network, origins)
    empty_df = (
        levels[0].frame.limit(0).selectExpr(*_VISIT_KEY, "0D AS whole", "0D AS behind")
    )
    shares = [save(empty_df)]
    unscaled_sum, scaled_sum = (
        expr(f"sum(part * (1 + nvl({name}, 0)))") for name in ("whole", "behind")
    )
    for depth in range(len(levels) - 2, 0, -1):
        successor_shares = levels[depth].frame.join(
            shares[-1].frame.hint("merge"), _VISIT_KEY, "left"
        )
        level_shares = successor_shares.groupBy(
            "origin", col("previous").alias("vertex")
        ).agg(
            unscaled_sum.alias("whole"),
            (scaled_sum * depth / (depth + 1)).alias("behind"),
        )
        shares.append(save(level_shares))
    weights = origins.selectExpr("vertex AS origin", "weight")
    weighted_shares = save(
        salted_join(read_staged_tables(shares), weights, ["origin"]).drop("origin")
    )
    discard(*levels, *shares)
    return weighted_shares


def _levels(network: Network, origins: DataFrame) -> list[StagedTable]:
    """Run a breadth-first search from each origin and return the shortest-path edges by level.

    Each edge goes from ``previous`` to ``vertex``, and ``part`` is the fraction of shortest paths
    to that vertex that use it. One incoming edge per vertex stores the path count in ``ways``. No
    edge is traversed twice for the same origin. The last level is empty.
    """
    visit_window = Window.partitionBy(*_VISIT_KEY)
    total_paths = F.sum("ways").over(visit_window)
    first_predecessor = F.min("previous").over(visit_window)
    path_fraction = col("ways") / total_paths
    path_count = when(col("previous") == first_predecessor, total_paths)
    frontier = origins.selectExpr("vertex AS origin", "vertex", "1D AS ways")
    levels: list[StagedTable] = []
    while not levels or levels[-1].rows:
        edges = network.cross(frontier).filter("vertex <> origin")
        if levels:
            edges = edges.join(
                _get_relevant_visits(network, levels).hint("merge"),
                _VISIT_KEY,
                "left_anti",
            )
        level = save(
            edges.select(
                *_VISIT_KEY,
                "previous",
                path_fraction.alias("part"),
                path_count.alias("ways"),
            )
        )
        levels.append(level)
        frontier = level.frame.filter("ways IS NOT NULL").select(*_VISIT_KEY, "ways")
    return levels


def _get_relevant_visits(network: Network, levels: list[StagedTable]) -> DataFrame:
    """Return the visited (origin, vertex) pairs that the next BFS level could revisit.

    In the long tail of a search, most of the visited set can be pruned.
    """
    visited = read_staged_tables(levels).filter("ways IS NOT NULL").select(*_VISIT_KEY)
    if sum(level.rows for level in levels) <= max(ROWS_PER_TASK, 4 * levels[-1].rows):
        return visited
    frontier = levels[-1].frame.select("vertex").distinct()
    successors = save(network.cross(frontier).select("vertex").distinct())
    if successors.rows > ROWS_PER_TASK:
        return visited
    return visited.join(broadcast(successors.frame), "vertex", "left_semi")
