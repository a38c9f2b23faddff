"""Community detection for migration groups: many dependencies within groups, few between them."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import StagedTable, discard, materialize, save
from fleetweave.topology.islands import label_connected_components
from fleetweave.topology.links import (
    join_vertex_values,
    symmetrize_edges,
    contract_edges,
    degrees,
    canonicalize_labels,
    relabel,
    to_undirected_edges,
)
from fleetweave.topology.traversal import STEPS_PER_WRITE, Network

SHARED_DEGREE_THRESHOLD = 50

# Below this relative gain per label propagation pass, continuing on the contracted graph is faster.
_MIN_PASS_IMPROVEMENT = 0.1
# A community merges with one partner per round. Candidate queues longer than this merge in bulk.
_MAX_MERGE_QUEUE_LENGTH = 8


def move_groups(
    links: DataFrame, degree_threshold: int = SHARED_DEGREE_THRESHOLD
) -> DataFrame:
    """Assign each address to an internally connected group, identified by its smallest address.

    An address with more than ``degree_threshold`` neighbours is marked as shared and has no group.
    """
    edges = materialize(to_undirected_edges(links))
    is_shared = (col("degree") > degree_threshold).alias("is_shared")
    addresses = materialize(degrees(edges).select("vertex", is_shared))
    non_shared_edges = join_vertex_values(
        edges, addresses.filter("NOT is_shared"), "is_shared"
    ).select("src", "dst")
    internal_edges = join_vertex_values(
        non_shared_edges, detect_communities(non_shared_edges), "label"
    ).filter("src_label = dst_label")
    groups = canonicalize_labels(
        label_connected_components(internal_edges.select("src", "dst"))
    )
    group_id = when(~col("is_shared"), coalesce("label", "vertex"))
    return addresses.join(groups, "vertex", "left").select(
        col("vertex").alias("ip"), "is_shared", group_id.alias("group_id")
    )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``vertex`` of an undirected graph a community ``label``, optimizing modularity.

    Communities start as singletons. Label propagation weights each edge by the modularity gain of
    merging its endpoints, and communities with the same label are merged. Once propagation
    over-merges, only greedy merges with a guaranteed gain are made, until no merge of two
    communities would increase modularity. The original vertices are relabelled once, at the end.
    """
    weighted_edges = save(symmetrize_edges(edges).withColumn("weight", lit(1.0)))
    total = float(max(weighted_edges.rows, 1))
    communities = _compute_community_volumes(weighted_edges.frame, total)
    levels = [_init_singleton_labels(communities.frame)]
    while True:
        cross_edges = join_vertex_values(
            weighted_edges.frame.filter("src <> dst"), communities.frame, "volume"
        )
        gain_network = Network.of(
            cross_edges.filter(_modularity_gain(total) > 0).withColumn(
                "weight", _modularity_gain(total)
            )
        )
        if not gain_network.edge_count:
            break
        proposed_labels = _vote(gain_network)
        merges = save(
            relabel(
                _init_singleton_labels(communities.frame),
                proposed_labels.frame.select("vertex", "label"),
            )
        )
        contracted = contract_edges(weighted_edges.frame, merges.frame).groupBy(
            "src", "dst"
        )
        merged_edges = save(contracted.agg(F.sum("weight").alias("weight")))
        merged_communities = _compute_community_volumes(merged_edges.frame, total)
        if (
            merged_communities.metrics["modularity"]
            <= communities.metrics["modularity"]
        ):
            discard(proposed_labels, merges, merged_edges, merged_communities)
            levels += _iter_greedy_merges(cross_edges, total)
            break
        discard(proposed_labels, weighted_edges)
        weighted_edges = merged_edges
        communities = merged_communities
        levels.append(merges.frame)
    return reduce(
        lambda coarse, fine: materialize(relabel(fine, coarse)), reversed(levels)
    )


def _modularity_gain(total: float) -> Column:
    """Return a score proportional to the modularity gain of merging an edge's endpoints."""
    return col("weight") * total - col("src_volume") * col("dst_volume")


def _init_singleton_labels(vertices: DataFrame) -> DataFrame:
    return vertices.select("vertex", col("vertex").alias("label"))


def _compute_community_volumes(edges: DataFrame, total: float) -> StagedTable:
    """Compute each community's ``volume`` (total degree) and the overall ``modularity`` metric."""
    communities = edges.groupBy(col("src").alias("vertex")).agg(
        F.sum("weight").alias("volume"), expr("sum(if(src = dst, weight, 0)) AS inside")
    )
    return save(
        communities,
        modularity=F.sum(col("inside") / total - (col("volume") / total) ** 2),
    )


def _vote(network: Network) -> StagedTable:
    """Run label propagation: each vertex repeatedly adopts its neighbours' highest-gain label.

    Only half of the vertices update per iteration; otherwise neighbours would swap labels forever.
    """
    labels = _init_singleton_labels(network.vertices)
    best = None
    best_label = max_by("label", struct("gain", xxhash64("label"))).alias("label")
    for iteration in count():
        should_update = (xxhash64("vertex", lit(str(iteration // 2))) < 0) == lit(
            iteration % 2 == 0
        )
        labels = (
            network.step(labels.select("vertex", "label", lit(True).alias("active")))
            .groupBy("vertex", "label")
            .agg(F.sum("weight").alias("gain"), bool_and("moved").alias("foreign"))
            .filter(should_update | ~col("foreign"))
            .groupBy("vertex")
            .agg(best_label, coalesce(F.max("gain"), lit(0.0)).alias("gain"))
        )
        if (iteration + 1) % STEPS_PER_WRITE == 0:
            staged = save(labels, gain=F.sum("gain"))
            if best:
                discard(best)
                if (
                    staged.metrics["gain"]
                    <= (1 + _MIN_PASS_IMPROVEMENT) * best.metrics["gain"]
                ):
                    return staged
            labels, best = staged.frame, staged


def _iter_greedy_merges(cross_edges: DataFrame, total: float) -> Iterator[DataFrame]:
    """Yield, for each round, the new ``label`` of every community that can still gain by merging.

    The gain with a merged community is the sum of the gains with its parts. A community with no
    positive-gain merge will therefore never have one, and is pruned along with its edges.
    """
    edges = save(cross_edges)
    while (choices := _select_merge_targets(edges.frame, total)).rows:
        merges = choices.frame
        if choices.metrics["queue"] > _MAX_MERGE_QUEUE_LENGTH:
            merges = materialize(_merge_queued_candidates(merges, total))
        yield merges.select("vertex", "group.label")
        contracted = (
            join_vertex_values(edges.frame, merges, "group")
            .select("src_group.*", "dst_group.*", "weight")
            .toDF("src", "src_volume", "dst", "dst_volume", "weight")
            .filter("src <> dst")
            .groupBy("src", "src_volume", "dst", "dst_volume")
        )
        previous_edges = edges
        edges = save(contracted.agg(F.sum("weight").alias("weight")))
        discard(previous_edges)


def _select_merge_targets(edges: DataFrame, total: float) -> StagedTable:
    """Select each vertex's merge target (``favourite``) and pair mutual choices into a ``group``.

    The best edge overall always forms a pair. ``queue`` counts the unpaired vertices per target.
    """
    endpoints = least("src", "dst"), greatest("src", "dst")
    sort_key = struct(_modularity_gain(total), xxhash64(*endpoints))
    best_edge = max_by(
        struct("dst", "weight", "src_volume", "dst_volume"), sort_key
    ).alias("best")
    choices = (
        edges.filter(_modularity_gain(total) > 0)
        .groupBy("src")
        .agg(best_edge)
        .select("src", "best.*")
        .withColumn("paired", F.count("*").over(Window.partitionBy(*endpoints)) == 2)
        .selectExpr(
            "src AS vertex",
            "dst AS favourite",
            "src_volume AS volume",
            "weight",
            "paired",
            "count_if(NOT paired) OVER (PARTITION BY dst) AS queue",
            """struct(
                if(paired, least(src, dst), src) AS label,
                src_volume + if(paired, dst_volume, 0) AS volume
            ) AS `group`""",
        )
    )
    return save(choices, queue=F.max("queue"))


def _merge_queued_candidates(choices: DataFrame, total: float) -> DataFrame:
    """Merge long queues into their target's pair, in volume/weight order, while gain is positive."""
    pairs = choices.filter("paired").select("vertex", "group").toDF("favourite", "pair")
    candidates = choices.filter(
        ~col("paired") & (col("queue") > _MAX_MERGE_QUEUE_LENGTH)
    )
    volume, weight = col("volume"), col("weight")
    queue_window = Window.partitionBy("pair.label").orderBy(volume / weight, "vertex")
    accepted = (
        salted_join(candidates, pairs, ["favourite"])
        .withColumn(
            "ahead", col("pair.volume") + F.sum(volume).over(queue_window) - volume
        )
        .filter(weight * total > volume * col("ahead"))
        .select("vertex", "pair")
    )
    labelled = choices.join(accepted, "vertex", "left").select(
        "vertex", "volume", coalesce("pair.label", "group.label").alias("label")
    )
    merged = labelled.withColumn(
        "volume", F.sum(volume).over(Window.partitionBy("label"))
    )
    return merged.select("vertex", struct("label", "volume").alias("group"))
