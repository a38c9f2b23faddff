"""Articulation points (cut vertices): machines whose removal splits their connected component.

A BFS spanning tree is built for each component. Removing a vertex detaches the subtree under each
of its children, and only non-tree edges can keep those connected: such an edge either links two
sibling subtrees, or links a subtree to the rest of the component above the removed vertex.

Each vertex stores only its ancestors 1, 2, 4, 8, ... levels up (binary lifting). Lowest common
ancestors and subtree aggregates then take a number of joins logarithmic in the tree's depth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from fleetweave.operators.skew import salted_join
from fleetweave.session import run_concurrently
from fleetweave.storage.scratch import materialize, save
from fleetweave.topology.islands import label_connected_components
from fleetweave.topology.links import (
    join_vertex_values,
    symmetrize_edges,
    to_undirected_edges,
)
from fleetweave.topology.traversal import Network, PropagationStep

_ENDPOINT_COLUMNS = ("src", "dst")


def choke_points(links: DataFrame) -> DataFrame:
    """Find cut vertices, counting the components each leaves and addresses outside the largest."""
    network = Network.of(symmetrize_edges(to_undirected_edges(links)))
    tree = _build_bfs_tree(network)
    ancestor_tables = _build_ancestor_tables(tree)
    non_tree_edges = _find_non_tree_edges(
        network.edges.filter("src < dst"), tree, ancestor_tables
    )
    subtrees, sibling_components = run_concurrently(
        links.sparkSession,
        lambda: materialize(_aggregate_subtrees(tree, non_tree_edges, ancestor_tables)),
        lambda: label_connected_components(non_tree_edges.select(*_ENDPOINT_COLUMNS)),
    )

    detached_stats = (
        subtrees.filter(col("depth") > 0)
        .join(sibling_components, "vertex", "left")
        .groupBy("root", "parent", "depth", coalesce("label", "vertex"))
        .agg(F.sum("size").alias("size"), F.min("highest_tie").alias("highest_tie"))
        .filter(col("highest_tie") >= col("depth") - 1)
        .groupBy("root", "parent")
        .agg(
            count("*").alias("loose"),
            F.sum("size").alias("freed"),
            F.max("size").alias("most"),
        )
    )
    components = subtrees.filter(col("depth") == 0).select(
        "root", (col("size") - 1).alias("rest")
    )
    root_side_size = col("rest") - col("freed")
    candidates = salted_join(detached_stats, components, ["root"]).select(
        col("parent").alias("ip"),
        (col("loose") + (root_side_size > 0).cast("int")).alias("pieces"),
        (col("rest") - greatest("most", root_side_size)).alias("cut_off"),
    )
    return candidates.filter(col("pieces") > 1)


def _build_bfs_tree(network: Network) -> DataFrame:
    """Compute each ``depth`` and ``parent``, using a max-degree ``root`` to keep the tree shallow."""
    initial_state = expr(
        "struct(-leaving rank, hash(vertex) luck, vertex AS root, 0 AS depth, vertex AS parent)"
    )

    def extend_path(state: Column) -> Column:
        return state.withField("depth", state["depth"] + 1).withField(
            "parent", col("previous")
        )

    def drop_parent(state: Column) -> Column:
        return state.dropFields("parent")

    propagation = PropagationStep(
        network, ["claim"], F.min, on_move=extend_path, measure=drop_parent
    )
    converged = propagation.settle(
        network.degrees.select("vertex", initial_state.alias("claim"))
    )
    return converged.select("vertex", "claim.root", "claim.depth", "claim.parent")


def _build_ancestor_tables(tree: DataFrame) -> list[DataFrame]:
    """Build tables where table ``k`` maps each vertex to its ``ancestor`` ``2^k`` levels up, if any."""
    ancestor_tables = []
    pairs = tree.filter("depth > 0").selectExpr("vertex", "parent AS ancestor")
    while (staged := save(pairs)).rows:
        ancestor_tables.append(staged.frame)
        hops = staged.frame.toDF("vertex", "halfway"), staged.frame.toDF(
            "halfway", "ancestor"
        )
        pairs = salted_join(*hops, ["halfway"]).drop("halfway")
    return ancestor_tables


def _find_non_tree_edges(
    edges: DataFrame, tree: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Return each non-tree edge's ``ends`` and their lowest common ancestor's depth (``fork``).

    ``src`` and ``dst`` are lifted to the two siblings directly below that ancestor.
    """
    positions = tree.select("vertex", struct("depth", "parent").alias("place"))
    # In a BFS tree, the depths of an edge's endpoints differ by at most one.
    non_tree_edges = (
        join_vertex_values(edges, positions, "place")
        .withColumn("depth", least("src_place.depth", "dst_place.depth"))
        .selectExpr(
            "array(src, dst) AS ends",
            "depth - 1 AS fork",
            *[
                f"if({side}_place.depth > depth, {side}_place.parent, {side}) {side}"
                for side in _ENDPOINT_COLUMNS
            ],
        )
        .filter("src <> dst")
    )
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        non_tree_edges = materialize(non_tree_edges)
        counts = non_tree_edges.withColumn("count", lit(1))
        for side in _ENDPOINT_COLUMNS:
            non_tree_edges = salted_join(
                non_tree_edges,
                ancestors.toDF(side, f"{side}_above"),
                [side],
                "left",
                counts,
            )
        non_tree_edges = non_tree_edges.selectExpr(
            "ends",
            f"if(src_above <> dst_above, fork - {2**level}, fork) AS fork",
            *[
                f"if(src_above <> dst_above, {side}_above, {side}) AS {side}"
                for side in _ENDPOINT_COLUMNS
            ],
        )
    return materialize(non_tree_edges)


def _aggregate_subtrees(
    tree: DataFrame, non_tree_edges: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Compute each subtree's ``size`` and the minimum ``fork`` depth of its non-tree edges."""

    def aggregate_by_vertex(partials: DataFrame) -> DataFrame:
        agg_exprs = F.sum("size").alias("size"), F.min("highest_tie").alias(
            "highest_tie"
        )
        return materialize(partials.groupBy("vertex").agg(*agg_exprs))

    vertex_stats = tree.selectExpr("vertex", "1L AS size", "depth AS highest_tie")
    subtrees = aggregate_by_vertex(
        vertex_stats.union(non_tree_edges.selectExpr("explode(ends)", "0L", "fork"))
    )
    # Each iteration doubles the number of levels that the aggregates cover.
    for ancestors in ancestor_tables:
        descendant_stats = subtrees.join(ancestors, "vertex").select(
            "ancestor", "size", "highest_tie"
        )
        subtrees = aggregate_by_vertex(subtrees.union(descendant_stats))
    return tree.join(subtrees, "vertex")
