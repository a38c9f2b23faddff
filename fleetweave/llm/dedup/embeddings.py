"""Near-duplicate detection for embeddings, by cosine similarity within spherical k-means cells.

Each distinct vector is assigned to several of its nearest :mod:`cells`, so pairs that straddle a
cell boundary are still compared. Cells are split into blocks of bounded size, and each task
multiplies two blocks. It returns each vector's degree and a spanning forest, never the full list of
pairs. A pair that shares several cells is counted only in the lowest-numbered one.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from fleetweave.functions.hashing import uniform_hash
from fleetweave.llm.common.arrays import RaggedArray
from fleetweave.llm.common.frames import materialize
from fleetweave.llm.common.tasks import map_groups
from fleetweave.llm.dedup import groups
from fleetweave.llm.dedup.cells import (
    assign_cells,
    normalize_vectors,
    fit_centroids,
    probes_for_recall,
)
from fleetweave.storage.scratch import StagedTable, discard

_TILE_KEY = ["cell", "width", "low", "high"]


@dataclass(frozen=True)
class EmbeddingSettings:
    """Vectors that share a cell match if their cosine similarity is at least ``threshold``.

    Each vector is assigned to at least ``probes`` cells. Smaller cells separate more pairs, so the
    probe count is raised as needed to reach ``recall`` on synthetic pairs exactly at the threshold.
    Centroids are fitted in ``iterations`` steps on up to about ``sample_size`` vectors, then every
    vector is assigned. There are at most ``max_cells`` cells, and a block has about ``block_size``
    rows.
    """

    threshold: float = 0.9
    probes: int = 5
    iterations: int = 4
    sample_size: int = 2_000_000
    max_cells: int = 32_768
    block_size: int = 1_024
    recall: float = 0.95

    def cell_count(self, num_vectors: int) -> int:
        """Return the number of cells that roughly balances assignment and comparison costs."""
        return max(
            1, min(self.max_cells, round(self.probes * math.sqrt(num_vectors) / 2))
        )


def find_similar_embeddings(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` is the number of other rows it matches. ``component_id`` is the smallest ``vec_id``
    in its connected component, and ``kept`` is true if that is the row's own id. Cosine similarity
    is computed in double precision, and the threshold is inclusive.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, never
    matches. Nor do vectors of different dimensions. Duplicate rows match each other, and a null
    ``vec_id`` is used as the component id only if the component has no other id. Other columns are
    ignored, and empty input produces empty output.
    """
    rows = _with_fingerprints(vectors)
    nodes = groups.deduplicate_by_fingerprint(rows, "embedding")
    assigned = _cluster_into_cells(nodes, settings)
    compare = partial(_compare_blocks, settings.threshold)
    schema = "node bigint, links bigint, root bigint"
    matches = materialize(
        map_groups(
            _explode_block_pairs(assigned.frame, settings), _TILE_KEY, compare, schema
        )
    )

    degrees = matches.frame.groupBy("node").agg(F.sum("links").alias("links"))
    labels = groups.label_components(
        matches.frame.filter("node <> root").selectExpr("node src", "root dst")
    )
    n_links = coalesce("links", lit(0)) + col("count") - 1
    nodes_with_degrees = nodes.frame.join(degrees, "node", "left").withColumn(
        "n_links", n_links
    )
    result = groups.with_leaders(
        rows.drop("embedding"), nodes_with_degrees, labels, "n_links"
    )
    discard(nodes, assigned, matches)
    return result.fillna({"n_links": 0}).select(
        "vec_id", "n_links", *groups.membership_columns()
    )


def _with_fingerprints(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    fingerprints = {
        name: when(is_valid, xxhash64(lit(name), vector))
        for name in groups.FINGERPRINT_COLUMNS
    }
    projected = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return projected.withColumns(fingerprints).select(
        "*", groups.leader_sort_key("vec_id")
    )


def _cluster_into_cells(nodes: StagedTable, settings: EmbeddingSettings) -> StagedTable:
    dim = nodes.frame.agg(F.max(size("embedding"))).collect()[0][0] or 1
    is_sampled = (
        uniform_hash(*groups.FINGERPRINT_COLUMNS) * nodes.rows < settings.sample_size
    )
    sample = materialize(nodes.frame.filter(is_sampled).select("embedding"))
    num_cells = settings.cell_count(nodes.rows)
    centroids = fit_centroids(
        sample.frame, num_cells, dim, settings.iterations, settings.threshold
    )
    discard(sample)
    vectors = nodes.frame.select("node", "count", "embedding")
    required_probes = probes_for_recall(
        vectors, centroids, settings.threshold, settings.recall
    )
    return materialize(
        assign_cells(vectors, centroids, max(settings.probes, required_probes))
    )


def _explode_block_pairs(assigned: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Replicate each vector once per block in each of its cells."""
    members = assigned.withColumn("cell", explode("cells"))
    block_count = ceil(count("*") / settings.block_size).cast("int").alias("blocks")
    # Small enough to broadcast: one narrow row for each of at most max_cells cells.
    blocks_per_cell = broadcast(members.groupBy("cell").agg(block_count))
    paired = (
        members.join(blocks_per_cell, "cell")
        .withColumn("block", pmod(F.hash("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    )
    pair_key = {"low": least("block", "other"), "high": greatest("block", "other")}
    return paired.withColumns(pair_key | {"width": size("embedding")}).drop(
        "blocks", "other"
    )


def _compare_blocks(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each matched ``node`` with its match count (``links``) and ``root`` in this tile."""
    cell, dim, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
    nodes, row_counts, blocks = (
        tile[name].to_numpy() for name in ("node", "count", "block")
    )
    unit_vectors = normalize_vectors(tile["embedding"], dim)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    src, dst = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    src, dst = left[src], right[dst]

    cells = (
        RaggedArray.of_lists(tile["cells"])
        .values.reshape(len(nodes), -1)
        .astype(np.int32)
    )
    for probed_cells in cells.T:
        src_cells = probed_cells[src]
        shares_earlier_cell = (src_cells < cell) & (
            cells[dst] == src_cells[:, None]
        ).any(axis=1)
        src = src[~shares_earlier_cell]
        dst = dst[~shares_earlier_cell]

    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, src, row_counts[dst])
    np.add.at(degrees, dst, row_counts[src])
    roots = nodes[_find_component_roots(len(nodes), src, dst)]
    return pa.table({"node": nodes, "links": degrees, "root": roots}).filter(
        degrees > 0
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, by union-find with path compression."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
