"""Spherical k-means: partition vectors into cells (clusters) by cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from fleetweave.llm.common.arrays import RaggedArray
from fleetweave.llm.common.tasks import Batches, map_partitions

_DOT_PRODUCTS_PER_SLICE = 1 << 22
_TRIAL_PAIRS = 2_000


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors into float64 rows, zero-padded to ``dim``."""
    ragged = RaggedArray.of_lists(vectors)
    matrix = np.zeros((len(ragged), dim))
    matrix[np.arange(dim) < ragged.lengths[:, None]] = ragged.values
    # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centroids(
    sample: DataFrame, num_cells: int, dim: int, iterations: int, merge_threshold: float
) -> np.ndarray:
    """Fit up to ``num_cells`` unit centroids to the ``embedding`` column with Lloyd's algorithm.

    Initial centroids are sampled by hash. Executors sum the vectors in each cell, so only centroids
    are collected to the driver. An empty cell keeps its previous centroid. Centroids with a cosine
    similarity of at least ``merge_threshold`` are merged, to avoid splitting a large group of
    near-duplicates across many cells.
    """
    vectors = sample.select("embedding")
    seeds = (
        vectors.orderBy(xxhash64("embedding", lit("seed"))).limit(num_cells).toArrow()
    )
    centroids = normalize_vectors(seeds["embedding"], dim).astype(np.float32)
    for _ in range(iterations):
        centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)
        sums = map_partitions(
            vectors,
            partial(_sum_vectors_by_cell, centroids_bc),
            "place bigint, sum double",
        )
        flat_indices, values = sums.groupBy("place").agg(F.sum("sum")).toArrow().columns
        centroids_bc.unpersist()
        totals = np.zeros_like(centroids)
        totals.flat[flat_indices.to_numpy()] = values.to_numpy()
        norms = np.linalg.norm(totals, axis=1, keepdims=True)
        centroids = np.divide(totals, norms, out=centroids.copy(), where=norms > 0)
        centroids = _deduplicate_centroids(centroids, merge_threshold)
    return centroids


def probes_for_recall(
    vectors: DataFrame, centroids: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate the fewest probes per vector to reach ``recall`` on pairs at similarity ``cosine``.

    Recall is the fraction of synthetic pairs that share a cell. Each pair is an ``embedding``
    sampled by hash and a copy of it rotated towards another sample. The estimate therefore reflects
    the data's distribution without requiring it to contain near-duplicates.
    """
    shuffled = vectors.select("embedding").orderBy(xxhash64("embedding", lit("trial")))
    anchors = normalize_vectors(
        shuffled.limit(_TRIAL_PAIRS).toArrow()["embedding"], centroids.shape[1]
    )
    targets = np.roll(anchors, 1, axis=0)
    orthogonal = targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    norms = np.linalg.norm(orthogonal, axis=1)
    is_valid = norms > 1e-9
    if not is_valid.any() or not len(centroids):
        return 1
    anchors = anchors[is_valid]
    orthogonal = orthogonal[is_valid] / norms[is_valid, None]
    pairs = np.stack(
        [anchors, cosine * anchors + np.sqrt(max(0, 1 - cosine**2)) * orthogonal]
    )
    required_probes = []
    slice_rows = _DOT_PRODUCTS_PER_SLICE // (2 * len(centroids)) + 1
    for start in range(0, len(anchors), slice_rows):
        order = np.argsort(
            -pairs[:, start : start + slice_rows].astype(np.float32) @ centroids.T
        )
        ranks = np.empty_like(order)
        np.put_along_axis(ranks, order, np.arange(1, len(centroids) + 1), axis=2)
        required_probes.extend(ranks.max(axis=0).min(axis=1))
    return int(np.quantile(required_probes, recall, method="higher"))


def assign_cells(
    vectors: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Add ``cells``, the indices of the ``num_probes`` centroids nearest to each ``embedding``."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def append_cells(batches: Batches) -> Batches:
        for batch, _, cosines in _iter_centroid_cosines(centroids_bc.value, batches):
            k = min(num_probes, cosines.shape[1])
            nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
            cells = RaggedArray.of_lengths(nearest.ravel(), np.full(len(nearest), k))
            yield batch.append_column("cells", cells.to_lists())

    return map_partitions(
        vectors, append_cells, f"{vectors.schema.toDDL()}, cells array<bigint>"
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to any earlier centroid is at least ``threshold``."""
    is_duplicate = np.zeros(len(centroids), bool)
    slice_rows = _DOT_PRODUCTS_PER_SLICE // max(1, len(centroids)) + 1
    for start in range(0, len(centroids), slice_rows):
        is_similar = (
            centroids[start : start + slice_rows] @ centroids[: start + slice_rows].T
            >= threshold
        )
        is_duplicate[start : start + slice_rows] = np.tril(is_similar, start - 1).any(
            axis=1
        )
    return centroids[~is_duplicate]


def _sum_vectors_by_cell(centroids: Broadcast[np.ndarray], batches: Batches) -> Batches:
    sums = np.zeros(centroids.value.shape)
    for _, unit_vectors, cosines in _iter_centroid_cosines(centroids.value, batches):
        np.add.at(sums, cosines.argmax(axis=1), unit_vectors)
    flat_indices = np.flatnonzero(sums)
    yield pa.record_batch({"place": flat_indices, "sum": sums.flat[flat_indices]})


def _iter_centroid_cosines(
    centroids: np.ndarray, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with their unit vectors and cosine similarities to every centroid."""
    slice_rows = max(1, _DOT_PRODUCTS_PER_SLICE // max(centroids.shape))
    for batch in batches:
        for start in range(0, batch.num_rows, slice_rows):
            batch_slice = batch.slice(start, slice_rows)
            unit_vectors = normalize_vectors(
                batch_slice["embedding"], centroids.shape[1]
            )
            yield batch_slice, unit_vectors, unit_vectors.astype(
                np.float32
            ) @ centroids.T
