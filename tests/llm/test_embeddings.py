"""Tests for near-duplicate embedding detection against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fleetweave.llm.dedup.embeddings import EmbeddingSettings, find_similar_embeddings
from tests.llm.support import (
    connected_components,
    records,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def embeddings(spark, rows):
    return table(spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force(rows):
    ids, vectors = zip(*rows)
    unit_vectors = l2_normalize(np.array(vectors, float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    for vec_id, neighbors, component in zip(
        ids, adjacency, connected_components(len(ids), zip(*np.nonzero(adjacency)))
    ):
        component_id = min(ids[member] for member in component)
        yield vec_id, neighbors.sum(), component_id, vec_id == component_id


def rotate_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.usefixtures("many_partitions")
def test_counts_each_edge_once_when_components_span_blocks_and_cells(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(400, 32)))
    cluster = rotate_vectors(np.repeat(base[:1], 250, axis=0), 0.985, rng)
    rotated = [
        rotate_vectors(base[1:60], 0.99, rng),
        rotate_vectors(base[60:90], 0.899, rng),
    ]
    vectors = np.vstack(
        [base, cluster, *rotated, np.repeat(base[1:2], 200, axis=0), 3 * base[90:95]]
    )
    vectors = rng.permutation(vectors)
    rows = list(enumerate(vectors.tolist()))
    result_df = find_similar_embeddings(
        embeddings(spark, rows), EmbeddingSettings(block_size=40)
    )
    assert_rows(result_df, brute_force(rows))


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(20_000, 64)))
    vectors = np.vstack([base, rotate_vectors(base[:1000], 0.9001, rng)])
    rows = records(
        find_similar_embeddings(embeddings(spark, enumerate(vectors.tolist())))
    )
    duplicates = [row for row in rows if not row["kept"]]
    assert all(row["component_id"] == row["vec_id"] - len(base) for row in duplicates)
    assert len(duplicates) >= 950


def test_recall_with_max_cell_count(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(
        rng.normal(size=(EmbeddingSettings().max_cells, 64))
    ).astype(np.float32)
    monkeypatch.setattr(
        "fleetweave.llm.dedup.embeddings.fit_centroids", lambda *_: centroids
    )
    base = l2_normalize(rng.normal(size=(1000, 64)))
    vectors = np.vstack([base, rotate_vectors(base, 0.9001, rng)])
    result_df = find_similar_embeddings(embeddings(spark, enumerate(vectors.tolist())))
    assert result_df.filter("component_id = vec_id - 1000").count() >= 930


def test_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    rows = [*enumerate(invalid + invalid, 100), (1, [1e300, 0.0]), (2, [1e-300, 0.0])]
    rows += [(None, [2.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [0.0, 1.0]), (4, [0.0, 1.0])]
    rows += [(None, [-1.0, 0.0])]
    expected = [(100 + i, 0, 100 + i, True) for i in range(12)]
    expected += [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        (3, 0, 3, True),
    ]
    expected += [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
    assert_rows(
        find_similar_embeddings(with_conflicting_columns(embeddings(spark, rows))),
        expected,
    )


def test_empty_input(spark):
    assert find_similar_embeddings(embeddings(spark, [])).count() == 0
