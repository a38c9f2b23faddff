"""Tests for MinHash near-duplicate detection against brute-force Jaccard similarity."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetweave.llm.common.arrays import RaggedArray
from fleetweave.llm.dedup.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from fleetweave.llm.dedup.shingles import (
    estimate_similarity,
    build_shingle_sets,
    build_sketch_matrix,
)
from tests.llm.support import (
    connected_components,
    documents,
    edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    for (doc_id, _), shingle_set, component in zip(
        rows, shingle_sets, connected_components(len(rows), edges)
    ):
        component_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingle_set), component_id, doc_id == component_id


def mutate_text(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=40), min_size=2, max_size=5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashed = [set(values.tolist()) for values in build_shingle_sets(pa.array(texts), 5)]
    raw = [shingles(text) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@given(st.lists(st.sets(st.integers(-20, 20), min_size=1), min_size=2, max_size=5))
def test_similarity_matches_bottom_k_jaccard_estimate(sets):
    ragged = RaggedArray.of_lengths(
        np.concatenate([sorted(s) for s in sets]), list(map(len, sets))
    )
    sketches = build_sketch_matrix(ragged, 8)
    samples = [set(sorted(sets[0] | other)[:8]) for other in sets]
    expected = [
        len(sample & sets[0] & other) / len(sample)
        for sample, other in zip(samples, sets)
    ]
    assert estimate_similarity(sketches[0], sketches).tolist() == expected


def test_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    rows = [
        # Sharing 75 of 100 shingles is a match, 74 is not; same for sets far larger than a sketch.
        *[(1, numbered_words("a", 0, 104)), (2, numbered_words("a", 0, 79))],
        *[(3, numbered_words("b", 0, 104)), (4, numbered_words("b", 0, 78))],
        *[(5, numbered_words("c", 0, 4004)), (6, numbered_words("c", 0, 3004))],
        *[(7, numbered_words("d", 0, 4004)), (8, numbered_words("d", 0, 3003))],
        *[
            (40 - step, numbered_words("chain", 20 * step, 20 * step + 200))
            for step in range(25)
        ],
        *[
            (50, "Two  Words"),
            (51, "two\nwords "),
            (52, "two words more"),
            (53, "É"),
            (54, "é"),
        ],
        (55, generate_text("no id")),
        (56, mutate_text(generate_text("long", 30_000), 300, 1)),
        *edge_case_documents(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows(find_near_duplicates(docs), brute_force(rows))


@pytest.mark.usefixtures("many_partitions")
def test_components_spanning_many_blocks_match_brute_force(spark):
    dense = generate_text("dense", 200)
    sparse = generate_text("loose", 150)
    passage = generate_text("passage", 90)
    texts = [
        *[mutate_text(dense, 1, seed) for seed in range(150)],
        *[mutate_text(dense, 6, seed) for seed in range(200, 230)],
        *[mutate_text(sparse, 3, seed) for seed in range(80)],
        *[f"{generate_text(seed, 5 + seed % 30)} {passage}" for seed in range(90)],
        *[dense] * 200,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), MinHashSettings(block_texts=12)
    )
    assert_rows(result_df, brute_force(rows))


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, mutate_text(text, 2, 0)),
        (2, mutate_text(text, 2, 1)),
        (None, text),
        (4, None),
    ]
    rows += [(5, ""), (6, generate_text(2)), (6, generate_text(2))]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == Counter(
        [2, 4, 5, 6]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
