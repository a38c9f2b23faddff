"""Tests for tokenization, packing and token files, using reference tokenizers and round trips."""

import functools
import heapq
import itertools
import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from fleetweave.llm.common.arrays import RaggedArray
from fleetweave.llm.tokens.huffman import HuffmanCode
from fleetweave.llm.tokens.packing import best_two_fit, pack_documents
from fleetweave.llm.tokens.store import read_token_files, write_token_files
from fleetweave.llm.tokens.tokenizer import CachingTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_CHARS = [*"asStlZ19 \n\t\r'.,<|=_\x00\x1c\x7f\x85\xa0éàÀΣİ̸́   　中😀"]


@functools.cache
def library(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.cache
def forgetful(name):
    return CachingTokenizer(
        Path(resolve_tokenizer_path(name)).read_text(), remembered_bytes=3000
    )


def reference_token_ids(name, text, eos_id):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text(st.sampled_from(EDGE_CASE_CHARS), max_size=30) | st.text(), min_size=1
    )
)
def test_caching_tokenizer_matches_reference(name, texts):
    actual = forgetful(name).encode(RaggedArray.of_binary(pa.array(texts)))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(name, text, 0)[:-1] for text in texts
    ]


def test_encodes_whole_texts_when_tokenizer_does_not_support_splitting():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer.add_prefix_space = True
    actual = CachingTokenizer(tokenizer.to_str()).encode(
        RaggedArray.of_binary(pa.array(["a,b\nc"]))
    )
    assert (
        actual.values.tolist()
        == tokenizer.encode("a,b\nc", add_special_tokens=False).ids
    )


def test_replaces_shortest_item_with_better_fitting_pair():
    # Greedy packing alone gives 5+4, 3+3+3 and 2.
    lengths = [5, 4, 3, 3, 3, 2]
    bins = [
        sorted(lengths[item] for item in items) for items in best_two_fit(lengths, 10)
    ]
    assert bins == [[2, 3, 5], [3, 3, 4]]


@given(st.lists(st.integers(1, 30), max_size=30))
def test_no_bin_overflows_or_could_be_improved_by_a_later_pair(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(itertools.chain(*bins)) == list(range(len(lengths)))
    sizes = [[lengths[item] for item in items] for items in bins]
    for bin_index, item_sizes in enumerate(sizes):
        free_space, shortest = 30 - sum(item_sizes), min(item_sizes)
        pairs = itertools.combinations(itertools.chain(*sizes[bin_index + 1 :]), 2)
        assert free_space >= 0
        assert not any(shortest < a + b <= shortest + free_space for a, b in pairs)


def test_packs_every_token_exactly_once_with_high_utilization(spark):
    rows = [
        (i, generate_text(i, random.Random(i).randint(1, 150))) for i in range(300)
    ] + edge_case_documents()
    rows += [(1000, "a " * 255), (1001, "a " * 256)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packing = pack_documents(
        docs_df, resolve_tokenizer_path(WORD_BPE), 1, capacity=256, shard_pieces=300
    )
    sequences = {row["sequence_id"]: row["ids"] for row in records(packing.sequences)}

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(records(packing.placements), key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
        ids = sequences[row["sequence_id"]][row["offset"] :][: row["length"]]
        assert row["ids_crc32"] == crc32(ids)
        actual[row["doc_id"], row["piece"], row["start"], tuple(ids)] += 1
    tokenized = [
        (doc_id, reference_token_ids(WORD_BPE, text, 1)) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, start // 256, start, tuple(ids[start : start + 256]))
        for doc_id, ids in tokenized
        for start in range(0, len(ids), 256)
    )
    assert sequence_lengths == {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    }
    assert max(sequence_lengths.values()) == 256
    assert len(sequences) <= 1.01 * math.ceil(sum(sequence_lengths.values()) / 256) + 3


def test_packing_handles_empty_input(spark):
    packing = pack_documents(documents(spark, []), resolve_tokenizer_path(WORD_BPE), 1)
    assert packing.placements.count() == packing.sequences.count() == 0


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7), st.integers(3, 6))
def test_length_limited_codes_are_optimal(counts, max_bits):
    lengths = HuffmanCode.for_counts(np.array(counts), max_bits, 4).lengths.astype(int)
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    feasible = [
        candidate
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    ]
    assert lengths.max() <= max_bits
    assert sum(2.0**-lengths) == 1
    assert lengths @ counts == min(
        np.dot(c, sorted(counts, reverse=True)) for c in feasible
    )


def test_loose_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 500, 300)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert HuffmanCode.for_counts(counts, 20, 4).lengths @ counts == cost


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode.for_counts(np.array([1, 8, 0, 4, 1]), 8, block_size=2)
    encoded = code.encode(RaggedArray.of_lengths(np.array([1, 3, 0, 4, 1]), [5]))
    assert encoded.payloads.values.tolist() == [0b0_10_110_11, 0b1_0_000000]
    assert encoded.checkpoints.values.tolist() == [0, 3, 9]
    second_block = code.decode_blocks(
        encoded.payloads.values, np.array([3]), np.array([2])
    )
    assert second_block.values.tolist() == [0, 4]


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError, match="at most 2 bits"):
        HuffmanCode.for_counts(np.ones(5, int), 2, 4)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 40), min_size=1, max_size=90), min_size=1),
    st.booleans(),
)
def test_encode_decode_round_trip(docs, skewed):
    ids = RaggedArray.of_lengths(np.concatenate(docs), [len(doc) for doc in docs])
    counts = 2 ** np.arange(41) if skewed else np.bincount(ids.values)
    code = HuffmanCode.for_counts(counts, 17, block_size=7)
    assert [doc.tolist() for doc in code.decode(code.encode(ids))] == docs


def test_token_files_round_trip_all_documents_in_id_order(spark, tmp_path):
    rows = [(i * 7 % 101, generate_text(i)) for i in range(100)] + edge_case_documents()
    docs_df = with_conflicting_columns(documents(spark, rows))
    path = str(tmp_path / "token files")
    write_token_files(
        docs_df, path, resolve_tokenizer_path(BYTE_BPE), 0, shard_tokens=15_000
    )
    actual = sorted(
        records(read_token_files(spark, path)), key=lambda row: row["start"]
    )

    expected = Counter(
        (doc_id, tuple(reference_token_ids(BYTE_BPE, text, 0))) for doc_id, text in rows
    )
    assert Counter((row["doc_id"], tuple(row["ids"])) for row in actual) == expected
    doc_ids = [row["doc_id"] for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    lengths = [len(row["ids"]) for row in actual]
    assert [row["n_tokens"] for row in actual] == lengths
    assert [row["start"] for row in actual] == [0, *itertools.accumulate(lengths[:-1])]
    assert all(row["ids_crc32"] == crc32(row["ids"]) for row in actual)
    shards = list(tmp_path.rglob("*.huff"))
    assert len(shards) > 3
    assert sum(shard.stat().st_size for shard in shards) < 1.2 * sum(lengths)


def test_detects_truncated_file_and_overwrites_previous_version(spark, tmp_path):
    path = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    write_token_files(documents(spark, [(1, None)]), path, tokenizer_path, 0)
    assert [row["ids"] for row in records(read_token_files(spark, path))] == [[0]]
    (shard,) = tmp_path.rglob("*.huff")
    shard.write_bytes(shard.read_bytes()[:-3])  # Deliberately corrupted for the test.
    with pytest.raises(PythonException, match="not a complete token file"):
        read_token_files(spark, path).collect()
    write_token_files(documents(spark, []), path, tokenizer_path, 0)
    assert read_token_files(spark, path).count() == 0
