"""Tests for suffix sorting and repeated passage removal against brute-force references."""

import os
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetweave.llm.common.arrays import RaggedArray
from fleetweave.llm.dedup.bwt import sort_suffixes
from fleetweave.llm.dedup.passages import (
    PassageSettings,
    find_repeated_passages,
    remove_repeated_passages,
)
from fleetweave.llm.dedup.segments import cut_segments
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)

BYTE_STRING = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes)
BYTE_STRINGS = st.lists(BYTE_STRING, min_size=1)


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    starts = [range(len(text) - window + 1) for text in texts]
    counts = Counter(
        text[i : i + window] for text, offsets in zip(texts, starts) for i in offsets
    )
    for (doc_id, _), text, offsets in zip(rows, texts, starts):
        removal_mask = [False] * len(text)
        for i in offsets:
            if counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = [True] * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes


def assert_equals_brute_force(docs, rows, passage_settings):
    actual = [
        (
            row["doc_id"],
            tuple(tuple(s.values()) for s in row["removed_spans"]),
            row["kept_bytes"],
        )
        for row in records(find_repeated_passages(docs, passage_settings))
    ]
    assert Counter(actual) == Counter(brute_force(rows, passage_settings.window))


@settings(deadline=None, max_examples=60)
@given(BYTE_STRINGS, st.sampled_from([3, 200, 300]), st.sampled_from([5, 64, 4096]))
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, strings, max_lcp, buffer_size
):
    scratch_dir = tmp_path_factory.mktemp("suffixes")
    collection = RaggedArray.of_binary(pa.array(strings, pa.binary()))
    actual = sort_suffixes(collection, max_lcp, scratch_dir.as_uri(), buffer_size)
    suffixes = sorted(
        (string[i:], -len(string), start + i)
        for string, start in zip(strings, collection.bounds)
        for i in range(len(string))
    )
    texts = [text for text, *_ in suffixes]
    lcp = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *texts], texts)
    ]
    assert actual.starts.tolist() == [start for *_, start in suffixes]
    assert actual.shared.tolist() == lcp
    assert not list(scratch_dir.iterdir())


def test_sorts_all_256_byte_values(tmp_path):
    collection = RaggedArray.of_binary(pa.array([bytes(range(255, -1, -1))]))
    actual = sort_suffixes(collection, 10, tmp_path.as_uri())
    assert actual.starts.tolist() == list(range(255, -1, -1))


@settings(deadline=None, max_examples=200)
@given(BYTE_STRINGS, st.sampled_from([(4, 1), (6, 2), (6, 6), (12, 9)]))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    strings, lengths
):
    window, anchor_bytes = lengths
    text_ids = list(range(len(strings)))
    batch = pa.record_batch(
        {"text_hash": text_ids, "text_salt": text_ids, "data": strings}
    )
    positions, anchors = [], {}
    for segment in cut_segments(window, anchor_bytes, batch).to_pylist():
        text_id, start = segment["text_hash"], segment["start"]
        starts = range(start, start + segment["length"] - window + 1)
        windows = [strings[text_id][i : i + window] for i in starts]
        positions += [(text_id, i) for i in starts]
        assert {anchors.setdefault(w, segment["anchor"]) for w in windows} == {
            segment["anchor"]
        }
        assert segment["periodic"] or len(set(windows)) == len(windows)
    assert positions == [
        (n, i) for n in text_ids for i in range(len(strings[n]) - window + 1)
    ]


def test_default_window_on_injected_duplicates_and_edge_cases(spark):
    passage = generate_text("passage", 60)
    letters = generate_text("edge", 200).replace(" ", "")
    rows = [
        *[
            (i, f"{generate_text(i)} {passage} {generate_text(-i, 30)}")
            for i in range(1, 5)
        ],
        (10, f"1{letters[:199]}2"),
        (11, f"3{letters[:199]}4"),
        (12, f"1{letters[300:500]}2"),
        (13, f"3{letters[300:500]}4"),
        (14, "x" * 200),
        (15, "y" * 201),
        (16, f"{generate_text(16)} {'ab ' * 90}{generate_text(17)}"),
        (17, f"{generate_text(18, 50)} | {generate_text(18, 50)}"),
        (18, letters[600:750]),
        (19, letters[750:900]),
        (20, letters[600:900]),
        (21, "z" * 50_000),
        *edge_case_documents(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_equals_brute_force(docs, rows, PassageSettings())


@pytest.mark.usefixtures("many_partitions")
def test_splits_skewed_anchors_without_losing_matches(spark):
    rng = random.Random(1)
    noise = ["".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(400)]
    rows = [(i, f"{noise[i]}a quoted line of text{noise[-i]}") for i in range(200)]
    passage_settings = PassageSettings(window=24, collection_bytes=500, crowd=3)
    assert_equals_brute_force(documents(spark, rows), rows, passage_settings)


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    shared = generate_text("shared", 60)
    # é and è share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = [
        (1, f"A{shared}é one"),
        (2, f"B{shared}è two"),
        (3, shared),
        (4, None),
        (5, "short"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeated_passages(docs)
    assert deduplicated_df.columns == docs.columns
    assert {
        (row["doc_id"], row["text"], row["spans"]) for row in records(deduplicated_df)
    } == {
        (1, "A one", "mine"),
        (2, "B two", "mine"),
        (4, None, "mine"),
        (5, "short", "mine"),
    }


def test_empty_input(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0
