"""Tests for language identification: Viterbi optimality and accuracy on held-out synthetic text."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetweave.llm.common.arrays import RaggedArray
from fleetweave.llm.filters.language import (
    identify_languages,
    train_language_profiles,
    viterbi,
)
from fleetweave.llm.filters.scripts import Words
from tests.llm.support import (
    SYLLABLES,
    documents,
    edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)

SCORE_ROWS = st.lists(st.integers(-9, 0), min_size=3, max_size=3)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 80, lang), lang) for lang in SYLLABLES for i in range(40)
    ]
    rows += [
        (100, generate_text(100), "en"),
        (101, None, "xx"),
        (None, generate_text(102, lang="de"), None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    return train_language_profiles(docs, documents_per_language=30)


def predict_languages(spark, profiles, texts):
    rows = records(identify_languages(documents(spark, enumerate(texts)), profiles))
    return sorted(rows, key=lambda row: row["doc_id"])


@settings(deadline=None)
@given(
    st.lists(st.lists(SCORE_ROWS, max_size=5), min_size=1, max_size=4),
    st.integers(0, 12),
)
def test_viterbi_finds_optimal_path_for_each_sequence(sequences, penalty):
    def score_path(rows, path):
        switches = sum(a != b for a, b in itertools.pairwise(path))
        return sum(row[label] for row, label in zip(rows, path)) - penalty * switches

    values = np.array(sum(sequences, []), np.float32).reshape(-1, 3)
    scores = RaggedArray.of_lengths(values, [len(rows) for rows in sequences])
    for rows, path in zip(
        sequences, RaggedArray(viterbi(scores, penalty), scores.bounds)
    ):
        all_paths = itertools.product(range(3), repeat=len(rows))
        assert score_path(rows, path) == max(
            score_path(rows, candidate) for candidate in all_paths
        )


def test_words_split_on_script_change_and_keep_combining_marks():
    text = "Café, abcабв 12 ́ हिन्दी"
    words = Words.of(pa.array([text]))
    actual = [text[start - 1 : end - 1] for start, end in zip(words.starts, words.ends)]
    assert actual == ["Café", "abc", "абв", "हिन्दी"]


def test_accuracy_on_short_held_out_texts(spark, profiles):
    cases = [
        (generate_text(-i, 6, lang).upper(), lang)
        for lang in SYLLABLES
        for i in range(1, 50)
    ]
    rows = predict_languages(spark, profiles, [text for text, _ in cases])
    assert profiles.languages[0] == "en" and set(profiles.languages) == set(SYLLABLES)
    assert (
        np.mean([row["lang_pred"] == lang for row, (_, lang) in zip(rows, cases)])
        > 0.98
    )


def test_segments_mixed_text_but_ignores_isolated_same_script_word(spark, profiles):
    parts = [
        (generate_text(-1, 60, "de"), "de"),
        (generate_text(-2, 20), "en"),
        (generate_text(-3, 20, "uk"), "uk"),
    ]
    text = "\n".join(part for part, _ in parts)
    same_script, foreign_script = (
        f"{generate_text(-4, 20)} {w} {generate_text(-5, 20)}"
        for w in ("ungkeit", "και")
    )
    mixed, *others = predict_languages(
        spark, profiles, [text, same_script, foreign_script]
    )
    spans = [
        (text[span["start"] : span["end"]], span["lang"]) for span in mixed["spans"]
    ]
    assert spans == [(part.rstrip("."), lang) for part, lang in parts]
    assert (mixed["lang_pred"], mixed["score"]) == ("de", pytest.approx(0.6))
    languages = [[span["lang"] for span in row["spans"]] for row in others]
    assert languages == [["en"], ["en", "el", "en"]]


def test_texts_without_letters_or_in_an_unknown_script(spark, profiles):
    *no_letters, unknown = predict_languages(
        spark, profiles, [None, "", "12 ?! 😀 ́", "中文"]
    )
    assert all(
        (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
        for row in no_letters
    )
    assert (unknown["lang_pred"], unknown["score"]) == ("en", pytest.approx(1 / 6))


def test_edge_case_rows_and_empty_input(spark, profiles):
    docs = with_conflicting_columns(documents(spark, edge_case_documents()))
    rows = records(identify_languages(docs, profiles))
    assert len(rows) == len(edge_case_documents()) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert [row["lang_pred"] for row in rows if row["doc_id"] in (903, 2**62)] == [
        "en"
    ] * 3
    untrained = train_language_profiles(documents(spark, []))
    assert {
        row["lang_pred"] for row in records(identify_languages(docs, untrained))
    } == {"und"}
    assert identify_languages(documents(spark, []), profiles).count() == 0
