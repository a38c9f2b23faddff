"""Tests for quality rules using a pure Python reference and synthetic low-quality text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fleetweave.llm.filters.measures import jensen_shannon_distance
from fleetweave.llm.filters.quality import (
    ReferenceDistributions,
    assess_quality,
    filter_quality,
    fit_reference_distributions,
)
from tests.llm.support import (
    FUNCTION_WORDS,
    documents,
    edge_case_documents,
    physical_plan,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN = [
    (100 * lang_index + i, generate_text(i, 50 + 12 * i, lang), lang)
    for lang_index, lang in enumerate(["en", "de", "ru"], 1)
    for i in range(40)
]


def base_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_reference_distributions(documents(spark, CLEAN))


def test_base_counts_match_python_reference(spark):
    rng = random.Random(0)
    unique_words = [f"w{number}" for number in range(200)]
    fragments = ["a ", "b ", "é😀 ", "A\n", "\n", " \r\n", "#|\t", "\xa0"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for i in range(200)
    ]
    rows += [(300 + size, " ".join(unique_words[:size])) for size in (1, 2, 3, 49, 50)]
    rows += [
        (400 + size, " ".join(unique_words[:size] + unique_words[:25]))
        for size in (74, 75)
    ]
    rows += [(500, "x x x x"), *edge_case_documents()]
    scored_df = assess_quality(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        scored_df.select(*BASE_COLUMNS, "base_failed"),
        [base_counts(*row) for row in rows],
    )
    assert (
        scored_df.filter("kept = base_failed").count() == 0
    ), "no references, so only base rules"


def test_jensen_shannon_distance_matches_definition(spark):
    def distance(counts, probabilities):
        return jensen_shannon_distance(lit(counts), lit(probabilities))

    cases = [
        distance([2, 6], [0.25, 0.75]),
        distance([3, 0], [0, 1]),
        distance([5, 0], [0.5, 0.5]),
    ]
    divergence = (
        math.log2(1 / 0.75) + 0.5 * math.log2(0.5 / 0.75) + 0.5 * math.log2(0.5 / 0.25)
    ) / 2
    assert list(spark.range(1).select(*cases).first()) == pytest.approx(
        [0, 1, math.sqrt(divergence)]
    )


def test_references_contain_common_word_frequencies_per_language(references):
    assert references.words.keys() == references.classes.keys() == {"en", "de", "ru"}
    for lang, frequencies in references.words.items():
        counts = Counter(
            " ".join(text for _, text, doc_lang in CLEAN if doc_lang == lang).split()
        )
        assert frequencies.keys() >= set(FUNCTION_WORDS[lang].split())
        assert frequencies == {
            word: counts[word] / counts.total() for word in frequencies
        }
        assert sum(references.classes[lang]) == pytest.approx(1)


def test_drops_low_quality_text_and_keeps_clean_text_with_any_language_label(spark):
    words = generate_text("junk", 300).split()
    # Synthetic text, deliberately corrupted.
    bad_texts = [
        " ".join(f"{word}$$$" for word in words),
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words if len(word) > 4),
        " ".join(str(number**3) for number in range(300)),
    ]
    mislabeled = [
        (20 + i, generate_text(i, 400, "de"), lang)
        for i, lang in enumerate(["en", None, "xx"])
    ]
    clean_rows = [*CLEAN, *mislabeled, CLEAN[0]]
    rows = [
        *clean_rows,
        *[(i, text, "en") for i, text in enumerate(bad_texts)],
        (30, None, "en"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "lang", "kept"),
        [(*row, "mine") for row in clean_rows],
    )
    assert_rows(
        assess_quality(docs).filter("kept").select("doc_id"),
        [row[:1] for row in clean_rows],
    )


def test_rejects_lists_without_common_words_at_or_above_min_length(spark):
    common_words = [f"common{letter}" for letter in "abcdefghijklmnop"]
    distributions = ReferenceDistributions(
        {}, {"en": dict.fromkeys(common_words, 0.18 / 16), "de": {"der": 0.18}}
    )
    rows, expected = [], []
    for size in (50, 60, 100, 120):
        # Synthetic keyword and number lists.
        keywords, numbers = [f"key{i}" for i in range(size)], [
            str(i**3) for i in range(size)
        ]
        sparse, typical, dense = (
            [
                word if i % step else common_words[i // step % 16]
                for i, word in enumerate(keywords)
            ]
            for step in (12, 6, 3)
        )
        for words in (keywords, numbers, sparse, typical, dense):
            for lang in ("en", "de", None):
                expected.append((len(rows), words not in (keywords, numbers)))
                rows.append((len(rows), " ".join(words), lang))
    scored_df = assess_quality(documents(spark, rows), references=distributions)
    assert_rows(scored_df.select("doc_id", "kept"), expected)


def test_language_without_reference_uses_character_distance_only(spark, references):
    greek = generate_text("rare", 400, "el")
    docs = documents(spark, [(1, greek, "el"), (2, greek.upper(), "el")])
    scored_df = assess_quality(docs, references=references).select(
        "doc_id", "word_distance", "kept"
    )
    assert_rows(scored_df, [(1, None, True), (2, None, False)])


def test_short_texts_have_null_distances_and_plan_has_no_shuffle_or_udf(
    spark, references
):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "'SHORT !!!' AS text", "'en' AS lang"
    )
    scored_df = assess_quality(docs, references=references)
    (row,) = records(scored_df)
    assert (row["class_distance"], row["word_distance"], row["kept"]) == (
        None,
        None,
        False,
    )
    assert not re.search("Exchange|Python|Arrow", physical_plan(scored_df))


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).count() == 0
