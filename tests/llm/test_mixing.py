"""Tests for domain classification on held-out text and fitting sampling rates to target weights."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetweave.llm.filters.domains import DomainClassifier, train_domain_classifier
from fleetweave.llm.filters.mixing import MixingSettings, fit_mixture
from tests.llm.support import (
    documents,
    edge_case_documents,
    physical_plan,
    generate_text,
    records,
    with_conflicting_columns,
)

LANGUAGES = ["en"] * 6 + ["de"] * 3 + ["es"]
ROWS = [
    (i, generate_text(i, 30 + i % 90, LANGUAGES[i % 10]), LANGUAGES[i % 10])
    for i in range(800)
]
# Word weights are small, so every document has partial membership in all three domains.
LOW_CONFIDENCE_CLASSIFIER = DomainClassifier(
    ["a", "b", "c"],
    [0.5, 0.0, -0.5],
    {"a": [2.5, 0, 0], "b": [0, 2.5, 0], "c": [0, 0, 3.0]},
)


@pytest.fixture(scope="module")
def classifier(spark):
    docs = documents(spark, ROWS + edge_case_documents())
    labels = docs.filter("doc_id BETWEEN 0 AND 399").selectExpr(
        "doc_id", "lang AS domain"
    )
    edge_cases = spark.sql(
        "VALUES (1L, 'en'), (NULL, 'de'), (2L, NULL), (5000L, 'unseen'), (900L, 'en')"
    )
    return train_domain_classifier(docs, labels.union(edge_cases), sample_size=300)


@pytest.fixture(scope="module")
def vague_docs(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("aaabbc", k=2)) + " x" * rng.randint(0, 50)
        for _ in range(300)
    ]
    return documents(spark, enumerate(texts))


def collect_mixture_arrays(mixture):
    rows = records(mixture.rates)
    return [
        np.array([row[name] for row in rows])
        for name in ("n_tokens", "posterior", "rate")
    ]


def test_classifies_held_out_documents_and_samples_to_target_weights(spark, classifier):
    rows = ROWS[400:] + edge_case_documents()[:-1]
    docs = with_conflicting_columns(documents(spark, rows))
    mixture = fit_mixture(docs, classifier, {"en": 2, "de": 2, "es": 1, "absent": 5})
    rates = records(mixture.rates)
    assert classifier.domains == ["de", "en", "es"]
    assert len(rates) == len(rows)
    predictions = {
        row["doc_id"]: classifier.domains[np.argmax(row["posterior"])] for row in rates
    }
    assert (
        np.mean([predictions[doc_id] == lang for doc_id, _, lang in ROWS[400:]]) > 0.95
    )

    sampled_df = mixture.sample(docs)
    assert sampled_df.columns == docs.columns
    assert not re.search("Python|Arrow", physical_plan(sampled_df))
    token_counts, copy_counts = Counter(), Counter()
    for row in records(sampled_df):
        token_counts[row["lang"]] += len((row["text"] or "").split())
        copy_counts[row["doc_id"]] += 1
    assert copy_counts == Counter(
        row["doc_id"] for row in rates for _ in range(row["copies"])
    )
    proportions = [
        token_counts[lang] / token_counts.total() for lang in ("en", "de", "es")
    ]
    assert proportions == pytest.approx([0.4, 0.4, 0.2], abs=0.04)


def test_feature_selection_retains_minority_language_terms(spark):
    # Synthetic placeholders for toxic words.
    insults = {
        "en": [f"zork{i}" for i in range(80)],
        "es": [f"zorkó{i}" for i in range(20)],
    }
    rng, rows = random.Random(0), []
    for i in range(2000):
        lang = "es" if i % 7 == 0 else "en"
        label = "toxic" if i % 5 == 0 else "clean"
        toxic_words = (
            rng.sample(insults[lang], len(insults[lang]) // 2)
            if label == "toxic"
            else []
        )
        rows.append(
            (i, " ".join([generate_text(i, 30, lang), *toxic_words[:16]]), lang, label)
        )
    docs = documents(spark, rows)
    labels = docs.filter("doc_id < 1500").selectExpr("doc_id", "source AS domain")
    model = train_domain_classifier(docs, labels)
    assert model.weights.keys() >= {*insults["en"], *insults["es"]}

    held_out_df = docs.filter("doc_id >= 1500")
    settings = MixingSettings(base_domain="clean", max_rate=1.0)
    sampled_df = fit_mixture(held_out_df, model, {"clean": 1}, settings).sample(
        held_out_df
    )
    sampled_counts = Counter(
        (row["lang"], row["source"]) for row in records(sampled_df)
    )
    assert sampled_counts == Counter(
        row[2:] for row in rows[1500:] if row[3] == "clean"
    )


def test_correlated_features_do_not_mask_independent_feature(spark):
    # Synthetic spam: either one long ad or a single discriminative word.
    suffixes = [" ".join(f"offer{i}" for i in range(300)), "jackpot", "", "", ""]
    rows = [(i, f"{generate_text(i, 30)} {suffixes[i % 5]}") for i in range(500)]
    docs = documents(spark, rows)
    labels = docs.selectExpr("doc_id", "if(doc_id % 5 < 2, 'spam', 'clean') AS domain")
    model = train_domain_classifier(docs, labels.filter("doc_id < 400"))
    rates = records(
        fit_mixture(docs.filter("doc_id >= 400"), model, {"absent": 1}).rates
    )
    spam_ids = {row["doc_id"] for row in rates if row["posterior"][1] > 0.5}
    assert spam_ids == {i for i in range(400, 500) if i % 5 < 2}


def test_soft_memberships_meet_their_targets_in_expectation(vague_docs):
    mixture = fit_mixture(
        vague_docs,
        LOW_CONFIDENCE_CLASSIFIER,
        {"a": 0.3, "b": 0.4, "c": 0.3},
        MixingSettings(0.8),
    )
    tokens, posterior, rate = collect_mixture_arrays(mixture)
    expected = (rate * tokens) @ posterior
    assert posterior.max() < 0.95 and len(mixture.steps) > 1
    assert rate.min() >= 0 and rate.max() <= 4
    assert expected / (0.8 * tokens.sum()) == pytest.approx([0.3, 0.4, 0.3], abs=1e-4)
    assert list(mixture.expected_tokens.values()) == pytest.approx(expected)


def test_infeasible_targets_converge_to_least_squares_optimum(vague_docs):
    mixture = fit_mixture(
        vague_docs, LOW_CONFIDENCE_CLASSIFIER, {"c": 1}, MixingSettings(max_rate=2)
    )
    tokens, posterior, rate = collect_mixture_arrays(mixture)
    sizes = tokens @ posterior
    targets = np.array([0, 0, tokens.sum()])

    def residuals(rates):
        return (rates * tokens) @ posterior - targets

    optimum = np.ones(len(rate))
    for _ in range(5000):
        optimum = np.clip(optimum - posterior @ (residuals(optimum) / sizes), 0, 2)
    assert sum(residuals(rate) ** 2 / sizes) == pytest.approx(
        sum(residuals(optimum) ** 2 / sizes), rel=1e-3
    )


def test_base_domain_is_fully_retained_and_scales_other_targets(spark, classifier):
    docs = documents(spark, ROWS)
    settings = MixingSettings(base_domain="en", max_rate=1.0)
    mixture = fit_mixture(docs, classifier, {"en": 10, "de": 1}, settings)
    tokens, posterior, _ = collect_mixture_arrays(mixture)
    en_tokens = tokens @ posterior[:, classifier.domains.index("en")]
    assert mixture.target_tokens == pytest.approx(
        {"en": en_tokens, "de": en_tokens / 10, "es": 0}
    )
    assert mixture.expected_tokens == pytest.approx(
        mixture.target_tokens, abs=en_tokens / 1000
    )
    sampled_counts = Counter(row["lang"] for row in records(mixture.sample(docs)))
    assert (sampled_counts["en"], sampled_counts["es"]) == (480, 0)


@pytest.mark.parametrize("base_domain", ["absent", "a"])
def test_ignores_base_domain_without_tokens_or_weight(vague_docs, base_domain):
    settings = MixingSettings(size=0.5, tolerance=0.1, base_domain=base_domain)
    mixture = fit_mixture(
        vague_docs, LOW_CONFIDENCE_CLASSIFIER, {"b": 1, "c": 1, "absent": 1}, settings
    )
    domain_target = collect_mixture_arrays(mixture)[0].sum() / 4
    assert mixture.target_tokens == pytest.approx(
        {"a": 0, "b": domain_target, "c": domain_target}
    )


def test_warns_when_fit_does_not_converge_within_max_steps(vague_docs):
    with pytest.warns(UserWarning, match="after 1 steps"):
        fit_mixture(
            vague_docs,
            LOW_CONFIDENCE_CLASSIFIER,
            {"b": 1, "c": 1},
            MixingSettings(max_steps=1),
        )


def test_samples_uniformly_without_labels(spark, vague_docs):
    untrained = train_domain_classifier(
        vague_docs, vague_docs.selectExpr("doc_id", "lang AS domain")
    )
    mixture = fit_mixture(vague_docs, untrained, {"a": 1}, MixingSettings(size=0.5))
    assert {row["rate"] for row in records(mixture.rates)} == {0.5}


def test_accepts_empty_input_and_rejects_negative_weights(spark, classifier):
    empty_df = documents(spark, [])
    assert fit_mixture(empty_df, classifier, {"en": 1}).sample(empty_df).count() == 0
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(empty_df, classifier, {"en": 1, "de": -1})
