"""A bag-of-words classifier that estimates a document's probability of belonging to each domain.

The features are marker words: all words significantly over-represented in a domain. The largest
domain is the background class and needs no markers. Bernoulli naive Bayes provides initial weights,
and logistic regression refines them so that correlated words do not count as independent evidence.
Texts are processed with built-in Spark expressions only. The label sample bounds the size of the
regression and the model regardless of corpus size, so the model is a literal in the query plan.
"""

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    col,
    count_if,
    crc32,
    exp,
    explode,
    ln,
    posexplode,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetweave.llm.common.arrays import RaggedArray
from fleetweave.llm.common.frames import (
    nested_literal,
    select_id_and_text,
    let,
    materialize,
    total,
    split_words,
)
from fleetweave.llm.filters.logistic import fit_log_odds
from fleetweave.storage.scratch import discard

# About one word in 100,000 reaches this threshold by chance.
_MIN_LOG_LIKELIHOOD_RATIO = 20.0


@dataclass(frozen=True)
class DomainClassifier:
    """A linear model of per-domain log odds: ``bias`` plus the ``weights`` of a text's markers."""

    domains: list[str]
    bias: list[float]
    weights: dict[str, list[float]]

    def posterior(self, words: Column) -> Column:
        """Return the probability of each of ``domains``, given an array of a text's words."""
        logits = aggregate(
            _lookup_word_values(words, self.weights, "array<double>"),
            nested_literal(self.bias, "array<double>"),
            lambda acc, weights: zip_with(acc, weights, lambda a, b: a + b),
        )
        odds = let(
            logits, lambda arr: transform(arr, lambda x: exp(x - array_max(arr)))
        )
        return let(odds, lambda arr: transform(arr, lambda x: x / total(arr)))


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> DomainClassifier:
    """Train a classifier on ``docs``, using ``labels`` to map ``doc_id`` to ``domain``.

    At most ``sample_size`` labels are used, sampled by hash. Labels with nulls or no matching
    document are ignored, duplicate labels count once, and a document with several domains is an
    example of each. Without any examples, the classifier has no domains.
    """
    typed_labels_df = labels.select(
        col("doc_id").cast("bigint"), col("domain").cast("string")
    )
    hash_ordered_df = (
        typed_labels_df.dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "domain")
    )
    joined_df = select_id_and_text(docs).join(
        broadcast(hash_ordered_df.limit(sample_size)), "doc_id"
    )
    examples = materialize(joined_df.select("domain", "text"))
    domain_sizes = dict(sorted(examples.frame.groupBy("domain").count().collect()))
    markers = (
        _select_marker_words(examples.frame, domain_sizes)
        if len(domain_sizes) > 1
        else {}
    )
    log_odds = _naive_bayes_log_odds(
        list(markers.values()), list(domain_sizes.values())
    )
    if markers:
        log_odds = fit_log_odds(
            *_encode_examples(examples.frame, list(markers), list(domain_sizes)),
            log_odds,
        )
    discard(examples)
    *weights, bias = log_odds.tolist()
    return DomainClassifier(list(domain_sizes), bias, dict(zip(markers, weights)))


def _naive_bayes_log_odds(
    counts: list[list[int]], domain_sizes: list[int]
) -> np.ndarray:
    """Compute naive Bayes weights from document counts: one row per marker, then a bias row."""
    doc_freqs = np.reshape(counts, (len(counts), len(domain_sizes)))
    rates = (
        doc_freqs + doc_freqs.sum(axis=1, keepdims=True) / sum(domain_sizes)
    ) / np.add(domain_sizes, 1)
    log_p_absent = np.log1p(-rates)
    return np.vstack(
        [np.log(rates) - log_p_absent, np.log(domain_sizes) + log_p_absent.sum(axis=0)]
    )


def _encode_examples(
    examples: DataFrame, markers: list[str], domains: list[str]
) -> tuple[RaggedArray, np.ndarray]:
    """Encode the examples as marker indices and domain indices, in a deterministic order."""
    word_to_index = {word: index for index, word in enumerate(markers)}
    encoded_df = examples.select(
        _lookup_word_values(split_words(col("text")), word_to_index, "int").alias(
            "markers"
        ),
        (
            array_position(nested_literal(domains, "array<string>"), col("domain")) - 1
        ).alias("domain"),
        xxhash64("text", "domain").alias("order"),
    )
    table = encoded_df.toArrow().sort_by("order")
    return RaggedArray.of_lists(table["markers"]), table["domain"].to_numpy()


def _lookup_word_values(words: Column, values: dict, data_type: str) -> Column:
    """Look up each distinct word in ``values``, skipping words that have no entry."""
    # Spark map lookups are linear scans. Hash buckets keep them fast in a large model.
    buckets = [{} for _ in range(len(values) + 1)]
    for word, value in values.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
    table = nested_literal(buckets, f"array<map<string, {data_type}>>")

    def look_up(word: Column) -> Column:
        return table[(crc32(word) % len(buckets)).cast("int")][word]

    return array_compact(transform(array_distinct(words), look_up))


def _select_marker_words(
    examples: DataFrame, domain_sizes: dict[str, int]
) -> dict[str, list[int]]:
    """Return the words over-represented in a domain, with their document counts in all domains."""
    words = explode(array_distinct(split_words(col("text")))).alias("word")
    counts = array(
        *[count_if(col("domain") == domain) for domain in domain_sizes]
    ).alias("counts")
    word_counts_df = (
        examples.select("domain", words)
        .groupBy("word")
        .agg(counts, F.count("*").alias("n"))
    )

    total_docs = float(sum(domain_sizes.values()))
    domain_size = nested_literal(list(domain_sizes.values()), "array<double>")[
        col("domain")
    ]
    domain_freq = col("inside")
    doc_freq = col("n")
    markers_df = (
        word_counts_df.filter("n > 2")
        .select("*", posexplode("counts").alias("domain", "inside"))
        .filter(
            col("domain")
            != list(domain_sizes).index(max(domain_sizes, key=domain_sizes.get))
        )
        .withColumn(
            "evidence",
            _log_likelihood_ratio(domain_freq, doc_freq, domain_size, total_docs),
        )
        .filter(
            (domain_freq * total_docs > doc_freq * domain_size)
            & (col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
    )
    return dict(sorted(markers_df.select("word", "counts").collect()))


def _log_likelihood_ratio(
    domain_freq: Column, doc_freq: Column, domain_size: Column, total_docs: float
) -> Column:
    """Compute the log-likelihood ratio (Dunning, 1993) for a word's association with a domain.

    The word occurs in ``doc_freq`` documents, of which ``domain_freq`` are in the domain. Unlike
    chi-square, this does not overrate a rare word that happens to occur in a small domain.
    """
    docs_without_word = total_docs - doc_freq
    out_of_domain_docs = total_docs - domain_size
    contingency_cells = [
        (domain_freq, doc_freq * domain_size),
        (doc_freq - domain_freq, doc_freq * out_of_domain_docs),
        (domain_size - domain_freq, docs_without_word * domain_size),
        (
            docs_without_word - domain_size + domain_freq,
            docs_without_word * out_of_domain_docs,
        ),
    ]
    return 2 * sum(
        when(count > 0, count * ln(count * total_docs / marginal_product)).otherwise(
            0.0
        )
        for count, marginal_product in contingency_cells
    )
