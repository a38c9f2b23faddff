"""Span-level language identification.

A word's script limits its candidates to the languages written in that script. Naive Bayes over
hashed character n-grams scores the word for each candidate. The Viterbi algorithm then assigns one
language per word, with a penalty for every switch, so that a quoted paragraph gets its own span
but a single ambiguous word does not.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get

from fleetweave.functions.hashing import uniform_hash
from fleetweave.llm.common.arrays import (
    RaggedArray,
    lengths_to_bounds,
    concat_ranges,
    run_starts,
)
from fleetweave.llm.common.frames import (
    nested_literal,
    select_id_and_text,
    text_or_empty,
)
from fleetweave.llm.common.tasks import (
    Batches,
    map_partitions,
    map_slices,
    slice_batches,
)
from fleetweave.llm.filters.scripts import SCRIPT_COUNT, Words

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.02
# Cap on how much a single word can count against a language that uses its script.
_MAX_LOG_ODDS = 8.0
_EXCLUDED_SCORE = -1e4
_CACHED_BYTES = 1 << 16
_SCORE_BYTES = 24 << 20
_RESULT_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, "
    "spans array<struct<start: bigint, end: bigint, lang: string, confidence: double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """The log odds per n-gram bucket and the scripts used, for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Return one row of language scores per word, shifted so that the best score is 0.

        A word in an unknown script scores the same for every language.
        """
        position_scores = sum(
            self.weights.take(buckets, axis=0)
            for buckets in _hash_ngrams(words.letters)
        )
        is_candidate = self.written_in[words.scripts].T
        scores = np.where(
            is_candidate, np.add.reduceat(position_scores, words.starts).T, -1e30
        )
        scores = np.ascontiguousarray(scores)
        scores = np.maximum(scores - scores.max(axis=0), -_MAX_LOG_ODDS)
        is_excluded = ~self.written_in & self.written_in.any(axis=1, keepdims=True)
        return np.where(
            is_excluded[words.scripts], np.float32(_EXCLUDED_SCORE), scores.T
        )


def train_language_profiles(
    docs: DataFrame, documents_per_language: int = 20_000, max_languages: int = 256
) -> LanguageProfiles:
    """Train language profiles on the full text of rows with non-null ``text`` and ``lang``.

    A language with more than ``documents_per_language`` rows is downsampled by hash to about that
    many. To bound the model size, more than ``max_languages`` languages raises ``ValueError``.
    Without any training rows, the profiles contain only ``und``.
    """
    lang = col("lang").cast("string")
    text = text_or_empty()
    labelled_df = docs.filter(lang.isNotNull() & col("text").isNotNull())
    doc_counts_df = (
        labelled_df.groupBy(lang.alias("lang")).count().orderBy(desc("count"), "lang")
    )
    doc_counts = dict(doc_counts_df.limit(max_languages + 1).collect()) or {
        UNDETERMINED: 1
    }
    if len(doc_counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")
    language_id = (
        array_position(nested_literal(list(doc_counts), "array<string>"), lang).cast(
            "int"
        )
        - 1
    )
    doc_count = get(
        nested_literal(list(doc_counts.values()), "array<double>"), language_id
    )
    sample_df = labelled_df.filter(
        uniform_hash("doc_id", text) * doc_count < documents_per_language
    )
    features_df = map_partitions(
        sample_df.select(language_id.alias("language"), text.alias("text")),
        _count_features,
        "language bigint, feature bigint, count bigint",
    )
    totals = features_df.groupBy("language", "feature").agg(F.sum("count")).toArrow()
    language_ids, feature_ids, feature_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros((_NUM_BUCKETS + SCRIPT_COUNT, len(doc_counts)))
    counts[feature_ids, language_ids] = feature_counts
    return _build_profiles(
        list(doc_counts), counts[:_NUM_BUCKETS], counts[_NUM_BUCKETS:]
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 16.0
) -> DataFrame:
    """Predict each row's languages, using only its full ``text``.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans``. Each span has a ``start`` and
    exclusive ``end`` in code points, a ``lang`` and a ``confidence``. ``lang_pred`` is the language
    with the highest confidence-weighted word count, and ``score`` is that count as a fraction of
    all words. Ties go to the language with more training rows.

    Text that is null or has no letters is labelled ``und``, with score 0 and no spans. Text in an
    unknown script gets the most frequent language, with a chance-level score. Duplicate rows get
    identical results, ``doc_id`` may be null, and other columns are ignored. Empty input produces
    empty output.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    label_batch = partial(_label_documents, broadcast_profiles, switch_penalty)
    return map_slices(
        select_id_and_text(docs),
        label_batch,
        _RESULT_SCHEMA,
        _SCORE_BYTES // max(4, len(profiles.languages)),
    )


def viterbi(scores: RaggedArray, switch_penalty: float) -> np.ndarray:
    """Return each word's label on the highest-scoring path, given each text's word scores.

    Decoding is vectorized across texts. Words are ordered by position, longest text first, so the
    active texts at each step are always a prefix of those active at the previous step.
    """
    order = np.argsort(-scores.lengths, kind="stable")
    active_counts = len(scores) - np.cumsum(np.bincount(scores.lengths))[:-1]
    word_indices = scores.bounds[order][concat_ranges(0, active_counts)] + np.repeat(
        np.arange(len(active_counts)), active_counts
    )
    path_scores = np.ascontiguousarray(scores.values.take(word_indices, axis=0).T)
    step_starts = lengths_to_bounds(active_counts).tolist()
    steps = list(zip(step_starts, step_starts[1:], active_counts[1:].tolist()))

    for prev_start, start, count in steps:
        previous = path_scores[:, prev_start : prev_start + count]
        previous -= previous.max(axis=0)
        path_scores[:, start : start + count] += np.maximum(previous, -switch_penalty)
    labels = path_scores.argmax(axis=0)
    positions = np.arange(len(word_indices))
    keep_label = path_scores >= -switch_penalty
    for prev_start, start, count in reversed(steps):
        current_labels = labels[start : start + count]
        previous = slice(prev_start, prev_start + count)
        np.copyto(
            labels[previous],
            current_labels,
            where=keep_label[current_labels, positions[previous]],
        )
    word_labels = np.empty_like(labels)
    word_labels[word_indices] = labels
    return word_labels


def _hash_ngrams(letters: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram ending at each position, for each n-gram length.

    An n-gram may include the separator before or after its word, but never extends past it.
    Bucket 0 means no n-gram.
    """
    buckets = []
    prefix_hashes = np.zeros_like(letters)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (prefix_hashes + letters) * np.uint32(0x9E3779B1 + 0x01234568 * length)
        buckets.append((hashes >> (32 - _BUCKET_BITS)).astype(np.intp))
        prefix_hashes[1:] = hashes[:-1] * (letters[:-1] != 0)
    return buckets


def _count_features(batches: Batches) -> Batches:
    """Count features per language, with n-gram buckets indexed first and word scripts after."""
    counts: dict[int, np.ndarray] = {}
    for docs in slice_batches(batches, 16 * _CACHED_BYTES):
        language_ids = docs["language"].to_numpy()
        for language_id in set(language_ids.tolist()):
            words = Words.of(docs["text"].filter(language_ids == language_id))
            script_features = _NUM_BUCKETS + words.scripts.astype(int)
            features = np.concatenate([*_hash_ngrams(words.letters), script_features])
            feature_counts = np.bincount(
                features, minlength=_NUM_BUCKETS + SCRIPT_COUNT
            )
            counts[language_id] = counts.get(language_id, 0) + feature_counts
    for language_id, feature_counts in counts.items():
        feature_ids = 1 + np.flatnonzero(feature_counts[1:])
        yield pa.record_batch(
            {
                "language": np.full(len(feature_ids), language_id),
                "feature": feature_ids,
                "count": feature_counts[feature_ids],
            }
        )


def _build_profiles(
    languages: list[str], ngram_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageProfiles:
    freqs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    mean_freqs = np.maximum(freqs.mean(axis=1, keepdims=True), 1e-30)
    weights = np.log1p(freqs / mean_freqs / _SMOOTHING).astype(np.float32)
    return LanguageProfiles(
        languages,
        weights,
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def _label_documents(
    shared: Broadcast[LanguageProfiles], switch_penalty: float, docs: pa.RecordBatch
) -> pa.RecordBatch:
    profiles = shared.value
    scores, starts, ends = _score_words(profiles, docs)
    labels = viterbi(scores, switch_penalty)
    doc_indices = scores.owners
    span_starts = run_starts(doc_indices, labels)
    doc_indices, labels, word_counts = (
        doc_indices[span_starts],
        labels[span_starts],
        np.diff(span_starts, append=len(labels)),
    )
    span_scores = np.add.reduceat(scores.values, span_starts).astype(float)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidences = odds[np.arange(len(odds)), labels] / odds.sum(axis=1)

    weighted_counts = np.zeros((docs.num_rows, len(profiles.languages)))
    np.add.at(weighted_counts, (doc_indices, labels), word_counts * confidences)
    names = pa.array([*profiles.languages, UNDETERMINED])
    predictions = np.where(
        scores.lengths > 0, weighted_counts.argmax(axis=1), len(profiles.languages)
    )
    spans = pa.StructArray.from_arrays(
        [
            starts[span_starts],
            ends[span_starts + word_counts - 1],
            names.take(labels),
            confidences,
        ],
        ["start", "end", "lang", "confidence"],
    )
    offsets = pa.array(np.searchsorted(span_starts, scores.bounds), pa.int32())
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "lang_pred": names.take(predictions),
            "score": weighted_counts.max(axis=1) / np.maximum(scores.lengths, 1),
            "spans": pa.ListArray.from_arrays(offsets, spans),
        }
    )


def _score_words(
    profiles: LanguageProfiles, docs: pa.RecordBatch
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's word scores, and each word's start and end offsets within its text."""
    batch_results = []
    for batch in slice_batches([docs], _CACHED_BYTES):
        words = Words.of(batch["text"])
        counts = np.diff(words.bounds)
        text_starts = np.repeat(words.text_starts, counts)
        offsets = words.starts - text_starts, words.ends - text_starts
        batch_results.append((profiles.word_scores(words), counts, *offsets))
    scores, counts, starts, ends = map(np.concatenate, zip(*batch_results))
    return RaggedArray.of_lengths(scores, counts), starts, ends
