"""Build and compare sets of hashed word shingles and their bottom-k sketches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fleetweave.llm.common.arrays import RaggedArray, concat_ranges, run_starts, mix64

_PADDING = np.iinfo(np.int64).max


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text without words produces none.
    """
    words = _hash_words(texts)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    hashes = padded[: len(padded) - width + 1]
    for offset in range(1, width):
        hashes = mix64(hashes) + padded[offset : offset + len(hashes)]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(words))
    values = mix64(mix64(hashes[concat_ranges(starts, counts)]))
    shingles = RaggedArray.of_lengths(values.view(np.int64), counts)
    for text_shingles in shingles:
        text_shingles.sort()
    return shingles.keep(run_starts(shingles.owners, shingles.values))


def build_sketch_matrix(sets: RaggedArray, size: int) -> np.ndarray:
    """Return one row per set with its ``size`` smallest values, padded if it has fewer."""
    sketches = sets.heads(size)
    matrix = np.full((len(sets), size), _PADDING)
    matrix[np.arange(size) < sketches.lengths[:, None]] = sketches.values
    return matrix


def estimate_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity between ``sketch`` and each of ``others``.

    The estimate is the fraction of the union's sketch present in both sketches (Broder, 1997).
    """
    merged = np.sort(np.hstack([np.broadcast_to(sketch, others.shape), others]), axis=1)
    is_valid = merged != _PADDING
    is_duplicate = np.zeros_like(is_valid)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    ranks = np.cumsum(is_valid & ~is_duplicate, axis=1)
    shared_counts = np.count_nonzero(
        is_valid & is_duplicate & (ranks <= len(sketch)), axis=1
    )
    return shared_counts / np.minimum(ranks[:, -1], len(sketch))


def intersection_sizes(values: np.ndarray, others: RaggedArray) -> np.ndarray:
    """Count how many of the sorted ``values`` are in each of ``others``. No set may be empty."""
    nearest = values.take(np.searchsorted(values, others.values), mode="clip")
    return np.add.reduceat(nearest == others.values, others.bounds[:-1], dtype=np.int64)


def _hash_words(texts: pa.Array) -> RaggedArray:
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokenized.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    hashed = RaggedArray.of_lengths(
        hashes[encoded.indices.to_numpy()], tokenized.value_lengths().to_numpy()
    )
    return hashed.keep(np.flatnonzero(pc.binary_length(words).to_numpy()))
