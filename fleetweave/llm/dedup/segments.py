"""Split texts into overlapping segments so that equal windows can be routed to the same partition.

A window's *anchor* is the minimum hash of its substrings of length ``anchor_bytes`` (its minimizer;
Roberts et al., 2004), so equal windows have equal anchors. A *segment* is the text covered by a run
of consecutive windows with the same anchor. Every window of a text belongs to exactly one segment.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from fleetweave.llm.common.arrays import (
    RaggedArray,
    split_lengths,
    concat_ranges,
    mix64,
)

SCHEMA = (
    "text_hash bigint, text_salt bigint, start int, length int, "
    "anchor bigint, digest bigint, periodic boolean"
)
HASH_BYTES = 8


def cut_segments(
    window: int, anchor_bytes: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    """Split each ``data`` value into segments, keeping its ``text_hash`` and ``text_salt`` key.

    ``digest`` is the hash of the segment's bytes. A segment that is not ``periodic`` contains its
    anchor only once, so no window repeats within it.
    """
    data = RaggedArray.of_binary(texts["data"])
    hashes_per_window = window - anchor_bytes + 1
    hashes = _substring_hashes(np.pad(data.values, (0, window)), anchor_bytes)
    anchors = _sliding_extrema(np.minimum, hashes, hashes_per_window)

    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    is_run_start[data.bounds] = True
    run_bounds = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(data.bounds, run_bounds[:-1], "right") - 1
    ends = np.minimum(run_bounds[1:], data.bounds[text_indices + 1] - window + 1)
    runs, offsets, window_counts = split_lengths(
        np.maximum(ends - run_bounds[:-1], 0), hashes_per_window
    )
    text_indices = text_indices[runs]
    starts = run_bounds[runs] + offsets
    lengths = window_counts + window - 1

    view = memoryview(data.values)
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    digests = np.fromiter(
        (xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    return pa.record_batch(
        {
            "text_hash": texts["text_hash"].take(text_indices),
            "text_salt": texts["text_salt"].take(text_indices),
            "start": (starts - data.bounds[text_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "digest": digests.view(np.int64),
            "periodic": np.isin(
                anchors[starts],
                _find_periodic_anchors(hashes, anchors, hashes_per_window),
            ),
        }
    )


def find_anchor_offsets(
    segments: RaggedArray, anchors: np.ndarray, anchor_bytes: int
) -> np.ndarray:
    """Return the offset of each segment's anchor substring, or -1 if it occurs more than once."""
    hashes = _substring_hashes(
        np.pad(segments.values, (0, anchor_bytes - 1)), anchor_bytes
    )
    positions = np.flatnonzero(
        hashes.view(np.int64) == np.repeat(anchors, segments.lengths)
    )
    segment_indices = np.searchsorted(segments.bounds, positions, "right") - 1
    offsets = np.empty(len(segments), np.int64)
    offsets[segment_indices] = positions - segments.bounds[segment_indices]
    return np.where(
        np.bincount(segment_indices, minlength=len(segments)) == 1, offsets, -1
    )


def compact_segments(
    segments: RaggedArray, anchors: np.ndarray, offsets: np.ndarray, anchor_bytes: int
) -> RaggedArray:
    """Replace each segment's anchor substring at ``offsets`` with the anchor hash.

    Every window of a segment covers that substring, so all windows shrink by the same amount.
    Their start offsets and equality with each other are preserved.
    """
    starts = segments.bounds[:-1] + offsets
    bytes_saved = anchor_bytes - HASH_BYTES
    values = segments.values.copy()
    values[concat_ranges(starts, np.full_like(starts, HASH_BYTES))] = anchors.view(
        np.uint8
    )
    values = np.delete(
        values, concat_ranges(starts + HASH_BYTES, np.full_like(starts, bytes_saved))
    )
    return RaggedArray.of_lengths(values, segments.lengths - bytes_saved)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, using prefix doubling from machine words."""
    covered = 8 if length >= 8 else 1
    hashes = np.ndarray(
        len(data) - covered + 1, f"<u{covered}", data, strides=1
    ).astype(np.uint64)
    while covered < length:
        step = min(covered, length - covered)
        combined = mix64(hashes[:-step])
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return mix64(hashes)


def _sliding_extrema(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum over each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_periodic_anchors(
    hashes: np.ndarray, anchors: np.ndarray, hashes_per_window: int
) -> np.ndarray:
    """Return the anchors that occur at two positions with no other anchor between them."""
    minimizers = hashes[
        hashes
        == _sliding_extrema(
            np.maximum, np.pad(anchors, hashes_per_window - 1), hashes_per_window
        )
    ]
    return minimizers[1:][minimizers[1:] == minimizers[:-1]]
