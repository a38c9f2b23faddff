"""NumPy helpers for vectorised operations on batches of short sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Sequences stored in a flat array: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive sequences of the given lengths."""
        return cls(values, lengths_to_bounds(lengths))

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> RaggedArray:
        """Read the bytes of a string or binary column as ``dtype``, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from a numeric list column, which must not contain nulls."""
        lengths = pc.list_value_length(column).to_numpy()
        return cls.of_lengths(pc.list_flatten(column).to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent sequence."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at ``indices``, in that order."""
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def keep(self, positions: np.ndarray) -> RaggedArray:
        """Filter each sequence to the values at the flat ``positions``, which must be ascending."""
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.bounds)
        )

    def heads(self, max_length: int) -> RaggedArray:
        """Truncate each sequence to its first ``max_length`` values."""
        lengths = np.minimum(self.lengths, max_length)
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.bounds[:-1], lengths)], lengths
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value holding the bytes of each sequence."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per sequence."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def split_lengths(
    lengths: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each length into chunks of ``chunk_size`` plus any remainder.

    Returns the parent index, offset and length of each chunk.
    """
    chunk_counts = -(-lengths // chunk_size)
    parent_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
    offsets = concat_ranges(0, chunk_counts) * chunk_size
    return (
        parent_indices,
        offsets,
        np.minimum(lengths[parent_indices] - offsets, chunk_size),
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def mix64(words: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit words, for chaining hashes."""
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
