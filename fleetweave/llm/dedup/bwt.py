"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of strings.

Implements the construction of Bauer, Cox and Rosone (2013), with the LCP extension of Cox,
Garofalo, Rosone and Sciortino (2016). A file holds one entry for each suffix inserted so far, in
sorted order: the symbol preceding the suffix, and its LCP with the previous suffix. Each pass reads
that file sequentially and writes the next, inserting one entry per string. The same pass computes
the insert position of each string's next longer suffix.

Columns are indexed from the start of each string and inserted from last to first. Short strings
are therefore added late, which avoids copying them through passes that only longer strings need.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from fleetweave.llm.common.arrays import RaggedArray, lengths_to_bounds

# Sentinel that precedes each string's first symbol and, as its terminator, sorts below all symbols.
_END = 0
_ROW_BITS = 17
_ROW_MASK = (1 << _ROW_BITS) - 1
_ROWS = np.arange(1 << _ROW_BITS, dtype=np.uint32)


@dataclass(frozen=True)
class SortedSuffixes:
    """The sorted non-empty suffixes of a string collection. On ties, the longer string is first.

    ``starts`` is the suffix array, as offsets into the collection's values. ``shared`` is the LCP
    array: each suffix's LCP with the previous one, which never extends past the end of a string.
    """

    starts: np.ndarray
    shared: np.ndarray


@dataclass(frozen=True)
class _Column:
    """The suffixes inserted in one pass, in row order, with their LCPs with the adjacent rows."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def joined_by(self, string_ids: np.ndarray, num_existing: int) -> "_Column":
        """Add the empty suffixes of ``string_ids`` after those of the ``num_existing`` strings.

        Before this call, the column's rows are relative to the first non-empty suffix.
        """
        zeros = np.zeros_like(string_ids)
        return _Column(
            np.append(string_ids, self.strings),
            num_existing
            + np.append(np.arange(len(string_ids)), len(string_ids) + self.rows),
            np.append(zeros, self.above),
            np.append(zeros, self.below),
        )


def sort_suffixes(
    strings: RaggedArray,
    max_lcp: int,
    scratch_uri: str,
    buffer_entries: int = len(_ROWS),
) -> SortedSuffixes:
    """Sort the suffixes of byte strings and compute their LCPs, capped at ``max_lcp``.

    Intermediate files go in a temporary directory under ``scratch_uri`` that is deleted afterwards.
    They are streamed through memory at most ``buffer_entries`` entries at a time.
    """
    present = np.bincount(strings.values, minlength=256) > 0
    alphabet_size = int(present.sum()) + 1
    dtype = np.min_scalar_type(max(alphabet_size - 1, max_lcp))
    symbols = RaggedArray(
        np.cumsum(present).astype(dtype)[strings.values], strings.bounds
    )
    filesystem, parent_dir = FileSystem.from_uri(scratch_uri)
    temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        builder = _BwtBuilder(
            symbols, alphabet_size, max_lcp, min(buffer_entries, len(_ROWS))
        )
        entries = builder.build(filesystem, temp_dir)
    finally:
        filesystem.delete_dir(temp_dir)
    return SortedSuffixes(
        _build_suffix_array(entries[:, 0], strings), entries[len(strings) :, 1]
    )


@dataclass(frozen=True)
class _BwtBuilder:
    strings: RaggedArray
    alphabet: int
    longest_prefix: int
    buffer_entries: int

    def build(self, filesystem: FileSystem, temp_dir: str) -> np.ndarray:
        """Run all passes and return the entries as rows of (BWT symbol, LCP)."""
        order = _argsort_by_length_desc(self.strings)
        counts = np.bincount(self.strings.lengths)
        column = _Column(*np.empty((4, 0), np.int64))
        num_added = size = 0
        filesystem.open_output_stream(f"{temp_dir}/{len(counts)}").close()
        for offset in reversed(range(len(counts))):
            column = column.joined_by(
                order[num_added : num_added + counts[offset]], num_added
            )
            num_added = num_added + counts[offset]
            size = size + len(column.rows)
            with (
                filesystem.open_input_stream(f"{temp_dir}/{offset + 1}") as source,
                filesystem.open_output_stream(f"{temp_dir}/{offset}") as target,
            ):
                column = self._insert(
                    column, self._symbols(column, offset), size, source, target
                )
            filesystem.delete_file(f"{temp_dir}/{offset + 1}")
        with filesystem.open_input_stream(f"{temp_dir}/0") as source:
            return np.frombuffer(source.read(), self.strings.values.dtype).reshape(
                -1, 2
            )

    def _symbols(self, column: _Column, offset: int) -> np.ndarray:
        """Return the symbol preceding each of the column's suffixes, which start at ``offset``."""
        if not offset:
            return np.full(len(column.strings), _END, self.strings.values.dtype)
        return self.strings.values[self.strings.bounds[column.strings] + offset - 1]

    def _insert(
        self,
        column: _Column,
        symbols: np.ndarray,
        size: int,
        source: pa.NativeFile,
        target: pa.NativeFile,
    ) -> _Column:
        """Copy ``source`` to ``target`` with the column merged in, and return the next column."""
        scan = _ColumnScan(symbols, self.alphabet, self.longest_prefix)
        entry_dtype = np.dtype(f"<u{2 * symbols.itemsize}")
        for start in range(0, size, self.buffer_entries):
            end = min(start + self.buffer_entries, size)
            inserted = slice(*np.searchsorted(column.rows, [start, end]))
            predecessors = slice(*np.searchsorted(column.rows, [start - 1, end - 1]))
            rows = column.rows[inserted] - start
            is_existing = np.ones(end - start, bool)
            is_existing[rows] = False
            merged = np.empty(end - start + 1, entry_dtype)
            existing_bytes = source.read(
                (len(is_existing) - len(rows)) * merged.itemsize
            )
            merged[:-1][is_existing] = np.frombuffer(existing_bytes, entry_dtype)

            bwt, lcp = merged.view(symbols.dtype).reshape(-1, 2).T
            lcp[column.rows[predecessors] + 1 - start] = column.below[predecessors]
            bwt[rows], lcp[rows] = symbols[inserted], column.above[inserted]
            lcp[-1] = self.longest_prefix
            target.write(merged[:-1])
            lcp = (merged >> 8 * symbols.itemsize).astype(symbols.dtype)
            scan.read(merged[:-1].astype(symbols.dtype), lcp, rows, inserted.start)
        return scan.next_column(column.strings)


class _ColumnScan:
    """Accumulates, in one pass, the ranks and LCPs of the column's suffixes extended by one symbol.

    If symbol ``c`` precedes a suffix, the extended suffix's rank among those starting with ``c``
    equals the rank of that occurrence of ``c`` in the BWT (LF mapping). Its LCP with each neighbour
    is one more than the minimum LCP between that occurrence and the previous or next one.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int, max_lcp: int) -> None:
        self._symbols = symbols
        self._longest_prefix = max_lcp
        self._least_keys = _build_sort_keys(np.arange(alphabet_size), _ROWS[:1])
        self._ranks = np.zeros(len(symbols), np.int64)
        self._above, self._below = np.full((2, len(symbols)), -1)
        # Per-symbol state: the occurrence count, the minimum LCP since the last occurrence, and
        # that occurrence's index in the column, if it belongs to the column.
        self._seen = np.zeros(alphabet_size, np.int64)
        self._since, self._waiting = np.full((2, alphabet_size), -1)

    def read(
        self, bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, offset: int
    ) -> None:
        """Process the next buffer, where ``rows`` locates the column's entries from ``offset`` on.

        ``lcp`` ends with one padding entry set to the maximum LCP.
        """
        occurrences = _build_sort_keys(bwt, _ROWS[: len(bwt)])
        occurrences.sort()
        starts = np.searchsorted(occurrences, self._least_keys)
        ends = np.append(starts[1:], len(bwt))
        present = np.flatnonzero(ends > starts)
        first_rows, last_rows = (
            occurrences[[starts[present], ends[present] - 1]] & _ROW_MASK
        )

        leading_min_lcp = np.full(len(ends), lcp.min(), np.int64)
        leading_min_lcp[present] = _prefix_suffix_minima(lcp, first_rows + 1)[0]
        self._since = np.minimum(self._since, leading_min_lcp)
        resolved = present[self._waiting[present] >= 0]
        self._below[self._waiting[resolved]] = self._since[resolved]
        self._waiting[present] = -1

        inserted = slice(offset, offset + len(rows))
        symbols = self._symbols[inserted].astype(np.intp)
        positions = np.searchsorted(occurrences, _build_sort_keys(symbols, _ROWS[rows]))
        self._ranks[inserted] = self._seen[symbols] + positions - starts[symbols]
        in_buffer = positions > starts[symbols]
        prev_rows = occurrences[positions[in_buffer] - 1] & _ROW_MASK
        self._above[inserted] = self._since[symbols]
        self._above[inserted][in_buffer] = _range_minima(
            lcp, prev_rows + 1, rows[in_buffer] + 1
        )
        in_buffer = positions + 1 < ends[symbols]
        next_rows = occurrences[positions[in_buffer] + 1] & _ROW_MASK
        self._below[inserted][in_buffer] = _range_minima(
            lcp, rows[in_buffer] + 1, next_rows + 1
        )
        self._waiting[symbols[~in_buffer]] = offset + np.flatnonzero(~in_buffer)

        self._since[present] = _prefix_suffix_minima(lcp, last_rows + 1)[1]
        self._seen += ends - starts

    def next_column(self, string_ids: np.ndarray) -> _Column:
        """Return the column of extended suffixes, skipping strings that are fully inserted."""
        order = np.argsort(self._symbols, kind="stable")
        order = order[self._symbols[order] != _END]
        first_rows = lengths_to_bounds(self._seen) - self._seen[_END]
        return _Column(
            string_ids[order],
            first_rows[self._symbols[order]] + self._ranks[order],
            np.minimum(self._above[order] + 1, self._longest_prefix),
            np.minimum(self._below[order] + 1, self._longest_prefix),
        )


def _argsort_by_length_desc(strings: RaggedArray) -> np.ndarray:
    return np.argsort(-strings.lengths, kind="stable")


def _build_sort_keys(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Build packed integer keys that sort by symbol, then by row."""
    keys = symbols.astype(np.uint32)
    keys <<= _ROW_BITS
    keys |= rows
    return keys


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``."""
    return np.minimum.reduceat(values, np.stack([starts, ends], axis=1).ravel())[::2]


def _prefix_suffix_minima(values: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the minima of ``values[:i]`` and ``values[i:]`` for distinct interior splits ``i``."""
    order = np.argsort(splits)
    segment_minima = np.minimum.reduceat(values, np.append(0, splits[order]))
    minima = np.empty((2, len(splits)), values.dtype)
    minima[0, order] = np.minimum.accumulate(segment_minima[:-1])
    minima[1, order[::-1]] = np.minimum.accumulate(segment_minima[:0:-1])
    return minima


def _build_suffix_array(bwt: np.ndarray, strings: RaggedArray) -> np.ndarray:
    """Recover the suffix array by following the LF mapping back from the end of each string."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    suffix_array = np.empty(len(bwt), np.int32)
    rows = np.arange(len(strings))
    offsets = strings.bounds[_argsort_by_length_desc(strings) + 1]
    while len(rows):
        is_active = bwt[rows] != _END
        rows = lf_mapping[rows[is_active]]
        offsets = offsets[is_active] - 1
        suffix_array[rows] = offsets
    return suffix_array[len(strings) :]
