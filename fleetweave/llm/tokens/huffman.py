"""Canonical, length-limited Huffman codes for token ids.

Each document is encoded as one bitstream, most significant bit first, padded to a byte boundary.
Each block of ``block_size`` ids has a checkpoint that records its bit offset. Blocks can therefore
be decoded independently, and the decoder is vectorized across blocks, with one table lookup per id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from fleetweave.llm.common.arrays import (
    RaggedArray,
    lengths_to_bounds,
    split_lengths,
    run_starts,
)

CHECKPOINT_TYPE = "<u4"

# A code must fit in a four-byte window, starting at any bit offset within the first byte.
_MAX_SUPPORTED_CODE_BITS = 25


@dataclass(frozen=True)
class EncodedDocuments:
    """The token count, block bit offsets and encoded bytes of each document."""

    id_counts: np.ndarray
    checkpoints: RaggedArray
    payloads: RaggedArray


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code where id ``i`` takes ``lengths[i]`` bits; 0 marks an unused id."""

    lengths: np.ndarray
    block_size: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, max_bits: int, block_size: int
    ) -> HuffmanCode:
        """Build the optimal code for the given id counts, limiting code lengths to ``max_bits``."""
        used_ids = np.flatnonzero(counts)
        if (
            not 0 < max_bits <= _MAX_SUPPORTED_CODE_BITS
            or len(used_ids) > 1 << max_bits
        ):
            raise ValueError(
                f"Cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
            )
        sorted_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        lengths = np.zeros(len(counts), np.uint8)
        lengths[sorted_ids] = (
            _package_merge(counts[sorted_ids], max_bits) if len(used_ids) > 1 else 1
        )
        return cls(lengths, block_size)

    def encode(self, ids: RaggedArray) -> EncodedDocuments:
        """Encode a batch of documents. Each must contain at least one token id."""
        bit_widths = self.lengths[ids.values]
        bit_counts = np.add.reduceat(bit_widths, ids.bounds[:-1], dtype=np.int64)
        bit_widths[ids.bounds[1:] - 1] += (-bit_counts % 8).astype(np.uint8)
        positions = lengths_to_bounds(bit_widths)
        doc_bit_offsets = positions[ids.bounds]

        doc_indices, block_starts, _ = split_lengths(ids.lengths, self.block_size)
        checkpoints = (
            positions[ids.bounds[doc_indices] + block_starts]
            - doc_bit_offsets[doc_indices]
        )
        data = _pack_bits(self._left_aligned_codes[ids.values], positions)
        return EncodedDocuments(
            ids.lengths,
            RaggedArray.of_lengths(
                checkpoints.astype(CHECKPOINT_TYPE), self.block_counts(ids.lengths)
            ),
            RaggedArray(data, doc_bit_offsets // 8),
        )

    def decode(self, encoded: EncodedDocuments) -> RaggedArray:
        """Decode complete documents into token ids."""
        doc_indices, _, sizes = split_lengths(encoded.id_counts, self.block_size)
        bit_offsets = (
            8 * encoded.payloads.bounds[doc_indices] + encoded.checkpoints.values
        )
        blocks = self.decode_blocks(encoded.payloads.values, bit_offsets, sizes)
        return RaggedArray.of_lengths(blocks.values, encoded.id_counts)

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> RaggedArray:
        """Decode the first ``sizes[i]`` ids of the block at each checkpoint ``bit_offsets[i]``."""
        n_steps = int(sizes.max(initial=0))
        # Short blocks read past their end, at most into the padding; the extra ids are discarded.
        padded = np.concatenate([data, np.zeros(4 * n_steps + 4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        table_ids, table_lengths = self._table
        positions = bit_offsets.astype(np.int64)
        ids = np.empty((n_steps, len(sizes)), np.int32)
        for step in range(n_steps):
            lookahead = windows[positions >> 3] << (positions & 7).astype(np.uint32)
            table_indices = (lookahead >> (32 - self._longest)).astype(np.intp)
            ids[step] = table_ids[table_indices]
            positions += table_lengths[table_indices]
        return RaggedArray.of_lengths(ids.T[np.arange(n_steps) < sizes[:, None]], sizes)

    def block_counts(self, id_counts: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each document, given its token count."""
        return -(-id_counts // self.block_size)

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def _canonical_order(self) -> np.ndarray:
        """Used ids sorted by code length, then by id. Codes are assigned in this order."""
        order = np.argsort(self.lengths, kind="stable")
        return order[self.lengths[order] > 0]

    @cached_property
    def _table_shares(self) -> np.ndarray:
        """The number of lookup table entries prefixed by each code, in canonical order."""
        return 1 << (
            self._longest - self.lengths[self._canonical_order].astype(np.int64)
        )

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._canonical_order] = lengths_to_bounds(self._table_shares)[:-1]
        return codes << np.uint64(64 - self._longest)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup table from each max-length bit pattern to its leading code's id and length."""
        ids = np.resize(
            np.repeat(self._canonical_order, self._table_shares), 1 << self._longest
        )
        return ids.astype(np.int32), self.lengths[ids]


def _package_merge(weights: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal bounded code lengths for ascending weights (Larmore and Hirschberg, 1990)."""
    leaf_masks, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(weights), np.uint8)
    n_selected = 2 * len(weights) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[:n_leaves] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def _pack_bits(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack left-aligned codes into bytes at bit ``positions``, whose last entry is the end offset."""
    word_indices = positions[:-1] >> 6
    shifts = (positions[:-1] & 63).view(np.uint64)
    first_in_word = run_starts(word_indices)
    last_in_word = np.append(first_in_word[1:], len(codes)) - 1
    words = np.zeros(positions[-1] // 64 + 2, np.uint64)
    words[word_indices[first_in_word]] = np.bitwise_or.reduceat(
        codes >> shifts, first_in_word
    )
    # Only the last code that starts in a 64-bit word can overflow into the next word.
    words[word_indices[last_in_word] + 1] |= (
        codes[last_in_word] << (63 - shifts[last_in_word]) << np.uint64(1)
    )
    return words.astype(">u8").view(np.uint8)[: positions[-1] // 8]
