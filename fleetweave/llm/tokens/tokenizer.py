"""Convert texts to token ids using a tokenizer file from the ``tokenizers`` library.

The library takes about a microsecond per byte, mostly on words it has already seen. BPE never
merges across pre-tokenizer boundaries, so texts are split at those boundaries and only fragments
missing from the worker's cache are passed to the library.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetweave.llm.common.arrays import RaggedArray

TEXT_SLICE_BYTES = 6 << 20

_MAX_CACHE_BYTES = 64 << 20
_FRAGMENTS_PER_CALL = 256
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PROBE_TEXT = (
    "It's 12 o'clock,  we'll say.\n\nThe end.\n(A1) x_y café é   中文 a.b don't\t! "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """A serializable tokenizer that appends an end-of-document token to every document."""

    definition: Broadcast[str]
    end_id: int
    id_count: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> DocumentEncoder:
        """Read a tokenizer file and broadcast it, so executors do not need access to ``path``."""
        definition = Path(path).read_text("utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, max_id + 1)

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy dtype (16 or 32 bits) that fits every token id."""
        return "<u2" if self.id_count <= 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Tokenize each text and append ``end_id``. Special tokens are treated as plain text."""
        ids = _get_worker_tokenizer(self.definition.value).encode(
            RaggedArray.of_binary(texts)
        )
        terminated_ids = np.insert(
            ids.values.astype(self.id_type), ids.bounds[1:], self.end_id
        )
        return RaggedArray.of_lengths(terminated_ids, ids.lengths + 1)


class CachingTokenizer:
    """A ``Tokenizer`` wrapper with a size-bounded cache of token ids per text fragment.

    Falls back to tokenizing whole texts if splitting a probe text changes its token ids.
    """

    def __init__(
        self, definition: str, remembered_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        self._remembered_bytes = remembered_bytes
        self._fragments = pa.array([], pa.binary())
        self._ids = RaggedArray(np.empty(0, np.uint32), np.zeros(1, np.int64))
        probe = RaggedArray.of_binary(pa.array([_PROBE_TEXT]))
        unsplit_ids = self._ask(probe.to_binary())
        split_ids = self._ask(_split_into_fragments(probe).to_binary())
        self._may_cut = np.array_equal(unsplit_ids.values, split_ids.values)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each UTF-8 text."""
        fragments = _split_into_fragments(texts) if self._may_cut else texts
        dict_encoded = fragments.to_binary().dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(fragments.bounds, texts.bounds)]
        )

    def _remember(self, unique_fragments: pa.Array) -> np.ndarray:
        """Tokenize and cache any new fragments, then return each fragment's cache index."""
        self._make_room()
        matches = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._fragments) + np.arange(
            len(cache_misses)
        )
        new_fragments = unique_fragments.take(cache_misses)
        cached_ids = self._ids
        new_ids = self._ask(new_fragments)
        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        self._ids = RaggedArray(
            np.concatenate([cached_ids.values, new_ids.values]),
            np.concatenate(
                [cached_ids.bounds, cached_ids.bounds[-1] + new_ids.bounds[1:]]
            ),
        )
        return cache_indices

    def _make_room(self) -> None:
        """Evict the newer half of a full cache, since frequent fragments tend to appear early."""
        used_bytes = (
            self._fragments.nbytes + self._ids.values.nbytes + self._ids.bounds.nbytes
        )
        if used_bytes > self._remembered_bytes:
            keep_count = len(self._fragments) // 2
            bounds = self._ids.bounds[: keep_count + 1]
            self._fragments = self._fragments[:keep_count]
            self._ids = RaggedArray(self._ids.values[: bounds[-1]], bounds)

    def _ask(self, fragments: pa.Array) -> RaggedArray:
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[start : start + _FRAGMENTS_PER_CALL].to_pylist()
            words = [fragment.decode(errors="replace") for fragment in batch]
            encoding = self._library.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
            )
        return RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths))


@functools.lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> CachingTokenizer:
    return CachingTokenizer(definition)


def _split_into_fragments(texts: RaggedArray) -> RaggedArray:
    """Split where whitespace begins, and where an ASCII non-letter follows an ASCII letter."""
    data = texts.values
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    ends_non_space = data > ord(" ")
    for byte in _UNICODE_SPACE_BYTES:
        ends_non_space[1:] &= data[:-1] != byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        | ends_non_space[:-1] & is_space[1:]
    )
    is_boundary[texts.bounds] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))
