"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Documents are tokenized and split into pieces within their input partitions. Bin packing uses only
the piece lengths: pieces are ranked by length and assigned round-robin to shards of bounded size,
so each shard matches the corpus's length distribution and is packed by a single task. Token ids
are shuffled only when the sequences are assembled.
"""

import math
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fleetweave.llm.common.arrays import RaggedArray, split_lengths
from fleetweave.llm.common.frames import select_id_and_text, materialize
from fleetweave.llm.common.tasks import map_groups, map_slices
from fleetweave.llm.tokens.tokenizer import TEXT_SLICE_BYTES, DocumentEncoder
from fleetweave.operators.numbering import with_row_number

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


@dataclass(frozen=True)
class PackingResult:
    """Tokenized document pieces and their placements in the packed sequences."""

    _pieces: DataFrame
    _places: DataFrame
    _id_type: str

    @property
    def placements(self) -> DataFrame:
        """One row per piece: ``doc_id``, ``piece``, ``start`` within the document, ``length``,
        ``ids_crc32`` (over little-endian 32-bit ids), ``sequence_id`` and ``offset`` within it.
        """
        return self._places.drop("piece_key")

    @property
    def pieces(self) -> DataFrame:
        """The :attr:`placements` joined with each piece's token ``ids``."""
        return self._with_id_lists(self._placed_ids())

    @property
    def sequences(self) -> DataFrame:
        """One row per ``sequence_id``, with ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
        parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
        grouped_df = self._placed_ids().groupBy("sequence_id").agg(parts.alias("parts"))
        sequences_df = grouped_df.select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
        return self._with_id_lists(sequences_df)

    def _placed_ids(self) -> DataFrame:
        ids_df = self._pieces.select("piece_key", "ids")
        return self._places.join(ids_df, "piece_key").drop("piece_key")

    def _with_id_lists(self, rows: DataFrame) -> DataFrame:
        schema = f"{rows.drop('ids').schema.toDDL()}, ids array<int>"
        return map_slices(
            rows, partial(_unpack_ids, self._id_type), schema, TEXT_SLICE_BYTES, "ids"
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    shard_pieces: int = 50_000,
) -> PackingResult:
    """Tokenize each ``text``, append ``end_id`` and pack into sequences of up to ``capacity`` ids.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Each
    task packs at most ``shard_pieces`` pieces, at a cost of about one partial sequence per shard.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null ``doc_id``. Ties in length are broken by ``doc_id``, so the result is
    independent of input partitioning. Other columns are ignored, and empty input produces no
    sequences.
    """
    encoder = DocumentEncoder.load(docs.sparkSession, tokenizer_path, end_id)
    split_batch = partial(_split_documents, encoder, capacity)
    pieces = map_slices(
        select_id_and_text(docs),
        split_batch,
        f"{_PIECE_SCHEMA}, ids binary",
        TEXT_SLICE_BYTES,
    )
    materialized = materialize(
        pieces.withColumn("piece_key", monotonically_increasing_id())
    )

    sort_keys = ["length", "doc_id", "piece", "ids_crc32", "piece_key"]
    shards = max(1, math.ceil(materialized.rows / shard_pieces))
    ranked_df = with_row_number(materialized.frame.drop("ids"), sort_keys, "rank")
    placements_df = map_groups(
        ranked_df.withColumn("shard", col("rank") % shards),
        ["shard"],
        partial(_pack_shard, capacity, shards),
        f"{_PIECE_SCHEMA}, piece_key bigint, sequence_id bigint, offset bigint",
    )
    return PackingResult(materialized.frame, placements_df, encoder.id_type)


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``. No length may exceed ``capacity``.

    Each bin is filled greedily with the longest unpacked item that fits. Its shortest item is then
    repeatedly swapped for the best-fitting pair of unpacked items, while that reduces free space.
    """
    unpacked = _UnpackedItems(lengths)
    while unpacked:
        items, free_space = [], capacity
        while (length := unpacked.longest_within(free_space)) is not None:
            items.append(unpacked.take(length))
            free_space -= length
        while free_space:
            shortest = min(items, key=lengths.__getitem__)
            pair = unpacked.fullest_pair_within(free_space + lengths[shortest])
            if sum(pair) <= lengths[shortest]:
                break
            items.remove(shortest)
            items += [unpacked.take(length) for length in pair]
            unpacked.put(shortest, lengths[shortest])
            free_space -= sum(pair) - lengths[shortest]
        yield items


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self._items: dict[int, list[int]] = defaultdict(list)
        self._lengths: list[int] = []
        for item, length in enumerate(lengths):
            self.put(item, length)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self._lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self._lengths[bisect_left(self._lengths, length)]
        return self._items[length].pop()

    def longest_within(self, free_space: int) -> int | None:
        index = bisect_right(self._lengths, free_space)
        return self._lengths[index - 1] if index else None

    def fullest_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the pair with the largest sum that fits, or ``()`` if none fits."""
        best_pair, best_sum = (), 0
        low = 0
        high = bisect_right(self._lengths, free_space) - 1
        while low <= high and best_sum < free_space:
            short = self._lengths[low]
            long = self._lengths[high]
            if short + long > free_space:
                high = bisect_right(self._lengths, free_space - short) - 1
                continue
            if short + long > best_sum and (low < high or len(self._items[short]) > 1):
                best_pair, best_sum = (long, short), short + long
            low += 1
        return best_pair


def _split_documents(
    encoder: DocumentEncoder, capacity: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    ids = encoder.encode(docs["text"])
    doc_indices, starts, lengths = split_lengths(ids.lengths, capacity)
    pieces = RaggedArray.of_lengths(ids.values, lengths)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": (starts // capacity).astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids_crc32": [zlib.crc32(piece.astype("<u4")) for piece in pieces],
            "ids": pieces.to_binary(),
        }
    )


def _pack_shard(capacity: int, shards: int, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("rank")
    shard = pieces["shard"][0].as_py()
    lengths = pieces["length"].to_pylist()
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_index, items in enumerate(best_two_fit(lengths, capacity)):
        offset = 0
        for item in items:
            sequence_ids[item], offsets[item] = bin_index * shards + shard, offset
            offset += lengths[item]
    placements = pieces.drop_columns(["rank", "shard"]).append_column(
        "sequence_id", [sequence_ids]
    )
    return placements.append_column("offset", [offsets])


def _unpack_ids(id_type: str, rows: pa.RecordBatch) -> pa.RecordBatch:
    ids = RaggedArray.of_binary(rows["ids"], id_type)
    id_lists = RaggedArray(ids.values.astype(np.int32), ids.bounds).to_lists()
    return rows.drop_columns(["ids"]).append_column("ids", id_lists)
