"""Store a corpus as Huffman-encoded token files, in ascending ``doc_id`` order.

An output version contains a manifest with the Huffman code, the shard files, and a Parquet table
``shards`` with each shard's starting token offset. All numbers in a shard are little-endian:

========  ==========================================================================
payload   the encoded bytes of each document
offsets   per block of each document: its bit offset in the document's bytes (u32)
index     per document: ``doc_id`` (i64), non-null flag (u8), tokens (u32), bytes (u32)
footer    document count (u64), block count (u64), then the magic bytes ``FWHUFF01``
========  ==========================================================================
"""

import base64
import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from fleetweave.llm.common.arrays import RaggedArray, lengths_to_bounds, run_starts
from fleetweave.llm.common.files import create_file, open_file
from fleetweave.llm.common.frames import select_id_and_text, materialize
from fleetweave.llm.common.tasks import (
    Batches,
    map_partitions,
    map_slices,
    slice_batches,
)
from fleetweave.llm.tokens.huffman import CHECKPOINT_TYPE, EncodedDocuments, HuffmanCode
from fleetweave.llm.tokens.tokenizer import TEXT_SLICE_BYTES, DocumentEncoder
from fleetweave.operators.numbering import with_running_total
from fleetweave.storage.files import Folder
from fleetweave.storage.scratch import StagedTable, discard, scratch_scope
from fleetweave.storage.versions import VersionedFolder

_MAGIC = b"FWHUFF01"
_FOOTER = struct.Struct("<QQ8s")
_INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("ids", "<u4"), ("bytes", "<u4")]
)
_SHARD_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_SORT_COLUMNS = ("doc_id", "content", "row")
_CODING_BYTES = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 20,
    block_size: int = 256,
    shard_tokens: int = 1 << 23,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and publish the result as a version of ``path``.

    Texts are tokenized once. The Huffman code is built from global token counts, and documents are
    encoded before sorting, so only compressed bytes are shuffled. Each task streams one range
    partition into a shard, which holds ``shard_tokens`` tokens on average.

    A null or empty text yields only ``end_id``, and a document is never split across shards,
    regardless of length. Every row is written: null ``doc_id`` values sort first, and ties are
    broken by content hash. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder.load(spark, tokenizer_path, end_id)
    with VersionedFolder(spark, path).publish() as version, scratch_scope():
        code, encoded = _encode_corpus(
            select_id_and_text(docs), encoder, max_code_bits, block_size
        )
        shard_count = max(1, math.ceil((encoded.metrics["tokens"] or 0) / shard_tokens))
        sorted_docs = encoded.frame.repartitionByRange(
            shard_count, *_SORT_COLUMNS
        ).sortWithinPartitions(*_SORT_COLUMNS)
        write_shard = partial(_write_shard, Folder(spark, version.path).uri)
        shards = materialize(
            map_partitions(sorted_docs, write_shard, _SHARD_SCHEMA)
        ).frame
        with_running_total(shards, ["file"], "n_tokens", "start").write.parquet(
            f"{version.path}/shards"
        )
        code_lengths = base64.b64encode(code.lengths.tobytes()).decode()
        version.manifest.update(
            code_lengths=code_lengths, block_size=block_size, end_id=end_id
        )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode the current version of ``path``, shard by shard.

    Returns each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32``
    (checksum of the decoded ids as little-endian 32-bit integers) and, if ``with_ids``, ``ids``.
    """
    version = VersionedFolder(spark, path).current()
    code_lengths = np.frombuffer(
        base64.b64decode(version.manifest["code_lengths"]), np.uint8
    )
    code = HuffmanCode(code_lengths, version.manifest["block_size"])
    shards = spark.read.schema("file string, start bigint").parquet(
        f"{version.path}/shards"
    )
    read_shards = partial(_read_shards, Folder(spark, version.path).uri, code, with_ids)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_partitions(
        shards.repartitionByRange(max(1, shards.count()), "file"),
        read_shards,
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def _encode_corpus(
    texts: DataFrame, encoder: DocumentEncoder, max_bits: int, block_size: int
) -> tuple[HuffmanCode, StagedTable]:
    tokenize = partial(_tokenize, encoder)
    tokens = materialize(
        map_slices(texts, tokenize, "doc_id bigint, ids binary", TEXT_SLICE_BYTES)
    )
    count_ids = partial(_count_ids, encoder)
    partition_counts = map_partitions(
        tokens.frame.select("ids"), count_ids, "id bigint, count bigint"
    )
    totals = partition_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(encoder.id_count, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()

    code = HuffmanCode.for_counts(counts, max_bits, block_size)
    schema = "doc_id bigint, n_tokens bigint, checkpoints binary, payload binary"
    encode = partial(_encode, code, encoder.id_type)
    tie_breakers = {
        "content": xxhash64("payload"),
        "row": monotonically_increasing_id(),
    }
    encoded = map_slices(tokens.frame, encode, schema, _CODING_BYTES, "ids")
    staged = materialize(encoded.withColumns(tie_breakers), tokens=F.sum("n_tokens"))
    discard(tokens)
    return code, staged


def _tokenize(encoder: DocumentEncoder, docs: pa.RecordBatch) -> pa.RecordBatch:
    ids = encoder.encode(docs["text"])
    return pa.record_batch({"doc_id": docs["doc_id"], "ids": ids.to_binary()})


def _count_ids(encoder: DocumentEncoder, batches: Batches) -> Batches:
    counts = np.zeros(encoder.id_count, np.int64)
    for docs in slice_batches(batches, _CODING_BYTES, "ids"):
        ids = RaggedArray.of_binary(docs["ids"], encoder.id_type)
        counts += np.bincount(ids.values, minlength=len(counts))
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})


def _encode(code: HuffmanCode, id_type: str, docs: pa.RecordBatch) -> pa.RecordBatch:
    encoded = code.encode(RaggedArray.of_binary(docs["ids"], id_type))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": encoded.id_counts,
            "checkpoints": encoded.checkpoints.to_binary(),
            "payload": encoded.payloads.to_binary(),
        }
    )


def _write_shard(folder_uri: str, batches: Batches) -> Batches:
    filename = f"shard-{TaskContext.get().partitionId():09d}.huff"
    entries = [np.empty(0, _INDEX_ENTRY)]
    checkpoints = [np.empty(0, CHECKPOINT_TYPE)]
    with create_file(folder_uri, filename) as file:
        for docs in batches:
            payloads = RaggedArray.of_binary(docs["payload"])
            file.write(payloads.values)
            checkpoints.append(
                RaggedArray.of_binary(
                    docs["checkpoints"], CHECKPOINT_TYPE
                ).values.copy()
            )
            entries.append(_build_index_entries(docs, payloads.lengths))
        index = np.concatenate(entries)
        offsets = np.concatenate(checkpoints)
        file.write(offsets.tobytes() + index.tobytes())
        file.write(_FOOTER.pack(len(index), len(offsets), _MAGIC))
        file_size = file.tell()
    totals = {
        "n_documents": len(index),
        "n_tokens": int(index["ids"].sum()),
        "n_bytes": file_size,
    }
    yield pa.RecordBatch.from_pylist([{"file": filename} | totals])


def _build_index_entries(docs: pa.RecordBatch, payload_sizes: np.ndarray) -> np.ndarray:
    entries = np.empty(docs.num_rows, _INDEX_ENTRY)
    entries["doc_id"] = docs["doc_id"].fill_null(0).to_numpy()
    entries["has_id"] = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    entries["ids"], entries["bytes"] = docs["n_tokens"].to_numpy(), payload_sizes
    return entries


def _read_shards(
    folder_uri: str, code: HuffmanCode, with_ids: bool, batches: Batches
) -> Batches:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        for index, token_offsets, ids in _decode_shard(
            f"{folder_uri}/{shard['file']}", code
        ):
            columns = {
                "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                "start": shard["start"] + token_offsets,
                "n_tokens": ids.lengths,
                "ids_crc32": [zlib.crc32(document.astype("<u4")) for document in ids],
            }
            yield pa.record_batch(
                columns | {"ids": ids.to_lists()} if with_ids else columns
            )


def _decode_shard(
    uri: str, code: HuffmanCode
) -> Iterator[tuple[np.ndarray, np.ndarray, RaggedArray]]:
    """Yield index entries, shard-relative token offsets and token ids per batch of documents."""
    with open_file(uri) as file:
        index, bit_offsets = _read_index(file, uri)
        id_counts = index["ids"].astype(np.int64)
        checkpoints = RaggedArray.of_lengths(bit_offsets, code.block_counts(id_counts))
        token_offsets = lengths_to_bounds(id_counts)
        byte_offsets = lengths_to_bounds(index["bytes"])
        file.seek(0)
        for start, end in pairwise(
            [*run_starts(byte_offsets[:-1] // _CODING_BYTES), len(index)]
        ):
            doc_indices = np.arange(start, end)
            data = _read_array(file, "u1", byte_offsets[end] - byte_offsets[start])
            payloads = RaggedArray.of_lengths(data, index["bytes"][doc_indices])
            encoded = EncodedDocuments(
                id_counts[doc_indices], checkpoints.take(doc_indices), payloads
            )
            yield index[doc_indices], token_offsets[doc_indices], code.decode(encoded)


def _read_index(file: pa.NativeFile, uri: str) -> tuple[np.ndarray, np.ndarray]:
    file.seek(max(0, file.size() - _FOOTER.size))
    doc_count, block_count, magic = _FOOTER.unpack(file.read().ljust(_FOOTER.size))
    if magic != _MAGIC:
        raise ValueError(f"{uri} is not a complete token file")
    metadata_bytes = (
        doc_count * _INDEX_ENTRY.itemsize
        + block_count * np.dtype(CHECKPOINT_TYPE).itemsize
    )
    file.seek(file.size() - _FOOTER.size - metadata_bytes)
    offsets = _read_array(file, CHECKPOINT_TYPE, block_count)
    return _read_array(file, _INDEX_ENTRY, doc_count), offsets


def _read_array(file: pa.NativeFile, dtype: np.dtype | str, count: int) -> np.ndarray:
    return np.frombuffer(file.read(int(count) * np.dtype(dtype).itemsize), dtype, count)
