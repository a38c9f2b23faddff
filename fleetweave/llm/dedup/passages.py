"""Exact substring deduplication: remove passages that occur more than once, using suffix sorting.

The column-wise construction in :mod:`bwt` takes one pass per symbol of the longest string, so it
suits many short strings. The corpus is converted to that shape without losing any matches:

1. Split texts into :mod:`segments`. Equal windows fall in segments with the same anchor.
2. Count the anchors in Spark, using only hashes. A non-periodic segment with a unique anchor
   contains no repeats, and identical segments are deduplicated before indexing.
3. Partition the distinct segments by anchor into collections of bounded size. A task sorts each
   collection's suffixes; adjacent suffixes with a window-length common prefix mark repeats.
4. Split skewed anchors, which have too many distinct segments (e.g. at the boundary of a widely
   quoted passage), by repeating these steps on their segments with longer anchors. The final
   anchor is the whole window, which leaves one distinct segment per anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from fleetweave.llm.common.arrays import RaggedArray, run_starts
from fleetweave.llm.common.frames import (
    TEXT_KEY,
    with_columns_once,
    deduplicate_by_key,
    unpack_row,
    pack_row,
    materialize,
    text_key,
    text_or_empty,
)
from fleetweave.llm.common.tasks import (
    Batches,
    map_partitions,
    map_slices,
    slice_batches,
)
from fleetweave.llm.dedup import segments
from fleetweave.llm.dedup.bwt import sort_suffixes
from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import StagedTable, ScratchFolder, discard

_SEGMENT_KEY = ["digest", "anchor"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HASHING_BYTES = 1 << 16


@dataclass(frozen=True)
class PassageSettings:
    """Settings for passage deduplication.

    ``window`` is the minimum length of a repeat, in bytes. The other settings only affect
    performance: a task indexes about ``collection_bytes`` at a time, and an anchor with more than
    ``crowd`` distinct segments is treated as skewed and split.
    """

    window: int = 200
    collection_bytes: int = 4 << 20
    crowd: int = 2_000

    @property
    def anchor_lengths(self) -> list[int]:
        """The initial anchor length, followed by the longer ones used to split skewed anchors."""
        return sorted(
            {max(1, self.window // 2), max(1, self.window * 7 // 8), self.window}
        )


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find all bytes covered by a window of UTF-8 bytes that occurs more than once in the corpus.

    Every occurrence counts, including the first and overlapping ones within a text. Matches never
    cross documents. Every row of ``docs`` is returned, with these columns added or replaced:

    * ``removed_spans``: the maximal runs of repeated bytes, as ``start`` and exclusive ``end``;
    * ``kept_bytes``: the remaining bytes, concatenated;
    * ``kept_text``: the remaining text, without partial characters left at span boundaries.

    Null text is treated as empty, and text shorter than the window is unchanged. Texts may have any
    length. Each row is a separate document regardless of ``doc_id``, so duplicate rows match each
    other. Empty input produces empty output.
    """
    keyed_df = pack_row(docs, **text_key())
    data = text_or_empty("row.text").cast("binary")
    texts = keyed_df.select(*TEXT_KEY, data.alias("data"))
    spans_df = _find_repeated_spans(texts, settings.anchor_lengths, settings).frame
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    joined_df = keyed_df.join(spans_df, TEXT_KEY, "left").withColumns(
        {"spans": spans, "data": data}
    )
    sliced_df = with_columns_once(
        joined_df, removed_spans=_merged(col("spans")), pieces=_slices_outside_spans()
    )
    kept_columns = {
        "kept_bytes": array_join("pieces", "").cast("binary"),
        "kept_text": array_join(transform("pieces", _trim_to_valid_utf8), ""),
    }
    return unpack_row(
        sliced_df.withColumns(kept_columns), "removed_spans", *kept_columns
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from the ``text`` column.

    Documents that become empty are dropped. Those without repeats are unchanged, even if their
    text is null.
    """
    packed_df = pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    annotated_df = find_repeated_passages(packed_df, settings)
    is_unchanged = size("removed_spans") == 0
    retained_df = annotated_df.filter(is_unchanged | (col("kept_text") != ""))
    text = when(is_unchanged, col("text")).otherwise(col("kept_text"))
    return unpack_row(retained_df.withColumn("text", text), "text")


def _find_repeated_spans(
    texts: DataFrame, anchor_lengths: list[int], settings: PassageSettings
) -> StagedTable:
    """Return the sorted ``spans`` covered by repeated windows, for each text that has any."""
    shared_segments = _find_shared_segments(texts, settings.window, anchor_lengths[0])
    variants = materialize(
        shared_segments.frame.groupBy(*_SEGMENT_KEY).agg(
            count("*").alias("count"),
            F.first("contested").alias("contested"),
            *[F.first(name).alias(name) for name in (*TEXT_KEY, "start", "length")],
        )
    )
    matches = _compare_variants(
        texts, variants.frame.filter("contested"), anchor_lengths, settings
    )
    full_span = array(_span(lit(0), col("length")))
    segment_spans_df = variants.frame.join(matches.frame, _SEGMENT_KEY, "left").select(
        *_SEGMENT_KEY,
        when(col("count") > 1, full_span).otherwise(col("spans")).alias("spans"),
    )
    occurrences_df = shared_segments.frame.select(
        *_SEGMENT_KEY, *TEXT_KEY, col("start").alias("shift")
    )
    joined_df = salted_join(
        occurrences_df, segment_spans_df.dropna(), _SEGMENT_KEY, counts=variants.frame
    )
    span = _span(col("shift") + col("start"), col("shift") + col("end"))
    by_text = joined_df.select(*TEXT_KEY, "shift", inline("spans")).groupBy(*TEXT_KEY)
    result = materialize(by_text.agg(sort_array(collect_set(span)).alias("spans")))
    discard(shared_segments, variants, matches)
    return result


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> StagedTable:
    """Return the candidate segments that may contain a repeat.

    Segments with the same anchor are identical unless flagged as ``contested``.
    """
    segment_batch = partial(segments.cut_segments, window, anchor_bytes)
    all_segments = materialize(
        map_slices(texts, segment_batch, segments.SCHEMA, _HASHING_BYTES, "data")
    )
    needs_comparison = (F.min("digest") != F.max("digest")) | bool_or("periodic")
    anchor_counts_df = all_segments.frame.groupBy("anchor").agg(
        count("*").alias("count"), needs_comparison.alias("contested")
    )
    anchors = materialize(anchor_counts_df.filter("count > 1 OR contested"))
    lookup_df = anchors.frame.drop("count")
    shared_segments = materialize(
        salted_join(all_segments.frame, lookup_df, ["anchor"], counts=anchors.frame)
    )
    discard(all_segments, anchors)
    return shared_segments


def _compare_variants(
    texts: DataFrame,
    variants: DataFrame,
    anchor_lengths: list[int],
    settings: PassageSettings,
) -> StagedTable:
    """Return the ``spans`` that repeat across distinct segments or within a single segment."""
    segment_data = materialize(
        _with_segment_bytes(variants, texts, settings.crowd),
        crowded=count_if("crowded"),
    )
    should_split = segment_data.metrics["crowded"] and len(anchor_lengths) > 1
    indexable_df = (
        segment_data.frame.filter("NOT crowded") if should_split else segment_data.frame
    )
    scratch_folder = ScratchFolder(texts.sparkSession)
    spans_df = map_partitions(
        indexable_df.drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor"),
        partial(_index_partition, settings, anchor_lengths[0], scratch_folder.uri),
        f"digest bigint, anchor bigint, spans {_SPANS_TYPE}",
    )
    staged_tables = [segment_data]
    if should_split:
        skewed_df = segment_data.frame.filter("crowded").select(*_SEGMENT_KEY, "data")
        staged_tables.append(
            _find_repeated_spans(
                skewed_df.toDF(*TEXT_KEY, "data"), anchor_lengths[1:], settings
            )
        )
        spans_df = spans_df.union(staged_tables[-1].frame)
    result = materialize(spans_df)
    discard(*staged_tables)
    scratch_folder.discard()
    return result


def _with_segment_bytes(
    variants: DataFrame, texts: DataFrame, skew_threshold: int
) -> DataFrame:
    """Return each distinct segment's ``data``, with a ``crowded`` flag for skewed anchors."""
    anchor_counts_df = variants.groupBy("anchor").count()
    with_counts_df = salted_join(
        variants.drop("count"), anchor_counts_df, ["anchor"], counts=anchor_counts_df
    )
    segment_ref = struct(
        *_SEGMENT_KEY,
        "start",
        "length",
        (col("count") > skew_threshold).alias("crowded"),
    )
    refs_df = with_counts_df.groupBy(*TEXT_KEY).agg(
        collect_list(segment_ref).alias("wanted")
    )
    joined_df = deduplicate_by_key(texts, TEXT_KEY).join(refs_df, TEXT_KEY)
    exploded_df = joined_df.select("data", inline("wanted"))
    data = col("data").substr(col("start") + 1, col("length"))
    return exploded_df.select(*_SEGMENT_KEY, "crowded", data.alias("data"))


def _index_partition(
    settings: PassageSettings, anchor_bytes: int, folder_uri: str, batches: Batches
) -> Batches:
    for collection in _rebatch_by_anchor(batches, settings.collection_bytes):
        for rows, strings, window in _compact_for_indexing(
            collection, settings.window, anchor_bytes
        ):
            suffixes = sort_suffixes(strings, window, folder_uri)
            matches = np.flatnonzero(suffixes.shared == window)
            is_repeated = np.zeros(len(strings.values), bool)
            is_repeated[suffixes.starts[matches]] = is_repeated[
                suffixes.starts[matches - 1]
            ] = True
            string_indices, spans = _windows_to_spans(
                np.flatnonzero(is_repeated), strings.bounds, settings.window
            )
            matched_keys = collection.select(_SEGMENT_KEY).take(rows[string_indices])
            yield from matched_keys.append_column("spans", spans).to_batches()


def _compact_for_indexing(
    collection: pa.Table, window: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, RaggedArray, int]]:
    """Yield row indices, the strings to index for them, and the window length in those strings.

    Indexing is quadratic in string length, so an anchor's substring is replaced by its hash unless
    it occurs more than once in any of that anchor's segments.
    """
    strings = RaggedArray.of_binary(collection["data"])
    anchors = collection["anchor"].to_numpy()
    offsets = segments.find_anchor_offsets(strings, anchors, anchor_bytes)
    bytes_saved = anchor_bytes - segments.HASH_BYTES
    skip_compaction = np.isin(anchors, anchors[offsets < 0]) | (bytes_saved <= 0)
    if len(rows := np.flatnonzero(skip_compaction)):
        yield rows, strings.take(rows), window
    if len(rows := np.flatnonzero(~skip_compaction)):
        compacted = segments.compact_segments(
            strings.take(rows), anchors[rows], offsets[rows], anchor_bytes
        )
        yield rows, compacted, window - bytes_saved


def _rebatch_by_anchor(batches: Batches, collection_bytes: int) -> Iterator[pa.Table]:
    """Regroup rows sorted by anchor into tables, splitting only at anchor boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, max(1, collection_bytes // 8), "data"):
        last_anchor_start = int(run_starts(batch["anchor"].to_numpy())[-1])
        if (
            last_anchor_start
            and sum(part.nbytes for part in [*buffered, batch]) >= collection_bytes
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_anchor_start)])
            buffered, batch = [], batch.slice(last_anchor_start)
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _windows_to_spans(
    window_starts: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, pa.Array]:
    """Merge consecutive windows into spans, returning the string indices and their span lists.

    ``window_starts`` must be in ascending order.
    """
    string_indices = np.searchsorted(bounds, window_starts, "right") - 1
    runs = run_starts(string_indices, window_starts - np.arange(len(window_starts)))
    string_indices = string_indices[runs]
    starts = window_starts[runs] - bounds[string_indices]
    ends = starts + np.diff(runs, append=len(window_starts)) + window - 1
    endpoints = [starts.astype(np.int32), ends.astype(np.int32)]
    group_starts = run_starts(string_indices)
    offsets = pa.array(np.append(group_starts, len(runs)), pa.int32())
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    return string_indices[group_starts], pa.ListArray.from_arrays(offsets, spans)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    last = size(spans) - 1
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    closing = F.filter(
        spans, lambda span, i: (i == last) | (span.end < get(spans, i + 1).start)
    )
    return zip_with(
        opening, closing, lambda first, final: _span(first.start, final.end)
    )


def _slices_outside_spans() -> Column:
    """Return the slices of ``data`` outside ``spans``, as strings that may not be valid UTF-8."""
    data = col("data")
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), length(data))
    gaps = F.filter(zip_with(starts, ends, _span), lambda gap: gap.start < gap.end)
    return transform(
        gaps, lambda gap: data.substr(gap.start + 1, gap.end - gap.start).cast("string")
    )


def _trim_to_valid_utf8(piece: Column) -> Column:
    trimmed = btrim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}"))
    return coalesce(try_validate_utf8(piece), trimmed)
