"""Near-duplicate text detection using bottom-k MinHash sketches with exact verification.

A single hash function maps each text to a set of shingle hashes, and the sketch keeps the k
smallest. Texts that share the posting list of a sketch value are candidates. Their Jaccard
similarity is estimated from the sketch of their union, and pairs that pass are verified on their
full shingle sets.

Two optimizations keep the cost from growing quadratically with posting list length:

* Prefix filtering: a sketch is indexed only under its rarest values, and only under enough of them
  that any pair with a passing estimate still shares a posting list. Passages that are common
  across the corpus sort last and are rarely indexed.
* Blocking: pairs are never materialized. Likely matches are partitioned into blocks of bounded
  size, and each task returns a spanning forest of its block. Two blocks are then compared only if
  a posting list contains texts from both that are not yet connected. A large group of
  near-duplicates thus takes linear work, and no candidate that could change a component is skipped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fleetweave.llm.common.arrays import RaggedArray
from fleetweave.llm.common.frames import (
    TEXT_KEY,
    select_id_and_text,
    deduplicate_by_key,
    unpack_row,
    pack_row,
    materialize,
    text_key,
)
from fleetweave.llm.common.tasks import map_groups, map_slices
from fleetweave.llm.dedup import groups, shingles
from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import StagedTable, discard

_SKETCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, text_salt bigint, n_shingles bigint, "
    "print_high bigint, print_low bigint, sketch array<bigint>"
)
_SLICE_BYTES = 2 << 20
# For block sizing, a text counts as one unit, plus one per this many shingles.
_SHINGLES_PER_UNIT = 2_000


@dataclass(frozen=True)
class MinHashSettings:
    """Texts match if the Jaccard similarity of their ``width``-word shingles reaches ``percent``.

    A sketch estimate may fall up to ``margin`` standard deviations below that threshold. With the
    defaults, the false negative rate for pairs exactly at the threshold is under one in a million.
    ``block_texts`` limits the number of short texts per block.
    """

    width: int = 5
    percent: int = 75
    sketch_size: int = 128
    margin: float = 5.3
    block_texts: int = 500

    def least_estimate(self, set_size: Column) -> Column:
        """Return the minimum estimate for a set's candidates, exact if the union fits a sketch."""
        threshold = self.percent / 100
        k = self.sketch_size
        union_size = greatest(set_size / threshold, lit(k))
        variance = threshold * (1 - threshold) / k * (union_size - k) / (union_size - 1)
        return greatest(threshold - self.margin * sqrt(variance) - 1e-9, lit(1e-9))


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is
    true if that is the row's own id. Texts of any length are compared in full, and the threshold is
    inclusive. Null texts and texts without words never match. Duplicate rows each produce an output
    row. A null ``doc_id`` is used as the component id only if the component has no other id. Other
    columns are ignored, and empty input produces empty output.
    """
    return _with_leaders(docs, settings).select(
        "doc_id", "n_shingles", *groups.membership_columns()
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per component of :func:`find_near_duplicates`.

    The row with the smallest ``doc_id`` is kept. Rows with the same id and text are deduplicated.
    """
    leaders = (
        _with_leaders(docs, settings)
        .filter("claim <=> leader")
        .select(*TEXT_KEY)
        .distinct()
    )
    deduplicated = deduplicate_by_key(pack_row(docs, **text_key()), TEXT_KEY)
    return unpack_row(deduplicated.join(leaders, TEXT_KEY, "left_semi"))


def _with_leaders(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = select_id_and_text(docs).withColumns(text_key())
    sketches = materialize(
        map_slices(
            texts, partial(_compute_sketches, settings), _SKETCH_SCHEMA, _SLICE_BYTES
        )
    )
    keyed_sketches = sketches.frame.select(
        "*", groups.leader_sort_key("doc_id", *TEXT_KEY)
    )
    nodes = groups.deduplicate_by_fingerprint(keyed_sketches, "n_shingles", "sketch")
    rows = materialize(keyed_sketches.drop("sketch"))
    discard(sketches)

    candidates = _find_candidates(nodes.frame, texts, settings)
    labels = _connect_candidates(candidates.frame, settings)
    result = groups.with_leaders(rows.frame, nodes.frame, labels)
    discard(nodes, candidates)
    return result


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> StagedTable:
    """Return candidate nodes with their text and the shared values that index them (``posted``).

    ``home`` is the blocking key: the smallest node id with any of these values. Near-duplicates
    tend to share it.
    """
    thresholded = nodes.withColumn("least", settings.least_estimate(col("n_shingles")))
    min_overlap = ceil(col("least") * size("sketch")).cast("int").alias("overlap")
    sketch_values = thresholded.select("node", min_overlap, "sketch").select(
        "node", "overlap", explode("sketch").alias("value")
    )
    aggregates = count("*").alias("count"), F.min("node").alias("first")
    shared_values = materialize(
        sketch_values.groupBy("value").agg(*aggregates).filter("count > 1")
    )

    # A match shares at least `overlap` of the node's values, so at least one is outside the
    # `overlap - 1` most frequent. Both nodes are indexed under the rarest value they share.
    by_frequency = sort_array(collect_list(struct("count", "value", "first")))
    prefixes = (
        salted_join(
            sketch_values, shared_values.frame, ["value"], counts=shared_values.frame
        )
        .groupBy("node", "overlap")
        .agg(by_frequency.alias("values"))
        .filter("size(values) >= overlap")
        .selectExpr("node", "slice(values, 1, size(values) - overlap + 1) AS prefix")
        .selectExpr("node", "prefix.value AS posted", "array_min(prefix.first) AS home")
    )
    weight = (1 + floor(col("n_shingles") / _SHINGLES_PER_UNIT)).alias("weight")
    keys = thresholded.select(
        "node", "least", weight, "claim.text_hash", "claim.text_salt"
    )
    distinct_texts = deduplicate_by_key(texts.drop("doc_id"), TEXT_KEY)
    candidates = materialize(
        prefixes.join(keys, "node").join(distinct_texts, TEXT_KEY).drop(*TEXT_KEY)
    )
    discard(shared_values)
    return candidates


def _connect_candidates(candidates: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return component labels for all nodes with at least one verified match."""
    initial_pools = _with_block_counts(
        candidates.withColumn("pool", col("home")), settings
    )
    # Hash each text to two blocks of its pool, so that the blocks of a large component overlap.
    parts = explode(
        array_distinct(array(_hash_to_block(seed=0), _hash_to_block(seed=1)))
    ).alias("part")
    blocks = initial_pools.frame.select("*", parts, col("node").alias("label"))
    block_id = xxhash64("pool", "part")
    intra_block_edges = _link_blocks(
        blocks.withColumns({"block": block_id, "other": block_id}), settings
    )
    labels = groups.label_components(intra_block_edges.frame)

    pools = _with_block_counts(
        _split_out_large_components(initial_pools.frame, labels, settings), settings
    )
    cross_block_edges = _link_blocks(
        _explode_unresolved_block_pairs(pools.frame), settings
    )
    if cross_block_edges.rows:
        labels = groups.label_components(
            intra_block_edges.frame.union(cross_block_edges.frame)
        )
    discard(initial_pools, intra_block_edges, pools, cross_block_edges)
    return labels


def _with_block_counts(members: DataFrame, settings: MinHashSettings) -> StagedTable:
    """Add ``parts``, the number of blocks that each member's ``pool`` needs."""
    block_count = (
        ceil(F.sum("weight") / settings.block_texts).cast("int").alias("parts")
    )
    pool_sizes = materialize(
        members.groupBy("pool").agg(block_count, count("*").alias("count"))
    )
    multi_block_pools = pool_sizes.frame.filter("parts > 1").drop("count")
    joined = salted_join(members, multi_block_pools, ["pool"], "left", pool_sizes.frame)
    result = materialize(joined.fillna({"parts": 1}))
    discard(pool_sizes)
    return result


def _hash_to_block(seed: int) -> Column:
    return pmod(F.hash("node", lit(seed)), "parts")


def _split_out_large_components(
    members: DataFrame, labels: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Move large components into their own pools so that the remaining texts need few blocks.

    Single-block pools are marked ``settled``, as all their candidates have already been compared.
    """
    sizes = labels.groupBy("label").count()
    large_components = materialize(
        sizes.filter(col("count") * 4 > settings.block_texts)
    ).frame
    joined = salted_join(
        groups.with_component_labels(members, labels),
        large_components,
        ["label"],
        "left",
        sizes,
    )
    is_single_block = col("parts") == 1
    split_label = when(~is_single_block & col("count").isNotNull(), col("label"))
    regrouped = joined.withColumns(
        {"settled": is_single_block, "pool": xxhash64("home", split_label)}
    )
    return regrouped.drop("parts", "count")


def _explode_unresolved_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member per ``other`` block that may have a candidate in another component."""
    postings = members.select(
        "node", "label", "pool", "parts", "settled", explode("posted").alias("value")
    )
    grouped = postings.groupBy(
        "value", col("pool").alias("to"), col("parts").alias("to_parts")
    )
    aggregates = (
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        count("*").alias("count"),
    )
    posting_stats = materialize(grouped.agg(*aggregates)).frame
    target_pools = (
        salted_join(
            postings, posting_stats.drop("count"), ["value"], counts=posting_stats
        )
        .filter("(low <> label OR high <> label) AND (`to` <> pool OR NOT settled)")
        .select("node", "to", "to_parts")
        .distinct()
    )
    target_part = explode(sequence(lit(0), col("to_parts") - 1))
    replicated = members.join(target_pools, "node").withColumn("to_part", target_part)
    return replicated.withColumns(
        {
            "block": xxhash64("pool", _hash_to_block(seed=0)),
            "other": xxhash64("to", "to_part"),
        }
    )


def _link_blocks(members: DataFrame, settings: MinHashSettings) -> StagedTable:
    """Compare each member's ``block`` with its ``other`` block and return edges between labels."""
    pair_key = least("block", "other").alias("low"), greatest("block", "other").alias(
        "high"
    )
    tiles = members.select(*pair_key, "block", "label", "least", "posted", "text")
    find_edges = partial(_link_tile, settings)
    return materialize(
        map_groups(tiles, ["low", "high"], find_edges, "src bigint, dst bigint")
    )


def _compute_sketches(
    settings: MinHashSettings, docs: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = shingles.build_shingle_sets(docs["text"], settings.width)
    digests = np.frombuffer(b"".join(map(xxh3_128_digest, shingle_sets)), np.int64)
    columns = {name: docs[name] for name in ("doc_id", *TEXT_KEY)} | {
        "n_shingles": shingle_sets.lengths
    }
    for i, name in enumerate(groups.FINGERPRINT_COLUMNS):
        columns[name] = pa.array(digests[i::2], mask=shingle_sets.lengths == 0)
    return pa.record_batch(
        columns | {"sketch": shingle_sets.heads(settings.sketch_size).to_lists()}
    )


def _link_tile(settings: MinHashSettings, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the verified matches within one block or between two blocks."""
    shingle_sets = shingles.build_shingle_sets(
        tile["text"].combine_chunks(), settings.width
    )
    sketches = shingles.build_sketch_matrix(shingle_sets, settings.sketch_size)
    list_ids, posting_lists = _build_inverted_index(
        RaggedArray.of_lists(tile["posted"])
    )
    min_estimates, blocks, old_labels = (
        tile[name].to_numpy() for name in ("least", "block", "label")
    )
    is_single_block = tile["low"][0] == tile["high"][0]
    labels = old_labels.copy()
    for i in range(len(shingle_sets) - 1):
        is_eligible = (labels != labels[i]) & ((blocks != blocks[i]) | is_single_block)
        is_eligible[:i] = False
        if not is_eligible.any():
            continue
        overlaps = np.bincount(
            posting_lists.take(list_ids[i]).values, minlength=len(shingle_sets)
        )
        candidates = np.flatnonzero(is_eligible & (overlaps > 0))
        estimates = shingles.estimate_similarity(sketches[i], sketches[candidates])
        candidates = candidates[
            estimates >= np.maximum(min_estimates[i], min_estimates[candidates])
        ]
        candidate_sets = shingle_sets.take(candidates)
        intersection_sizes = shingles.intersection_sizes(
            shingle_sets[i], candidate_sets
        )
        union_sizes = len(shingle_sets[i]) + candidate_sets.lengths - intersection_sizes
        matches = candidates[100 * intersection_sizes >= settings.percent * union_sizes]
        labels_to_merge = labels[np.append(matches, i)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {"src": old_labels[labels != old_labels], "dst": labels[labels != old_labels]}
    )


def _build_inverted_index(prefixes: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return the posting list ids for each text, and the text indices in each posting list."""
    _, list_ids, list_sizes = np.unique(
        prefixes.values, return_inverse=True, return_counts=True
    )
    posting_lists = RaggedArray.of_lengths(
        prefixes.owners[np.argsort(list_ids)], list_sizes
    )
    return RaggedArray(list_ids, prefixes.bounds), posting_lists
