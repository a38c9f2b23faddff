"""End-to-end pipeline tests on a synthetic corpus, plus per-stage edge case tests."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetweave.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENTS,
    documents,
    edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.llm.test_tokens import WORD_BPE, reference_token_ids

PASSAGE = generate_text("passage", 60)
CLEAN = {i: generate_text(i, 80 + i) for i in range(200)}
WITH_SHARED_PASSAGE = {
    i: f"{generate_text(i)} {i}{PASSAGE}{i % 10} end" for i in range(200, 205)
}
# "zork" is a synthetic placeholder for a toxic word.
TOXIC = {i: f"{generate_text(i, 180)} zork" for i in range(300, 330)}
DUPLICATES = {400: CLEAN[7], 401: f"{CLEAN[150]} and a new ending"}
LOW_QUALITY = {
    500: None,
    501: "too short",
    502: generate_text(502).upper(),
    503: "on and on " * 40,
}


def write_tables(tables_dir, texts):
    rows = [
        {"doc_id": i, "text": text, "lang": "en", "source": "web"}
        for i, text in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS), tables_dir / "documents.parquet"
    )
    labels = [
        {"doc_id": i, "quality": 1, "toxic": int(i in TOXIC)} for i in range(0, 330, 2)
    ]
    pq.write_table(pa.Table.from_pylist(labels), tables_dir / "labels.parquet")
    return str(tables_dir)


def test_packed_token_ids_reflect_all_stages(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, CLEAN | WITH_SHARED_PASSAGE | TOXIC | DUPLICATES | LOW_QUALITY
    )
    packed, sequence_lengths = {}, defaultdict(int)
    for row in sorted(
        records(corpus_pipeline.run(spark, tables_dir)), key=lambda row: row["offset"]
    ):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
        packed[row["doc_id"]] = row["ids"]
    assert max(sequence_lengths.values()) <= 4096
    assert packed.keys().isdisjoint(DUPLICATES | LOW_QUALITY)
    assert packed.keys() >= CLEAN.keys()
    assert len(packed.keys() & TOXIC) < 0.25 * len(TOXIC)
    assert packed.keys() & WITH_SHARED_PASSAGE
    texts = CLEAN | WITH_SHARED_PASSAGE | TOXIC
    assert packed == {
        i: reference_token_ids(WORD_BPE, texts[i].replace(PASSAGE, ""), 1)
        for i in packed
    }


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_returns_document_schema(
    spark, tmp_path, name, apply_stage
):
    docs = materialize(
        with_conflicting_columns(documents(spark, edge_case_documents()))
    )
    result = apply_stage(spark, docs, write_tables(tmp_path, {})).toArrow()
    assert (result.schema.names, result.schema.types) == (
        DOCUMENTS.names,
        DOCUMENTS.types,
    )
    allowed_counts = {
        "quality_rules": [2],
        "minhash_near_dedup": [1],
        "suffix_array_dedup": [0],
    }
    assert result["doc_id"].to_pylist().count(903) in allowed_counts.get(name, [0, 2])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {})).count() == 0
