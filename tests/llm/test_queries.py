"""Tests for production settings on the sample tables, against brute force and held-out labels."""

import hashlib
import html
import itertools
import math
import re
import zlib
from statistics import mean

import pyarrow.parquet as pq
import pytest

from fleetweave.llm.__main__ import QUERIES, main
from tests.llm import test_embeddings, test_minhash, test_passages, test_quality
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, crc32, reference_token_ids
from tests.support.compare import assert_rows, parametrize_fleets, rows


@pytest.fixture(scope="session")
def queries():
    return QUERIES


def read(folder, table, *columns):
    return rows(pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)))


@pytest.fixture
def docs(folder):
    return sorted(read(folder, "documents", "doc_id", "text"))


@parametrize_fleets("packed_pieces", "medium")
def test_packing_is_within_one_sequence_of_lower_bound(result, docs):
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(chunk := ids[start : start + 4096]),
            crc32(chunk),
        )
        for doc_id, ids in (
            (doc_id, reference_token_ids(WORD_BPE, text, 1)) for doc_id, text in docs
        )
        for start in range(0, len(ids), 4096)
    ]
    assert_rows(
        result.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    min_sequences = math.ceil(sum(row[3] for row in expected) / 4096)
    assert len(result["sequence_id"].unique()) <= min_sequences + 1


@parametrize_fleets("repeated_passages", "medium")
def test_repeated_passages(result, docs):
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in test_passages.brute_force(docs, 200)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert result.column_names == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert_rows(result, expected)


@parametrize_fleets("near_duplicates", "medium")
def test_near_duplicates(result, docs):
    assert_rows(result, test_minhash.brute_force(docs))


@parametrize_fleets("similar_embeddings", "medium")
def test_similar_embeddings(result, folder):
    vectors = read(folder, "embeddings", "vec_id", "embedding")
    assert_rows(result, test_embeddings.brute_force(vectors))


@parametrize_fleets("token_file_index", "medium")
def test_token_files(result, docs):
    ids = [reference_token_ids(BYTE_BPE, text, 0) for _, text in docs]
    offsets = itertools.accumulate(map(len, ids), initial=0)
    assert_rows(result, zip(dict(docs), offsets, map(len, ids), map(crc32, ids)))


@parametrize_fleets("document_languages", "medium")
def test_language_accuracy_on_held_out_documents(result, folder):
    labels = dict(read(folder, "documents", "doc_id", "lang"))
    predictions = {
        row["doc_id"]: row["lang_pred"] for row in result.to_pylist() if row["held_out"]
    }
    assert predictions.keys() == {
        i for i in labels if zlib.crc32(str(i).encode()) % 4 == 2
    }
    assert mean(labels[doc_id] == lang for doc_id, lang in predictions.items()) > 0.98


@parametrize_fleets("quality_verdicts", "medium")
def test_quality_predictions_match_labels(result, docs, folder):
    base_metrics = result.select([*test_quality.BASE_COLUMNS, "base_failed"])
    assert_rows(base_metrics, [test_quality.base_counts(*doc) for doc in docs])
    passed = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        label
        for label in read(folder, "labels", "doc_id", "quality")
        if label[0] in passed
    ]
    assert (
        mean(passed[doc_id] for doc_id, is_high_quality in labels if is_high_quality)
        > 0.99
    )
    assert (
        mean(
            passed[doc_id] for doc_id, is_high_quality in labels if not is_high_quality
        )
        < 0.15
    )


@parametrize_fleets("page_texts", "medium")
def test_extracted_page_text_matches_article_content(result, folder):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = read(folder, "pages", "page_id", "url", "html")
    assert_rows(
        result,
        [
            (i, url, extract_article(page), len(extract_article(page)))
            for i, url, page in pages
        ],
    )


def test_cli_writes_query_result(spark, fleets, tmp_path, capsys):
    main(["similar_embeddings", f"--tables={fleets['small']}", f"--output={tmp_path}"])
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_rows(
        output_df.select("vec_id"), read(fleets["small"], "embeddings", "vec_id")
    )
