"""Tests for retry idempotency: every Python task fails once, right after completing its work."""

import uuid

import pytest
from pyspark import TaskContext

from fleetweave.llm.dedup.minhash import find_near_duplicates
from fleetweave.llm.dedup.passages import PassageSettings
from fleetweave.llm.tokens.store import read_token_files, write_token_files
from fleetweave.llm.tokens.tokenizer import resolve_tokenizer_path
from fleetweave.llm.web.archives import convert_arc_files, read_warc_files
from tests.llm import test_minhash, test_passages
from tests.llm.support import documents, generate_text
from tests.llm.test_archives import LONG, SHORT, arc_file
from tests.llm.test_tokens import BYTE_BPE, crc32, reference_token_ids
from tests.support.compare import assert_rows

ROWS = [(i, f"{generate_text(i, 4)} {generate_text(i % 8, 100)}") for i in range(20)]


@pytest.fixture(autouse=True)
def dying_tasks(spark, monkeypatch, tmp_path_factory):
    failure_marker_dir = tmp_path_factory.mktemp("deaths")
    df_class = type(spark.range(0))
    grouped_class = type(spark.range(0).groupBy())
    map_in_arrow = df_class.mapInArrow
    apply_in_arrow = grouped_class.applyInArrow

    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            (failure_marker_dir / uuid.uuid4().hex).touch()
            raise RuntimeError("A failure made up for the test")

    def map_with_failure(df, func, schema):
        def failing_udf(batches):
            yield from func(batches)
            fail_first_attempt()

        return map_in_arrow(df, failing_udf, schema)

    def apply_with_failure(grouped, func, schema):
        def failing_udf(group):
            result = func(group)
            fail_first_attempt()
            return result

        return apply_in_arrow(grouped, failing_udf, schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_with_failure)
    monkeypatch.setattr(grouped_class, "applyInArrow", apply_with_failure)
    yield
    assert list(failure_marker_dir.iterdir()), "no task died, so nothing was tested"


def test_retry_writes_each_document_to_token_files_once(spark, tmp_path):
    docs = documents(spark, ROWS)
    write_token_files(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE),
        end_id=0,
        shard_tokens=2000,
    )
    expected, offset = [], 0
    for doc_id, text in ROWS:
        ids = reference_token_ids(BYTE_BPE, text, 0)
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert_rows(read_token_files(spark, str(tmp_path), with_ids=False), expected)


def test_retry_writes_each_capture_to_warc_once(spark, tmp_path):
    (tmp_path / "crawl.arc").write_bytes(
        b"".join(arc_file(1, [(1, LONG), (2, LONG), (3, SHORT)]))
    )
    warc_df = read_warc_files(
        spark, convert_arc_files(spark, str(tmp_path), str(tmp_path / "warc"))
    )
    captures = warc_df.filter("record_type <> 'warcinfo'").select(
        "record_type", "payload"
    )
    assert_rows(captures, [("response", LONG), ("revisit", b""), ("response", SHORT)])


def test_retry_does_not_flag_unique_text_as_repeated(spark):
    rows = [*ROWS, (20, generate_text("alone"))]
    test_passages.assert_equals_brute_force(
        documents(spark, rows), rows, PassageSettings()
    )


def test_retry_preserves_near_duplicate_components(spark):
    assert_rows(
        find_near_duplicates(documents(spark, ROWS)), test_minhash.brute_force(ROWS)
    )
