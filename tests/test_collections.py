"""Performance and edge-case tests for collections of many small GEXF documents."""

from pathlib import Path

from fleetweave.sinks.gexf import read_gexf_collection, write_gexf_collection
from tests.support.compare import assert_rows, rows
from tests.support.costs import counted
from tests.support.documents import gexf_elements
from tests.support.fleets import frame

EDGE_SCHEMA = "title string, src_name string, dst_name string, label string"
NUM_DOCUMENTS = 100
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def many_edges(spark):
    return spark.range(0, 40 * NUM_DOCUMENTS, numPartitions=2).selectExpr(
        f"'app' || id % {NUM_DOCUMENTS} AS title",
        "id || '_s' AS src_name",
        "id % 7 || '_d' AS dst_name",
        "'p(1)-1' AS label",
    )


def test_xml_and_directory_names_are_computed_after_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    writer_cls = type(spark.range(0).write)
    monkeypatch.setattr(writer_cls, "text", lambda self, path: self._df.explain())
    write_gexf_collection(many_edges(spark), str(tmp_path))
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange rangepartitioning"
    )
    for expression in ("sha2(", "hex(", "format_string("):
        assert expression in post_shuffle_plan and expression not in pre_shuffle_plan


def test_small_files_are_batched_into_few_listing_and_read_tasks(spark, tmp_path):
    write_gexf_collection(many_edges(spark), str(tmp_path))
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    with counted(spark) as metrics:
        actual = read_gexf_collection(new_session, str(tmp_path)).toArrow()
    assert_rows(actual, rows(many_edges(spark)))
    assert (
        metrics["tasks"] < NUM_DOCUMENTS / 2 + 3 * spark.sparkContext.defaultParallelism
    )
    assert new_session.conf.getAll == original_conf


def test_resolves_node_labels_without_shuffling_edges(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    # The synthetic control character makes one node's label differ from its ID.
    control_char_df = frame(spark, EDGE_SCHEMA, [("app0", "\x01", "0_d", "l")])
    write_gexf_collection(many_edges(spark).union(control_char_df), str(tmp_path))
    with counted(spark) as metrics:
        actual = read_gexf_collection(spark, str(tmp_path)).toArrow()
    assert_rows(
        actual, [*rows(many_edges(spark)), ("app0", REPLACEMENT_CHAR, "0_d", "l")]
    )
    assert metrics["bytes_shuffled"] < actual.num_rows


def test_round_trip_keeps_all_edges_with_non_null_title(
    spark, tmp_path, many_partitions
):
    valid_rows = [("a/b", "x", "y", "<&>")] * 2 + [
        ("a_b", "x", "y", ""),
        ("", "", "y", " l "),
    ]
    # The two synthetic control characters become the same name after XML sanitization.
    malformed_rows = [
        ("a_b", "\x01", "\x02", None),
        ("a_b", None, "y", "l"),
        (None, "x", "y", "untitled"),
    ]
    output_path = write_gexf_collection(
        frame(spark, EDGE_SCHEMA, valid_rows + malformed_rows), str(tmp_path)
    )
    sanitized_rows = [
        ("a_b", REPLACEMENT_CHAR, REPLACEMENT_CHAR, "null"),
        ("a_b", "null", "y", "l"),
    ]
    assert_rows(read_gexf_collection(spark, str(tmp_path)), valid_rows + sanitized_rows)
    documents = map(gexf_elements, Path(output_path).glob("documents/document=*"))
    sizes = sorted((len(nodes), len(edges)) for nodes, edges in documents)
    assert sizes == [(2, 1), (2, 1), (2, 2), (5, 3)]

    write_gexf_collection(frame(spark, EDGE_SCHEMA, []), str(tmp_path))
    assert_rows(read_gexf_collection(spark, str(tmp_path)), [])
