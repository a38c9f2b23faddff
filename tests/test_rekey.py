"""Test rekeying a synthetic legacy database by replaying statements on an in-memory model."""

from fleetweave.plans import rekey
from fleetweave.sinks.delivery import BatchWriter
from fleetweave.sinks.graphdb import MERGE_RELATIONSHIPS
from fleetweave.sinks.journal import make_journal_session_factory
from fleetweave.sinks.tables import read_table
from tests.support.compare import assert_rows
from tests.support.costs import counted
from tests.support.documents import read_journal_entries
from tests.support.fleets import frame

NODES = [
    (2, "a_s", 1000),
    (10, "a_s", 5000),
    (3, "b_d", 2000),
    (4, "b_d", 1000),
    (5, "c_d", 1000),
]
RELATIONSHIPS = [
    (2, 4, "kept"),
    (10, 3, "merged"),
    (10, 5, "false"),
    (3, 2, "backwards"),
]
CREATE_INDEX_STATEMENT = "CREATE INDEX ON :Nodes(name)"
PLAN_SCHEMA = (
    "kind string, src bigint, dst bigint, node_name string, dst_name string, "
    "timestamp_ms bigint, rel_type string, outcome string"
)


def replay_journal(entries):
    nodes = {str(node_id): None for node_id, _, _ in NODES}
    labels = {(str(src), str(dst)): label for src, dst, label in RELATIONSHIPS}
    for entry in entries:
        ids = {
            properties[0]: node_id
            for node_id, properties in nodes.items()
            if properties
        }
        for row in entry["parameters"].get("rows", []):
            if entry["statement"] == rekey.NAME_NODES:
                nodes[row["src"]] = row["node_name"], row["timestamp_ms"]
            elif entry["statement"] == MERGE_RELATIONSHIPS:
                labels[ids[row["src_name"]], ids[row["dst_name"]]] = row["rel_type"]
            elif entry["statement"] == rekey.DELETE_RELATIONSHIPS:
                labels.pop((row["src"], row["dst"]), None)
            else:
                nodes.pop(row["src"], None)
                labels = {
                    edge: label
                    for edge, label in labels.items()
                    if row["src"] not in edge
                }
    return nodes, labels


def test_merges_duplicates_and_quarantines_false_relationships(spark, tmp_path):
    plan = rekey.plan_rekeying(
        frame(spark, "id bigint, name string, timestamp_ms bigint", NODES),
        frame(spark, "src bigint, dst bigint, label string", RELATIONSHIPS),
        frame(spark, "src_name string, dst_name string", [("a_s", "b_d")] * 2),
    )
    writer = BatchWriter(
        make_journal_session_factory(spark, f"{tmp_path}/journal"), batch_size=2
    )
    result = rekey.rekey_database(
        plan, writer, f"{tmp_path}/quarantine", CREATE_INDEX_STATEMENT
    )
    assert_rows(
        result.filter("outcome <> 'kept'").select("src", "dst", "outcome"),
        [(10, -1, "merged"), (4, -1, "merged"), (10, 3, "merged")]
        + [(10, 5, "dropped"), (3, 2, "dropped")],
    )
    quarantined = read_table(spark, f"{tmp_path}/quarantine").select("rel_type")
    assert_rows(quarantined, [("false",), ("backwards",)])

    entries = read_journal_entries(tmp_path / "journal")
    assert entries[0]["statement"] == CREATE_INDEX_STATEMENT
    expected = {"2": ("a_s", 5000), "3": ("b_d", 2000), "5": ("c_d", 1000)}, {
        ("2", "3"): "kept"
    }
    assert replay_journal(entries) == replay_journal(entries + entries) == expected


def execute_plan(plan, folder, batch_size=2):
    writer = BatchWriter(
        make_journal_session_factory(plan.sparkSession, f"{folder}/journal"), batch_size
    )
    return rekey.rekey_database(
        plan, writer, f"{folder}/quarantine", CREATE_INDEX_STATEMENT
    )


def field_values_by_batch(folder, statement, field):
    """Return the ``field`` values of the rows sent with ``statement``, keyed by batch number."""
    entries = read_journal_entries(folder / "journal")
    batches = [
        entry["parameters"] for entry in entries if entry["statement"] == statement
    ]
    return {
        batch["batch_no"]: [row.get(field) for row in batch["rows"]]
        for batch in batches
    }


def test_plan_is_not_rescanned_for_each_statement(spark, tmp_path, many_partitions):
    row_count = 8000
    plan = spark.range(0, row_count, numPartitions=2).selectExpr(
        "if(id % 4 = 0, 'node', 'relationship') AS kind",
        "id AS src",
        "if(id % 4 = 0, -1, id + 1) AS dst",
        "id || '_s' AS node_name",
        "id || '_d' AS dst_name",
        "id AS timestamp_ms",
        "'p(1)-1' AS rel_type",
        "array('kept', 'merged', 'dropped')[id % 3] AS outcome",
    )
    with counted(spark) as metrics:
        execute_plan(plan, tmp_path, batch_size=100)
    assert metrics["rows_read"] < 8 * row_count


def test_batch_numbers_restart_per_statement_with_edge_case_rows(
    spark, tmp_path, many_partitions
):
    nodes = [
        (1, None, None),
        (2, None, 7),
        (3, "", 1),
        (4, "b_d", 1),
        (5, "c", 1),
        (5, "c", 1),
    ]
    relationships = [
        (3, 4, None),
        (4, 3, "x"),
        (1, 4, "y"),
        (3, 5, "z"),
        (3, 9, ""),
        (None, 4, ""),
    ]
    plan = rekey.plan_rekeying(
        frame(spark, "id bigint, name string, timestamp_ms bigint", nodes),
        frame(spark, "src bigint, dst bigint, label string", relationships),
        frame(spark, "src_name string, dst_name string", [("", "b_d"), (None, "b_d")]),
    )
    null_outcome_df = frame(
        spark, PLAN_SCHEMA, [("node", 0, -1, "u", None, 1, None, None)]
    )
    result = execute_plan(plan.union(null_outcome_df), tmp_path)
    assert result.columns == null_outcome_df.columns and result.count() == 12
    assert field_values_by_batch(tmp_path, rekey.NAME_NODES, "src") == {
        0: ["1", "3"],
        1: ["4", "5"],
    }
    assert field_values_by_batch(tmp_path, rekey.NAME_NODES, "timestamp_ms") == {
        0: [7, 1],
        1: [1, 1],
    }
    assert field_values_by_batch(tmp_path, MERGE_RELATIONSHIPS, "rel_type") == {
        0: [None]
    }
    deleted = field_values_by_batch(tmp_path, rekey.DELETE_RELATIONSHIPS, "src")
    assert deleted == {0: ["1", "3"], 1: ["3", "4"]}
    assert field_values_by_batch(tmp_path, rekey.DELETE_NODES, "src") == {0: ["2", "5"]}
    assert_rows(
        read_table(spark, f"{tmp_path}/quarantine"),
        [(1, 4, None, "b_d", "y"), (4, 3, "b_d", "", "x")] + [(3, 5, "", "c", "z")] * 2,
    )


def test_rekeying_empty_database_only_creates_index(spark, tmp_path):
    assert_rows(execute_plan(frame(spark, PLAN_SCHEMA, []), tmp_path), [])
    assert [
        entry["statement"] for entry in read_journal_entries(tmp_path / "journal")
    ] == [CREATE_INDEX_STATEMENT]
    assert_rows(read_table(spark, f"{tmp_path}/quarantine"), [])
