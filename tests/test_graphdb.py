"""Tests for the graph database sink, using a journal session to record the statements sent."""

from functools import partial
from itertools import groupby

import pytest

from fleetweave import dependency_graph
from fleetweave.functions.times import epoch_millis
from fleetweave.sinks import graphdb
from fleetweave.sinks.journal import (
    JournalSession,
    make_journal_session_factory,
    read_journal,
    get_received_items,
)
from tests.support.compare import assert_rows, rows
from tests.support.documents import read_journal_entries
from tests.support.fleets import DAY, START, log

# A synthetic process name that would terminate a Cypher string literal.
CYPHER_INJECTION_PAYLOAD = "x'})DETACH/**/DELETE(n)//\"\\"


@pytest.fixture(scope="module")
def graph(spark):
    return dependency_graph(
        log(spark, [f"h,c{n:03},9,db,1,{CYPHER_INJECTION_PAYLOAD}" for n in range(249)])
    )


def test_rows_are_sent_once_in_order_as_query_parameters(spark, graph, tmp_path):
    graphdb.write_graph_db(
        graph, START, make_journal_session_factory(spark, str(tmp_path)), writers=2
    )
    entries = read_journal(spark, str(tmp_path)).orderBy("received_ns").collect()
    stages = [
        (statement, sorted(entry.parameters for entry in stage))
        for statement, stage in groupby(entries, key=lambda entry: entry.statement)
    ]
    statements, (_, node_batches, relationship_batches, (retention,)) = zip(*stages)
    assert statements == (
        graphdb.CREATE_INDEX,
        graphdb.MERGE_NODES,
        graphdb.MERGE_RELATIONSHIPS,
        graphdb.DELETE_EXPIRED,
    )
    assert [len(batch.rows) for batch in node_batches] == [100, 100, 50]
    assert [row.node_name for row in node_batches[0].rows[:3]] == [
        "c000_s",
        "db_d",
        "c001_s",
    ]
    assert [len(batch.rows) for batch in relationship_batches] == [100, 100, 49]
    assert {row.rel_type for batch in relationship_batches for row in batch.rows} == {
        f"{CYPHER_INJECTION_PAYLOAD}(1)-1"
    }
    assert retention.cutoff_ms == epoch_millis(START - 30 * DAY)


def test_replayed_batches_are_deduplicated(spark, graph, tmp_path):
    def publish():
        graphdb.write_graph_db(
            graph, START, make_journal_session_factory(spark, str(tmp_path))
        )
        return get_received_items(read_journal(spark, str(tmp_path)))

    initial_rows = rows(publish())
    assert len(initial_rows) == 250 + 249 + 1
    assert_rows(publish(), initial_rows)


def test_retention_is_skipped_after_failed_batch(spark, graph, tmp_path):
    failing_statement = graphdb.MERGE_RELATIONSHIPS

    class FailingSession(JournalSession):
        def run(self, statement, parameters):
            if statement == failing_statement:
                raise ConnectionError("the database went away")
            super().run(statement, parameters)

    with pytest.raises(Exception, match="the database went away"):
        graphdb.write_graph_db(graph, START, partial(FailingSession, tmp_path.as_uri()))
    kinds_df = (
        get_received_items(read_journal(spark, str(tmp_path))).select("kind").distinct()
    )
    assert_rows(kinds_df, [("node",)])


def test_transient_batch_failure_is_retried_and_retention_runs_last(
    spark, graph, tmp_path
):
    failing_statement = graphdb.MERGE_RELATIONSHIPS
    failure_marker = tmp_path / "_failed"

    class DeadlockingSession(JournalSession):
        def run(self, statement, parameters):
            if (
                statement == failing_statement
                and parameters["batch_no"] == 1
                and not failure_marker.exists()
            ):
                failure_marker.touch()
                raise TimeoutError("deadlock")
            super().run(statement, parameters)

    session_factory = partial(DeadlockingSession, tmp_path.as_uri())
    index_statement = "CREATE INDEX ON :Nodes(name)"
    graphdb.write_graph_db(
        graph, START, session_factory, writers=1, index_statement=index_statement
    )
    first, *_, last = (entry["statement"] for entry in read_journal_entries(tmp_path))
    assert failure_marker.exists() and (first, last) == (
        index_statement,
        graphdb.DELETE_EXPIRED,
    )
    assert (
        get_received_items(read_journal(spark, str(tmp_path))).count() == 250 + 249 + 1
    )
