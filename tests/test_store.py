"""Test graph store upserts, retention, commits and replays."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import raise_error

from fleetweave import GraphStore
from fleetweave.functions.times import epoch_millis
from fleetweave.operators.history import StoredGraph
from fleetweave.plans.upkeep import refresh_store, replay_runs
from tests.support import brute_force
from tests.support.compare import ask, assert_rows, parametrize_fleets, rows
from tests.support.fleets import DAY, START, frame, log, log_rows

CUTOFF = epoch_millis(START - 30 * DAY)
NODES = [
    ("due_s", "due", "SOURCE", "05-02-2025", CUTOFF),
    ("nearly_s", "nearly", "SOURCE", "05-02-2025", CUTOFF + 1),
    ("unstamped_s", None, None, None, None),
    ("b_d", "b", "TARGET", "01-01-1970", 0),
]
RELATIONSHIPS = [
    (client, "b_d", "old(1)-1")
    for client in ("due_s", "nearly_s", "unstamped_s", "a_s", "lost_s")
]


@pytest.fixture
def store(spark, tmp_path):
    initial_graph = StoredGraph(
        frame(spark, "stored_nodes", NODES),
        frame(spark, "stored_relationships", RELATIONSHIPS),
    )
    return GraphStore(spark, str(tmp_path), initial_graph)


def test_refresh_upserts_then_expires_and_is_idempotent(spark, store):
    for _ in range(2):
        refresh_store(store, log(spark, ["h,a,9,b,2,new"]), START)
        last_seen = ("07-03-2025", epoch_millis(START))
        upserted = [
            ("a_s", "a", "SOURCE", *last_seen),
            ("b_d", "b", "TARGET", *last_seen),
        ]
        assert_rows(store.read().nodes, [*NODES[1:3], *upserted])
        retained = [RELATIONSHIPS[index] for index in (1, 2, 4)]
        assert_rows(store.read().relationships, [*retained, ("a_s", "b_d", "new(2)-1")])
        assert store.runs() == [START]


def test_run_without_connections_expires_nothing(spark, store):
    refresh_store(store, log(spark, ["junk", "h,a,1,a,2,loop"]), START)
    assert_rows(store.read().nodes, NODES)
    assert_rows(store.read().relationships, RELATIONSHIPS)


def test_rejects_out_of_order_run(spark, store):
    store.commit(store.read(), [START + DAY])
    with pytest.raises(ValueError, match="older"):
        refresh_store(store, log(spark, ["h,a,9,b,2,p"]), START)
    with pytest.raises(ValueError, match="older"):
        replay_runs(store, log(spark, ["h,a,9,b,2,p"]))


def test_failed_run_skipped_by_daily_job_does_not_block_replay(spark, store):
    store.commit(store.read(), [START + DAY])
    runs = {
        START: ["junk"],
        START + DAY: ["h,x,9,y,1,p"],
        START + 2 * DAY: ["h,a,9,b,2,new"],
    }
    applied = replay_runs(store, frame(spark, "socket_lines", log_rows(runs)))
    assert applied == [START + 2 * DAY]
    assert_rows(
        store.read().nodes.select("node_name"), [("a_s",), ("b_d",), ("unstamped_s",)]
    )


def test_backfill_of_empty_run_is_applied_unless_out_of_order(spark, store):
    def replay(runs):
        return replay_runs(store, frame(spark, "socket_lines", log_rows(runs)))

    assert replay({START: ["junk"]}) == []
    runs = {
        START: ["h,a,9,b,2,p"],
        START + DAY: ["junk"],
        START + 2 * DAY: ["h,a,9,b,2,q"],
    }
    assert replay(runs) == store.runs() == [START, START + 2 * DAY]
    with pytest.raises(ValueError, match="older"):
        replay({START + DAY: ["h,a,9,b,2,late"]})


def test_commit_is_atomic_across_both_tables(store):
    store.commit(store.read(), [START])
    snapshot = store.read()
    failing_df = snapshot.relationships.withColumn(
        "rel_type", raise_error("src_name").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.commit(StoredGraph(snapshot.nodes.limit(1), failing_df), [START + DAY])
    assert_rows(store.read().nodes, NODES)
    assert store.runs() == [START]

    store.commit(
        StoredGraph(snapshot.nodes.limit(0), snapshot.relationships), [START + DAY]
    )
    assert store.read().nodes.isEmpty()
    assert_rows(snapshot.nodes, NODES)


@parametrize_fleets("replay_graph_store")
def test_replay_matches_applying_runs_sequentially(result, folder):
    runs = defaultdict(list)
    for run, line in rows(ask(folder, "SELECT run_time, line FROM socket_lines")):
        runs[run].append(line)
    stored = [
        rows(ask(folder, f"FROM stored_{name}")) for name in ("nodes", "relationships")
    ]
    assert_rows(result, brute_force.replay(*stored, runs))


def test_reinserting_expired_node_does_not_restore_relationships(spark, tmp_path):
    runs = {
        START: ["h,a,9,b,1,p", "h,c,9,b,1,p"],
        START + 29 * DAY: ["h,c,9,d,1,p"],
        START + 30 * DAY: ["h,e,9,b,1,p"],
        START + 31 * DAY: ["h,a,9,d,1,p"],
        START + 99 * DAY: ["collection failed"],
    }
    store = GraphStore(spark, str(tmp_path))
    replay_runs(store, frame(spark, "socket_lines", log_rows(runs)))
    assert_rows(
        store.read().relationships.drop("rel_type"),
        [("c_s", "b_d"), ("c_s", "d_d"), ("e_s", "b_d"), ("a_s", "d_d")],
    )


def test_interrupted_replay_resumes_from_last_commit(spark, store, monkeypatch):
    rng = random.Random(3)
    hosts = ["a", "b", "due", "nearly", "lost", *map(str, range(12))]
    runs = {
        START
        + day
        * DAY: ["h,{},9,{},1,p{}".format(*rng.sample(hosts, 2), day) for _ in range(12)]
        for day in (0, 10, 20, 30, 45, 60, 75)
    }
    lines = frame(spark, "socket_lines", log_rows(runs))
    original_commit = store.commit

    def commit_then_interrupt(*args):
        original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "commit", commit_then_interrupt)
        replay_runs(store, lines, runs_per_commit=2)

    assert replay_runs(store, lines) == list(runs)[2:]
    assert replay_runs(store, lines) == []
    assert store.runs() == list(runs)
    assert_rows(store.read().listing(), brute_force.replay(NODES, RELATIONSHIPS, runs))
