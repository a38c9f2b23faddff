"""Tests for streaming jobs, restarted after each input batch and after a mid-batch failure."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from fleetweave.functions.times import epoch_millis
from fleetweave.operators.dependencies import dependency_services
from fleetweave.operators.history import StoredGraph
from fleetweave.sources.logs import stream_run_logs, stream_socket_lines
from fleetweave.storage.versions import VersionedFolder
from fleetweave.streaming import activity, graph
from fleetweave.streaming.exports import CurrentExports
from fleetweave.topology.islands import dependency_components
from fleetweave.topology.links import stored_links
from tests.support.compare import assert_rows
from tests.support.fleets import DAY, HOUR, START, TICK, frame, table


class StreamingJobRunner:
    """Appends input rows, runs a job from its checkpoint to completion, and returns its result."""

    def __init__(self, input_dir):
        self._inbox = input_dir
        self._numbers = count()
        self.last_query = None
        input_dir.mkdir()

    def __call__(self, job, rows):
        pq.write_table(
            table("socket_lines", rows), self._inbox / f"{next(self._numbers)}.parquet"
        )
        self.last_query = job.start(stream_socket_lines(job.spark, str(self._inbox)))
        self.last_query.awaitTermination()
        return job.result()


@pytest.fixture
def deliver(tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    return StreamingJobRunner(tmp_path / "inbox")


@pytest.fixture
def path(tmp_path):
    return tmp_path / "job"


def delete_last_commit(path):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda f: int(f.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def line(line_id, text, collected_at=START, run=None, host=1):
    return (line_id, run or collected_at, host, collected_at, text)


def test_edges_aggregate_services_from_out_of_order_runs(spark, deliver, path):
    job = graph.DependencyEdges(spark, path)
    assert_rows(job.result(), [])
    first = line(1, "h,a,9,b,443,java", run=START + DAY)
    assert_rows(
        deliver(job, [first, line(2, None)]),
        [("a", "b", "java(443)-1", 1, START + DAY)],
    )
    delete_last_commit(path)
    batch = [
        first,
        line(3, "h,a,9,b,1521,java"),
        line(4, "h,b,22,a,9,a"),
        line(5, "h,c,9,b,1,p"),
    ]
    assert_rows(
        deliver(job, batch),
        [
            ("a", "b", "a(22),java(1521,443)-3", 3, START + DAY),
            ("c", "b", "p(1)-1", 1, START),
        ],
    )


def test_alert_updates_to_earlier_line_without_duplicates(spark, deliver, path):
    known_df = frame(spark, "stored_relationships", [("a_s", "b_d", "p(1)-1")])
    job = graph.NewDependencies(spark, path, known_df)
    first_batch = [line(1, "h,a,9,b,1,p"), line(2, "h,b,9,a,1,p", run=START + DAY)]
    assert_rows(deliver(job, first_batch), [("b", "a", START + DAY, 2, "1", "p")])
    delete_last_commit(path)
    next_batch = [line(8, "h,b,9,a,2,q"), line(7, "h,b,9,a,3,r")]
    assert_rows(deliver(job, next_batch), [("b", "a", START, 7, "3", "r")])


def test_store_feed_merges_split_runs_and_restores_nodes_from_late_runs(
    spark, deliver, path
):
    stored_graph = StoredGraph(
        frame(
            spark,
            "stored_nodes",
            [("c_s", "c", None, None, epoch_millis(START - 30 * DAY))],
        ),
        frame(spark, "stored_relationships", [("c_s", "x_d", "old(1)-1")]),
    )
    job = graph.GraphStoreFeed(spark, path, stored_graph)
    now = epoch_millis(START)
    yesterday = epoch_millis(START - DAY)
    assert_rows(job.result().select("rel_type"), [("old(1)-1",)])
    assert_rows(
        deliver(job, [line(1, "h,a,9,b,1,p")]), [("a_s", "b_d", "p(1)-1", now, now)]
    )
    delete_last_commit(path)
    next_batch = [
        line(2, "h,a,9,b,2,p"),
        line(3, "h,a,9,b,3,earlier", run=START - DAY),
        line(4, "h,c,9,b,4,q", run=START - DAY),
    ]
    expected = [
        ("a_s", "b_d", "p(1,2)-2", now, now),
        ("c_s", "b_d", "q(4)-1", yesterday, now),
        ("c_s", "x_d", "old(1)-1", yesterday, None),
    ]
    assert_rows(deliver(job, next_batch), expected)
    assert_rows(job.graph().relationships, [row[:3] for row in expected])
    components_df = dependency_components(stored_links(job.graph().relationships))
    assert_rows(components_df, [(ip, "a", 4) for ip in "abcx"])


def test_alerts_keep_earliest_line_and_store_no_state_for_known_pairs(
    spark, deliver, path
):
    known_df = frame(spark, "stored_relationships", [("a_s", "b_d", "p(1)-1")])
    job = graph.NewDependencies(spark, path, known_df)
    deliver(job, [line(1, "h,a,9,b,1,p"), line(5, "h,c,9,b,1,later")])
    delete_last_commit(path)
    result_df = deliver(job, [line(4, "h,c,9,b,2,earlier"), line(6, "h,a,9,b,2,p")])
    assert_rows(result_df, [("c", "b", START, 4, "2", "earlier")])
    assert not deliver.last_query.lastProgress.stateOperators


def test_exports_track_latest_run_and_skip_no_op_batches(spark, tmp_path, path):
    job = CurrentExports(spark, path)
    file_ids = count()

    def ingest_logs(**logs_by_day):
        for day, text in logs_by_day.items():
            run_dir = tmp_path / "logs" / f"run=2025030{day[-1]}T020000Z"
            run_dir.mkdir(parents=True, exist_ok=True)
            (run_dir / f"{next(file_ids)}.log").write_text(text)
        job.catch_up(stream_run_logs(spark, tmp_path / "logs"))
        return job.current()

    assert ingest_logs(day5="collection failed\n") is None and job.result().isEmpty()
    first = ingest_logs(day6="h,x,9,y,1,old\n", day7="h,b,9,db,1,p\r\n")
    delete_last_commit(path)
    assert (
        ingest_logs(day6="h,x,9,z,1,late\n", day7="h,b,8,db,1,p\n", day8="junk\n")
        == first
    )
    second = ingest_logs(day7=f"h,a,9,db,1,{'q' * 30}\n")
    assert (
        first.run == second.run == "20250307T020000Z"
        and first.folders != second.folders
    )
    node_name_edges = [
        (0, 1, "a_s", "db_d", f"{'q' * 30}(1)-1"),
        (2, 1, "b_s", "db_d", "p(1)-1"),
    ]
    ip_edges = [(0, 1, "a", "db", f"{'q' * 30}..."), (2, 1, "b", "db", "p(1)-1")]
    formats = {"sigma": ip_edges, "gexf": node_name_edges, "triplets": node_name_edges}
    assert_rows(
        job.result(),
        [(name, START, *e) for name, edges in formats.items() for e in edges],
    )


def test_exports_skip_service_aggregation_for_superseded_runs(
    spark, deliver, path, monkeypatch
):
    input_counts = []

    def spy_dependency_services(connections, by):
        input_counts.append(connections.count())
        return dependency_services(connections, by)

    monkeypatch.setattr(
        "fleetweave.streaming.exports.dependency_services", spy_dependency_services
    )
    older_lines = [
        line(n, f"h,c{n},9,db,1,p", START - (1 + n % 5) * DAY) for n in range(100)
    ]
    newer_lines = [line(100, "h,a,9,db,1,p"), line(101, "no record", START + DAY)]
    result_df = deliver(CurrentExports(spark, path), older_lines + newer_lines)
    assert_rows(result_df.select("run_time", "label"), [(START, "p(1)-1")] * 3)
    assert input_counts == [1]


def test_export_task_count_scales_with_run_size(
    spark, deliver, path, monkeypatch, many_partitions
):
    monkeypatch.setattr("fleetweave.operators.partitions.ROWS_PER_TASK", 25)
    job = CurrentExports(spark, path)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert (
        deliver(job, [line(n, f"h,c{n},9,db,1,p") for n in range(600)]).count()
        == 3 * 600
    )
    lines_df = spark.read.text(
        [job.current().folders[name] for name in ("sigma", "gexf")]
    )
    assert (
        max(
            size
            for _, size in lines_df.groupBy("_metadata.file_path").count().collect()
        )
        < 100
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_server_load_counts_lines_at_lateness_limit_and_drops_future_lines(
    spark, deliver, path
):
    job = activity.ServerLoad(spark, path)
    event_time = START + HOUR - TICK
    last_run = START + 73 * HOUR - TICK
    duplicate_line = line(1, "h,a,9,db,1,p", event_time, last_run)
    future_line = line(2, "h,a,9,db,1,p", START + 400 * DAY, last_run)
    deliver(job, [duplicate_line, future_line, line(3, "h,a,9,db,1,p", last_run)])
    delete_last_commit(path)
    next_batch = [
        duplicate_line,
        line(4, "h,a,8,db,1,p", event_time, last_run),
        line(5, "h,b,9,db,1,p", event_time, last_run),
        line(6, "h,too-late,9,db,1,p", event_time - TICK, last_run),
    ]
    assert_rows(
        deliver(job, next_batch), [(START, "db", 3, 2), (START + 72 * HOUR, "db", 1, 1)]
    )


def test_server_load_deduplicates_across_batches_and_expires_old_batches(
    spark, deliver, path
):
    job = activity.ServerLoad(spark, path)
    text = "h,a,9,db,1,p"
    later = START + 5 * DAY
    deliver(job, [line(1, text), line(1, text), line(2, "h,b,9,db,1,p")])
    assert not deliver.last_query.lastProgress.stateOperators
    deliver(job, [line(3, "no record")])
    deliver(job, [line(1, text), line(4, text), line(5, text, later)])
    delete_last_commit(path)
    result_df = deliver(
        job, [line(1, text), line(5, text, later), line(6, text, later)]
    )
    assert_rows(result_df, [(START, "db", 3, 2), (later, "db", 2, 1)])
    assert list(VersionedFolder(spark, f"{path}/recent").parts()) == ["2", "3"]


def test_late_event_merges_two_sessions(spark, deliver, path):
    job = activity.DependencySessions(spark, path)
    text, end = "h,a,9,db,1,p", START + 72 * HOUR
    sessions_df = deliver(job, [line(1, text), line(2, text, end)])
    assert_rows(
        sessions_df, [("a", "db", 1, START, START, 1), ("a", "db", 1, end, end, 1)]
    )
    delete_last_commit(path)
    after_gap = end + 36 * HOUR + TICK
    batch = [
        line(2, text, end),
        line(3, text, START + 36 * HOUR, end),
        line(4, text, after_gap),
    ]
    expected = [("a", "db", 1, START, end, 3), ("a", "db", 1, after_gap, after_gap, 1)]
    assert_rows(deliver(job, batch), expected)


def test_socket_pairs_match_across_batches_within_one_hour(spark, deliver, path):
    job = activity.SocketPairs(spark, path)
    run = START + 71 * HOUR
    client_line = line(1, "h,a,9,db,1,app", START, run)
    assert_rows(job.result(), [])
    deliver(
        job,
        [
            client_line,
            line(2, "h,db,1,a,9,now", START, run),
            line(9, "h,x,9,y,1,p", run),
        ],
    )
    delete_last_commit(path)
    next_batch = [
        client_line,
        line(3, "h,db,1,a,9,early", START - HOUR, run),
        line(4, "h,db,1,a,9,too-late", START + HOUR + TICK, run),
        line(5, "h,db,1,a,8,other-socket", START, run),
    ]
    expected = [
        (1, 2, "a", "db", 1, "app", "now"),
        (1, 3, "a", "db", 1, "app", "early"),
    ]
    assert_rows(deliver(job, next_batch), expected)


def test_socket_pairs_deduplicate_without_state_operators(spark, deliver, path):
    job = activity.SocketPairs(spark, path)
    client_line = line(1, "h,a,9,db,1,app")
    server_line = line(2, "h,db,1,a,9,db", START + HOUR)
    assert_rows(deliver(job, [client_line, client_line]), [])
    assert not deliver.last_query.lastProgress.stateOperators
    deliver(job, [server_line])
    delete_last_commit(path)
    pairs_df = deliver(
        job, [client_line, server_line, line(3, "h,a,9,db,1,app", START + 2 * HOUR)]
    )
    assert_rows(
        pairs_df, [(line_id, 2, "a", "db", 1, "app", "db") for line_id in (1, 3)]
    )


def test_host_is_marked_silent_when_other_hosts_advance_event_time(
    spark, deliver, path
):
    job = activity.SilentHosts(spark, path)
    text, cutoff = "h,a,9,a,1,p", START + 48 * HOUR
    batch = [
        line(1, text),
        line(2, text),
        line(3, text, cutoff, host=2),
        line(4, text, host=None),
    ]
    assert_rows(deliver(job, batch), [(1, START, 1, False), (2, cutoff, 1, False)])
    delete_last_commit(path)
    next_batch = [line(5, text, START, cutoff), line(6, text, cutoff + TICK, host=2)]
    assert_rows(
        deliver(job, next_batch), [(1, START, 1, True), (2, cutoff + TICK, 2, False)]
    )


@pytest.mark.parametrize(
    "job_class",
    [
        activity.ServerLoad,
        activity.DependencySessions,
        activity.SocketPairs,
        activity.SilentHosts,
    ],
)
def test_state_does_not_retain_expired_lines(spark, deliver, path, job_class):
    job = job_class(spark, path)
    old_lines = [line(n, f"h,a{n},9,db,1,p", START + n * TICK) for n in range(100)]
    recent = START + 5 * DAY
    deliver(
        job,
        [
            *old_lines,
            line(100, "h,a,9,db,1,p", recent),
            line(101, "h,db,1,a,9,p", recent),
        ],
    )
    progress = deliver.last_query.lastProgress
    assert sum(operator.numRowsTotal for operator in progress.stateOperators) < 10


def test_table_is_readable_while_stream_is_active(spark, tmp_path, path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        table("socket_lines", [line(1, "h,a,9,b,1,p")]), tmp_path / "inbox/1.parquet"
    )
    job = graph.DependencyEdges(spark, path)
    query = job.start(
        stream_socket_lines(spark, tmp_path / "inbox"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert_rows(
            graph.DependencyEdges(spark, path).result(),
            [("a", "b", "p(1)-1", 1, START)],
        )
        assert query.isActive
    finally:
        query.stop()
