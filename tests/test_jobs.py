"""End-to-end tests for the batch jobs and the CLI."""

import json

import pyarrow.parquet as pq
import pytest

from fleetweave import GraphStore, catalog, map_dependencies
from fleetweave.cli import main
from fleetweave.plans.answers import LOG_REPORTS
from fleetweave.plans.backfill import open_triplet_text_table
from fleetweave.plans.ingest import LogArchive
from fleetweave.sinks.journal import (
    make_journal_session_factory,
    read_journal,
    get_received_items,
)
from fleetweave.sinks.tables import read_table
from fleetweave.sinks.triplets import read_triplets
from fleetweave.storage.versions import VersionedFolder
from fleetweave.streaming.graph import DependencyEdges
from tests.support import fleets
from tests.support.compare import assert_rows, rows
from tests.support.documents import gexf_elements, concat_part_files
from tests.support.fleets import DAY, SMALL_LOG, START, log_rows

FIRST = "20250307T020000Z"
SECOND = "20250308T020000Z"
THIRD = "20250309T020000Z"


def run(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*words, *flags])


def test_daily_job_exports_log_then_handles_empty_run(spark, tmp_path, capsys):
    log_path, output_path, store_path = (
        str(tmp_path / name) for name in ("sockets.log", "exports", "store")
    )

    def read_exports():
        sigma_path, gexf_path, triplets_path = (
            VersionedFolder(spark, f"{output_path}/{name}").current_path()
            for name in ("sigma", "gexf", "triplets")
        )
        sizes = [
            *map(len, json.loads(concat_part_files(sigma_path)).values()),
            *map(len, gexf_elements(gexf_path)),
        ]
        return sizes, concat_part_files(triplets_path).decode().splitlines()

    (tmp_path / "sockets.log").write_text("\r\n".join(SMALL_LOG))
    options = {"run_time": "2025-03-07T03:00+01:00", "port_order": "numeric"}
    run(
        "map",
        "--single-file",
        log=log_path,
        output=output_path,
        store=store_path,
        **options,
    )
    sizes, triplets = read_exports()
    assert sizes == [4, 3, 4, 3]
    assert (
        f"gexf\t{output_path}/gexf/version-00000001"
        in capsys.readouterr().out.splitlines()
    )
    assert triplets[1] == "((0,192.0.2.10_s),(2,192.0.2.30_d),curl(8080)-1)"
    stored_rows = rows(GraphStore(spark, store_path).read().listing())
    assert len(stored_rows) == 4 + 3

    (tmp_path / "sockets.log").write_text("collection failed\n")
    map_dependencies(spark, log_path, output_path, store_path, START + 60 * DAY)
    assert read_exports() == ([0, 0, 0, 0], [])
    assert_rows(GraphStore(spark, store_path).read().listing(), stored_rows)
    assert GraphStore(spark, store_path).runs() == [START]


def test_daily_job_publishes_to_graph_database(spark, tmp_path):
    (tmp_path / "log").write_text("h,a,9,b,1,p\n")
    *job_paths, journal_path = (
        str(tmp_path / name) for name in ("log", "exports", "store", "journal")
    )
    session_factory = make_journal_session_factory(spark, journal_path)
    map_dependencies(spark, *job_paths, START, open_session=session_factory, writers=1)
    assert_rows(
        get_received_items(read_journal(spark, journal_path)).select(
            "kind", "node_name"
        ),
        [("node", "a_s"), ("node", "b_d"), ("relationship", "a_s"), ("expire", "")],
    )


def test_reingest_overwrites_only_requested_run(spark, tmp_path):
    def write_run_log(run_key, text):
        (tmp_path / "logs" / f"run={run_key}").mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / f"run={run_key}" / "sockets.log").write_text(text)

    def read_ingested_lines():
        return archive.lines().select(
            "run_time", "is_valid", "process", "rejected_line"
        )

    archive = LogArchive(spark, str(tmp_path / "archive"))
    write_run_log(FIRST, "h,a,1,b,2,one\r\n\r\n")
    write_run_log(THIRD, "h,a,1,b,2,two\nh,a,1\n")
    run("ingest", log=tmp_path / "logs", output=tmp_path / "archive")
    first_run_rows = [(START, True, "one", None), (START, False, None, "")]
    later_run = START + 2 * DAY
    assert_rows(
        read_ingested_lines(),
        [
            *first_run_rows,
            (later_run, True, "two", None),
            (later_run, False, None, "h,a,1"),
        ],
    )
    assert (
        archive.records().columns[1:]
        == "hostname ip_1 port_1 ip_2 port_2 process".split()
    )
    assert_rows(archive.quarantine(), [(START, ""), (later_run, "h,a,1")])
    assert len(list((tmp_path / "archive").rglob("_manifest.json"))) == 1

    write_run_log(FIRST, "not asked for\n")
    write_run_log(THIRD, "h,a,1,b,2,three\n")
    run("ingest", log=tmp_path / "logs", output=tmp_path / "archive", runs=THIRD)
    assert_rows(
        read_ingested_lines(), [*first_run_rows, (later_run, True, "three", None)]
    )


def test_ingest_accepts_empty_run_and_rejects_invalid_run_key(spark, tmp_path):
    archive = LogArchive(spark, str(tmp_path / "archive"))
    (tmp_path / f"run={FIRST}").mkdir()
    archive.load(str(tmp_path))
    assert archive.runs.folders() == {FIRST: None}
    (tmp_path / "run=yesterday").mkdir()
    with pytest.raises(ValueError, match="yesterday"):
        archive.load(str(tmp_path))


def test_backfill_adds_missing_runs_and_reprocesses_only_requested_runs(
    spark, tmp_path
):
    def backfill(runs, **options):
        fleets.write(tmp_path, {"socket_lines": log_rows(runs)})
        run("backfill", tables=tmp_path, output=tmp_path / "graphs", **options)
        return open_triplet_text_table(spark, str(tmp_path / "graphs"))

    first_folder = backfill({START: ["h,a,9,b,1,old"]}).folders()[FIRST]
    runs = {
        START: ["h,a,9,b,1,new"],
        START + DAY: ["junk"],
        START + 2 * DAY: ["h,c,9,b,1,p"],
    }
    table = backfill(runs)
    third_run_row = ("((0,c_s),(1,b_d),p(1)-1)", THIRD)
    assert_rows(table.read(), [("((0,a_s),(1,b_d),old(1)-1)", FIRST), third_run_row])
    folders = table.folders()
    assert (folders[FIRST], folders[SECOND]) == (first_folder, None)
    assert backfill(runs).folders() == folders

    table = backfill(runs, redo=START.isoformat())
    assert_rows(table.read(), [("((0,a_s),(1,b_d),new(1)-1)", FIRST), third_run_row])
    assert table.folders()[THIRD] == folders[THIRD]


def test_ask_command_runs_sql_and_reports_on_text_logs(spark, tmp_path):
    for run_key, text in ((FIRST, "h,a,9,b,1,p\r\njunk\n"), (THIRD, "h,b,1,a,9,q\n")):
        (tmp_path / "logs" / f"run={run_key}").mkdir(parents=True)
        (tmp_path / "logs" / f"run={run_key}" / "sockets.log").write_text(text)
    output_path = f"{tmp_path}/out"
    later_run = START + 2 * DAY
    run("ask", log=tmp_path / "logs", output=output_path, sql="SELECT * FROM netstat")
    expected = [("h", "a", "b", "1", "p", START), ("h", "a", "b", "1", "q", later_run)]
    assert_rows(read_table(spark, f"{output_path}/statement"), expected)
    run("ask", "--report", *LOG_REPORTS, output=output_path)
    lifetimes_df = read_table(spark, f"{output_path}/dependency_lifetimes")
    assert_rows(lifetimes_df, [("a", "b", 1, START, later_run, 2, 2, 0)])


@pytest.mark.parametrize(
    "query", ["dependency_map_per_run", "write_graph_db", "replay_graph_store"]
)
def test_rerun_on_same_output_returns_full_result_without_duplicates(
    spark, tmp_path, query
):
    runs = {START: ["h,a,9,b,1,p"], START + DAY: ["junk"]}
    output_path = f"{tmp_path}/out"
    job = catalog.QUERIES[query]
    job(
        spark, fleets.write(tmp_path, {"socket_lines": log_rows(runs)}), output_path
    ).collect()
    runs[START + 2 * DAY] = ["h,a,9,b,1,q", "h,c,9,b,1,p"]
    tables_path = fleets.write(tmp_path, {"socket_lines": log_rows(runs)})
    expected = rows(job(spark, tables_path))
    assert_rows(job(spark, tables_path, output_path), expected)
    assert_rows(job(spark, tables_path, output_path), expected)


def test_query_command_writes_result_table_and_export_files(spark, tmp_path):
    fleets.write(tmp_path, {"socket_lines": log_rows({START: ["h,a,9,b,1,p"]})})
    run("query", "write_triplets", tables=tmp_path, output=tmp_path / "out")
    expected = [("((0,a_s),(1,b_d),p(1)-1)",)]
    assert_rows(read_table(spark, f"{tmp_path}/out/result"), expected)
    assert_rows(read_triplets(spark, f"{tmp_path}/out/files"), expected)


def test_stream_command_processes_available_data_and_stops(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines = fleets.table("socket_lines", log_rows({START: ["h,a,9,b,10,p"]}))
    pq.write_table(lines, tmp_path / "inbox" / "lines.parquet")
    folders = {"source": tmp_path / "inbox", "output": tmp_path / "out"}
    run("stream", "dependency_edges", port_order="numeric", **folders)
    edges = DependencyEdges(spark, folders["output"]).result()
    assert_rows(edges, [("b", "a", "p(9)-1", 1, START)])


def test_replay_starts_from_initial_graph_and_superseded_lists_old_versions(
    spark, tmp_path, capsys
):
    lines = log_rows({START: ["h,a,9,b,1,p"], START + DAY: ["h,a,9,b,1,p"]})
    fleets.write(
        tmp_path,
        {"socket_lines": lines, "stored_relationships": [("x_s", "y_d", "old")]},
    )
    store_path = str(tmp_path / "store")
    run(
        "replay", tables=tmp_path, initial=tmp_path, store=store_path, runs_per_commit=1
    )
    expected = [("a_s", "b_d", "p(1)-1"), ("x_s", "y_d", "old")]
    assert_rows(GraphStore(spark, store_path).read().relationships, expected)
    run("superseded", output=store_path)
    assert capsys.readouterr().out == f"{store_path}/version-00000001\n"


@pytest.mark.parametrize(
    "command",
    [
        "stream graph_store --source in --output out",
        "query expire_nodes --tables in",
        "query triplets --tables in --run-time 2025-03-07",
    ],
)
def test_rejects_missing_and_unsupported_options(command):
    with pytest.raises(SystemExit):
        main(command.split())


def test_list_command_shows_all_queries_with_summaries(capsys):
    run("list")
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == catalog.QUERIES.keys()
