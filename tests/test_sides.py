"""Test the client/server classifier's features and the cost of joining them to log lines."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean

from fleetweave.learning.sides import classify_sides, build_side_features
from fleetweave.storage import scratch
from tests.support.compare import assert_rows
from tests.support.fleets import frame

SCHEMA = "line_id bigint, host_id bigint, ip_1 string, own_port int, ip_2 string, peer_port int"


def socket_reports():
    """Yield sockets covering equal ports, null hosts and endpoints that are both local and peer."""
    rng = random.Random(1)
    ports = [*[22, 80, 123] * 9, *range(100, 140)]
    for _ in range(600):
        local_ip, peer_ip = rng.sample("abcdef", 2)
        yield rng.choice([None, 1, 5]), local_ip, rng.choice(
            ports
        ), peer_ip, rng.choice(ports)


def make_traffic(spark):
    return frame(
        spark,
        SCHEMA,
        [(line_id, *report) for line_id, report in enumerate(socket_reports())],
    )


def test_features_match_reference_implementation(spark):
    peers_by_endpoint = defaultdict(set)
    for report in socket_reports():
        peers_by_endpoint[report[1:3]].add(report[3:])
        peers_by_endpoint[report[3:]].add(report[1:3])

    def get_stats(endpoint):
        degrees = [
            len(peers)
            for (_, port), peers in peers_by_endpoint.items()
            if port == endpoint[1]
        ]
        return len(peers_by_endpoint[endpoint]), mean(degrees), len(degrees)

    expected = []
    for report, count in Counter(socket_reports()).items():
        local, peer = report[1:3], report[3:]
        log_ratios = [
            round(2 * math.log2(a / b))
            for a, b in zip(get_stats(local), get_stats(peer))
        ]
        expected.append(
            (*report, count, (local[1] > peer[1]) - (local[1] < peer[1]), *log_ratios)
        )
    assert_rows(build_side_features(make_traffic(spark)), expected)


def test_bucketed_lines_are_not_reshuffled(spark, settings, monkeypatch, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write = scratch._write
    monkeypatch.setattr(
        scratch, "_write", lambda df, folder: df.explain() or write(df, folder)
    )
    trained = classify_sides(
        make_traffic(spark), frame(spark, "host_id bigint, port int", [(1, 80)])
    )
    plans = capsys.readouterr().out
    (parent_nodes, scan), *other_scans = re.findall(
        r"((?:.*\n){3})(.*FileScan .*line_id.*)", plans
    )
    assert (
        "Bucketed: true" in scan and "Exchange" not in parent_nodes and not other_scans
    )
    assert trained.predictions.count() == 600
    assert trained.scores["rows"] == len(set(socket_reports()))
