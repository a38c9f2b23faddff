"""Test the models on held-out data and on inputs with insufficient training data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from fleetweave import FleetTables
from fleetweave.learning import anomalies, clusters, forecast, roles, sides, suggestions
from fleetweave.learning.training import is_held_out, load_published_model
from fleetweave.operators.connections import parse_log_traffic
from fleetweave.operators.records import parse_valid_records
from tests.support.compare import ask, assert_rows, parametrize_fleets, rows
from tests.support.fleets import DAY, START, frame, log, log_rows

FLEETS = ("medium", "awkward", "empty")

LABELLED_LINES_SQL = """
    SELECT DISTINCT line_id,
           EXISTS (FROM listening_sockets l WHERE l.host_id = t.host_id AND l.host_id % 5 = 0),
           EXISTS (FROM listening_sockets l WHERE l.host_id = t.host_id AND l.port = own_port),
           side_1_serves
    FROM traffic t"""


@parametrize_fleets("host_role_classifier", *FLEETS)
def test_predicts_known_role_for_every_reporting_host(result, folder):
    statement = "SELECT host_id, host_role FROM host_inventory SEMI JOIN records USING (host_id)"
    hosts = dict(rows(ask(folder, statement)))
    assert result.column_names == ["host_id", "held_out", "predicted_role"]
    assert_rows(result.select([0, 1]), [(host, host % 5 == 0) for host in hosts])
    training_roles = {role for host, role in hosts.items() if host % 5 and role}
    assert set(result["predicted_role"].to_pylist()) <= training_roles


@parametrize_fleets("host_role_classifier", "medium")
def test_role_model_meets_held_out_accuracy_threshold(result, folder):
    labels = dict(rows(ask(folder, "SELECT host_id, host_role FROM host_inventory")))
    hits = [
        role == labels[host]
        for host, held_out, role in rows(result)
        if held_out and labels[host]
    ]
    assert len(hits) >= 40
    assert np.mean(hits) >= 0.85


def test_role_model_ignores_held_out_labels_and_can_be_loaded(spark, fleets, tmp_path):
    tables = FleetTables(spark, fleets["small"])
    records = parse_valid_records(tables.socket_lines)
    inventory = tables.host_inventory
    expected = rows(roles.classify_roles(records, inventory).predictions)
    relabelled = when(is_held_out(), "decoy").otherwise(col("host_role"))
    trained = roles.classify_roles(
        records, inventory.withColumn("host_role", relabelled)
    )
    assert_rows(trained.publish(str(tmp_path)), expected)

    model, scores = load_published_model(spark, str(tmp_path))
    assert scores["accuracy"] == 0
    assert scores["held_out_hosts"] == sum(held_out for _, held_out, _ in expected)
    actual = model.transform(roles.build_host_features(records)).select(
        "host_id", "predicted_role"
    )
    assert {(host, role) for host, _, role in expected} <= set(rows(actual))


@pytest.mark.parametrize("labels", [(None, None), ("web", "web"), ("web", "cache")])
def test_role_model_handles_few_or_no_labels(spark, labels):
    hosts = list(enumerate(labels, start=1))
    lines = [
        (1, START, 1, None, "h,a,9,b,1,pages"),
        (2, START, 2, None, "h,b,1,a,9,store"),
    ]
    trained = roles.classify_roles(
        parse_valid_records(frame(spark, "socket_lines", lines)),
        frame(spark, "host_id bigint, host_role string", hosts),
    )
    assert_rows(trained.predictions.drop("held_out"), hosts)


@parametrize_fleets("server_side_classifier", *FLEETS)
def test_predicts_server_side_for_every_line(result, folder):
    assert result.column_names == ["line_id", "held_out", "side_1_serves"]
    assert_rows(
        result.select([0, 1]), rows(ask(folder, LABELLED_LINES_SQL).select([0, 1]))
    )
    assert result["side_1_serves"].null_count == 0


def test_side_model_halves_errors_of_lower_port_baseline(spark, fleets, tmp_path):
    tables = FleetTables(spark, fleets["medium"])
    trained = sides.classify_sides(
        parse_log_traffic(tables.socket_lines), tables.listening_sockets
    )
    predicted = {
        line: is_server for line, _, is_server in rows(trained.publish(str(tmp_path)))
    }
    held_out = [row for row in rows(ask(tables.folder, LABELLED_LINES_SQL)) if row[1]]
    model, scores = load_published_model(spark, str(tmp_path))
    assert model is not None
    assert scores["model_errors"] == sum(
        predicted[line] != label for line, _, label, _ in held_out
    )
    assert scores["rule_errors"] == sum(
        baseline != label for _, _, label, baseline in held_out
    )
    assert scores["model_errors"] <= scores["rule_errors"] / 2


@pytest.mark.parametrize(
    ("listeners", "expected"), [([], [True, False]), ([(1, 5)], [False, False])]
)
def test_side_model_handles_single_class_or_no_labels(spark, listeners, expected):
    traffic = parse_log_traffic(log(spark, ["h,a,1,b,9,p", "h,a,9,b,1,p"]))
    trained = sides.classify_sides(
        traffic, frame(spark, "host_id bigint, port int", listeners)
    )
    assert_rows(trained.predictions.drop("held_out"), enumerate(expected))


@parametrize_fleets("address_behaviour_clusters", *FLEETS)
def test_clusters_are_compact_and_converged(result, folder):
    statement = """
        SELECT ip, count(DISTINCT client) FILTER (ip = server),
               count(DISTINCT port) FILTER (ip = server),
               count(DISTINCT server) FILTER (ip = client),
               count(DISTINCT port) FILTER (ip = client)
        FROM (SELECT *, unnest([client, server]) AS ip FROM traffic)
        GROUP BY ip"""
    assert_rows(result.drop_columns("cluster_id"), rows(ask(folder, statement)))
    if not result.num_rows:
        return
    points = np.log1p([row[1:5] for row in rows(result)])
    ids, labels = np.unique(result["cluster_id"], return_inverse=True)
    centroids = np.array(
        [points[labels == index].mean(axis=0) for index in range(len(ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(ids) <= set(range(8))
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95


def test_fewer_addresses_than_clusters_yields_singleton_clusters(spark):
    clustered = rows(
        clusters.cluster_by_behaviour(parse_log_traffic(log(spark, ["h,a,9,b,1,p"])))
    )
    assert sorted(row[-1] for row in clustered) == [0, 1]


def split_known_and_future_pairs(folder):
    observations = rows(
        ask(folder, "SELECT DISTINCT run_time, client, server FROM traffic")
    )
    held_out = sorted({run for run, _, _ in observations})[-5:]
    known = {
        (client, server) for run, client, server in observations if run not in held_out
    }
    return known, {(client, server) for _, client, server in observations} - known


def candidates_by_popularity(known):
    client_counts = Counter(server for _, server in known)
    ranking = sorted(client_counts, key=lambda server: (-client_counts[server], server))
    return {
        client: [
            server
            for server in ranking
            if server != client and (client, server) not in known
        ]
        for client in {client for client, _ in known}
    }


@parametrize_fleets("dependency_prediction", *FLEETS)
def test_recommends_up_to_five_unseen_servers_per_client(result, folder):
    candidates = candidates_by_popularity(split_known_and_future_pairs(folder)[0])
    recommendations = defaultdict(dict)
    for client, rank, server in sorted(rows(result)):
        recommendations[client][server] = rank
    assert result.column_names == ["client", "place", "server"]
    assert recommendations.keys() <= candidates.keys()
    for client, eligible in candidates.items():
        assert list(recommendations[client].values()) == list(
            range(1, min(5, len(eligible)) + 1)
        )
        assert recommendations[client].keys() <= set(eligible)


def test_recommendations_outperform_popularity_baseline(spark, fleets):
    known, future = split_known_and_future_pairs(fleets["medium"])
    traffic = parse_log_traffic(FleetTables(spark, fleets["medium"]).socket_lines)
    trained = suggestions.predict_dependencies(traffic)
    predicted = {(client, server) for client, _, server in rows(trained.predictions)}
    baseline = {
        (c, s)
        for c, ranked in candidates_by_popularity(known).items()
        for s in ranked[:5]
    }
    hits = {
        "model_hits": len(predicted & future),
        "baseline_hits": len(baseline & future),
    }
    assert trained.scores == hits
    assert hits["model_hits"] > 1.5 * hits["baseline_hits"]


@parametrize_fleets("server_load_forecast", *FLEETS)
def test_forecasts_every_server_with_sufficient_history(result, folder):
    statement = """
        SELECT server, count(*) FILTER (age = 2), count(*) FILTER (age = 1)
        FROM (SELECT DISTINCT server, client, client_port, port,
                     dense_rank() OVER (ORDER BY run_time DESC) AS age
              FROM traffic)
        GROUP BY server
        HAVING count(DISTINCT age) FILTER (age > 1) >= 3"""
    assert result.column_names == ["server", "previous", "actual", "forecast"]
    assert_rows(result.drop_columns("forecast"), rows(ask(folder, statement)))
    assert all(0 <= value < math.inf for value in result["forecast"].to_pylist())


@parametrize_fleets("server_load_forecast", "medium")
def test_forecast_outperforms_previous_run_baseline(result):
    previous, actual, predicted = np.array([row[1:] for row in rows(result)]).T
    assert np.abs(predicted - actual).sum() < 0.8 * np.abs(previous - actual).sum()


def test_last_run_does_not_leak_into_forecast(spark):
    runs = {
        START
        + day * DAY: [f"h,a,{50000 + socket},db,1,p" for socket in range(socket_count)]
        for day, socket_count in enumerate([4, 4, 4, 4, 90])
    }
    traffic = parse_log_traffic(frame(spark, "socket_lines", log_rows(runs)))
    assert_rows(forecast.forecast_server_load(traffic), [("db", 4, 90, 4.0)])


@parametrize_fleets("host_anomaly_scores")
def test_every_run_of_every_host_is_scored(result, folder):
    statement = "SELECT DISTINCT host_id, run_time FROM records WHERE host_id >= 0 AND ip_1 <> ip_2"
    assert_rows(result.select(["host_id", "run_time"]), rows(ask(folder, statement)))
    assert all(0 <= score < math.inf for score in result["score"].to_pylist())


def test_behaviour_unseen_across_role_has_highest_anomaly_score(spark):
    normal = [(host, day, "db,5432,app") for host in range(1, 9) for day in range(8)]
    normal += [
        (host, day, "vault,873,backup") for host in range(2, 9) for day in range(8)
    ]
    anomalous = [(1, 3, "vault,873,backup"), (1, 6, "elsewhere,4444,miner")]
    lines = [
        (line_id, START + day * DAY, host, None, f"h,host{host},50000,{suffix}")
        for line_id, (host, day, suffix) in enumerate(normal + anomalous)
    ]
    inventory = frame(
        spark, "host_id bigint, host_role string", [(n, "app") for n in range(1, 9)]
    )
    records = parse_valid_records(frame(spark, "socket_lines", lines))
    scored = anomalies.host_anomaly_scores(records, inventory).filter("score > 0.001")
    first, second = scored.orderBy(desc("score")).toArrow().to_pylist()
    assert (first["run_time"], second["run_time"]) == (START + 6 * DAY, START + 3 * DAY)
    assert (first["host_id"], first["novel_peers"]) == (1, 1)
    assert first["top_finding"] == "peer elsewhere"
