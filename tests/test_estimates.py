"""Tests comparing approximate algorithms with exact results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from fleetweave.estimates import reach, similarity
from tests.support import brute_force
from tests.support.compare import ask, assert_rows, parametrize_fleets, rows
from tests.support.fleets import links

LINKS_SQL = "SELECT client, server FROM links"
GRAPHS_WITH_FEW_BROKERS = ("applications_with_desks", "two_way_hub")


def assert_close(estimates, exact_values, usual):
    """Assert 95% of errors are within tolerance, ``max(usual * exact, 1)``, and all within 3x that."""
    assert estimates.keys() == exact_values.keys()
    errors = [
        abs(estimates[key] - exact) / max(usual * exact, 1)
        for key, exact in exact_values.items()
    ]
    assert sum(error > 1 for error in errors) <= 0.05 * len(errors)
    assert max(errors, default=0) <= 3


@parametrize_fleets("approx_distinct_clients", "medium", "awkward", "empty")
def test_distinct_clients_and_pairs(result, folder):
    exact = ask(
        folder,
        """SELECT port, period, count(DISTINCT client) AS clients,
                  count(DISTINCT (client, server)) AS pairs
           FROM (SELECT *, unnest([run_time::DATE::VARCHAR, 'all']) AS period FROM traffic)
           GROUP BY ALL""",
    )
    assert (result.column_names, result.num_rows) == (
        exact.column_names,
        exact.num_rows,
    )
    for column in (2, 3):
        counts = [
            {row[:2]: row[column] for row in rows(table)} for table in (result, exact)
        ]
        assert_close(*counts, usual=0.05)


@parametrize_fleets("approx_pool_sizes", "medium", "awkward", "empty")
def test_pool_quantiles_are_within_rank_error(result, folder):
    statement = """
        SELECT port, list(size)
        FROM (SELECT port, count(DISTINCT client_port) AS size
              FROM traffic GROUP BY port, run_time, client, server)
        GROUP BY port"""
    sizes_by_port = dict(rows(ask(folder, statement)))
    assert result.column_names == ["port", "pools", "p50", "p95", "p99", "max_size"]
    assert result.num_rows == len(sizes_by_port)
    for port, count, *quantiles, max_size in rows(result):
        sizes = sizes_by_port[port]
        assert (count, max_size) == (len(sizes), max(sizes))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in sizes
            assert sum(size <= value for size in sizes) >= (probability - 0.005) * count
            assert sum(size < value for size in sizes) <= (probability + 0.005) * count


def check_blast_radius(result, edges):
    clients = brute_force.successors([(server, client) for client, server in edges])
    assert result.column_names == ["ip", "direct", "dependents"]
    assert all(direct == len(clients[ip]) for ip, direct, _ in rows(result))
    assert all(dependents == 0 for _, direct, dependents in rows(result) if direct == 0)
    assert result.num_rows == len(clients)
    exact_counts = {
        ip: len(brute_force.search(clients, ip)[0]) - 1 for ip in clients if clients[ip]
    }
    assert_close(
        {ip: count for ip, direct, count in rows(result) if direct},
        exact_counts,
        usual=0.1,
    )


@parametrize_fleets("approx_blast_radius", "medium", "awkward", "empty")
def test_blast_radius(result, folder):
    check_blast_radius(result, rows(ask(folder, LINKS_SQL)))


def test_blast_radius_converges_on_cycle_with_saturated_sketches(spark):
    edges = [(str(i), str(i // 6)) for i in range(1, 20_000)]
    edges += [("0", "40"), ("3", "2"), ("2", "3")]
    check_blast_radius(
        reach.estimate_blast_radius(links(spark, edges)).toArrow(), edges
    )


@parametrize_fleets("approx_betweenness")
def test_betweenness_is_exact_when_first_sample_covers_all_nodes(result, folder):
    assert result.column_names == ["ip", "betweenness"]
    assert dict(rows(result)) == pytest.approx(
        brute_force.betweenness(rows(ask(folder, LINKS_SQL)))
    )


@parametrize_fleets(
    "approx_betweenness", *GRAPHS_WITH_FEW_BROKERS, "sparse_mesh", "linked_clusters"
)
def test_sampled_betweenness_is_within_error_bounds(result, fleet, folder):
    exact_scores = Counter(
        brute_force.brandes_betweenness(rows(ask(folder, LINKS_SQL)))
    )
    estimates = dict(rows(result))
    errors = [abs(estimates[ip] - exact) for ip, exact in exact_scores.items()]
    assert max(errors) <= 0.15 * max(exact_scores.values())
    if fleet in GRAPHS_WITH_FEW_BROKERS:
        assert (
            max(errors) > 1
        ), "where a few brokers carry the paths, a sample should be enough"
    assert sum(errors) <= 0.3 * exact_scores.total()
    assert all(estimates[ip] == 0 for ip, exact in exact_scores.items() if exact == 0)


def test_betweenness_of_broker_neighbors_converges_in_one_round(spark, monkeypatch):
    num_paths = 3000
    original_path_shares = reach._path_shares
    calls = []
    paths = [
        (f"desk{n}", f"in{n}", "broker", f"out{n}", f"db{n}") for n in range(num_paths)
    ]
    edges = [edge for path in paths for edge in pairwise(path)]
    monkeypatch.setattr(
        reach,
        "_path_shares",
        lambda *args: calls.append(1) or original_path_shares(*args),
    )
    estimates = dict(rows(reach.betweenness(links(spark, edges))))
    scores_by_position = (
        0,
        2 * num_paths + 1,
        (2 * num_paths) ** 2,
        2 * num_paths + 1,
        0,
    )
    exact_scores = {
        ip: score for path in paths for ip, score in zip(path, scores_by_position)
    }
    errors = [abs(estimates[ip] - exact) for ip, exact in exact_scores.items()]
    assert max(errors) <= 0.15 * exact_scores["broker"] and sum(errors) <= 0.1 * sum(
        exact_scores.values()
    )
    assert len(calls) == 1


def test_similar_clients_has_full_recall_with_few_candidates_on_popular_servers(
    spark, monkeypatch
):
    rng = random.Random(4)
    servers = [f"server{i}" for i in range(24)]
    servers_by_client = {
        f"desk{n:04}": set(rng.sample(servers, rng.randint(5, 9))) for n in range(2000)
    }
    expected = []
    for a, b in combinations(servers_by_client, 2):
        num_shared = len(servers_by_client[a] & servers_by_client[b])
        if (
            jaccard := num_shared / len(servers_by_client[a] | servers_by_client[b])
        ) >= 0.75:
            expected.append((a, b, num_shared, jaccard))

    original_verify = similarity._verify
    candidate_counts = []

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(similarity, "_verify", count_and_verify)
    edges = [
        (client, server)
        for client, client_servers in servers_by_client.items()
        for server in client_servers
    ]
    assert_rows(similarity.find_similar_clients(links(spark, edges)), expected)
    assert 0 < len(expected) < candidate_counts[0] < 20 * len(servers_by_client)
