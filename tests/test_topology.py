"""Tests for the graph algorithms against reference implementations and expected properties."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise
from statistics import mean, pstdev

import pytest

from fleetweave import FleetTables
from fleetweave.sql import load_statements
from fleetweave.storage import scratch
from fleetweave.topology import communities, islands, neighbourhoods
from fleetweave.topology.links import stored_links
from tests.support import brute_force
from tests.support.compare import ask, assert_rows, parametrize_fleets, rows
from tests.support.fleets import links


@pytest.fixture
def pairs(folder):
    return rows(ask(folder, "SELECT client, server FROM links"))


@parametrize_fleets(
    "server_criticality", "small", "awkward", "empty", "closed_and_leaking_rings"
)
def test_criticality_matches_converged_page_rank(result, pairs):
    assert result.column_names == ["ip", "score"]
    assert dict(rows(result)) == pytest.approx(brute_force.page_rank(pairs), rel=1e-9)


@parametrize_fleets("dependency_cores", "medium", "awkward", "empty")
def test_cores_match_brute_force_k_core_decomposition(result, pairs):
    graph = brute_force.neighbours(pairs)
    cores = brute_force.core_numbers(pairs)
    assert result.column_names == ["ip", "neighbours", "core"]
    assert_rows(result, [(ip, len(graph[ip]), cores[ip]) for ip in graph])


@parametrize_fleets(
    "choke_points", "medium", "awkward", "empty", "long_chain_with_a_ring"
)
def test_choke_points_match_brute_force_articulation_points(result, pairs):
    assert result.column_names == ["ip", "pieces", "cut_off"]
    assert_rows(result, brute_force.choke_points(pairs))


def validate_communities(result, pairs):
    """Validate the shared-server flags, community labels and community connectivity.

    Return the edges between non-shared IPs and a mapping from each such IP to its community.
    """
    graph = brute_force.neighbours(pairs)
    assert_rows(
        result.select(["ip", "is_shared"]), [(ip, len(graph[ip]) > 50) for ip in graph]
    )
    assert all(is_shared == (group is None) for _, is_shared, group in rows(result))
    group_by_ip = {ip: group for ip, is_shared, group in rows(result) if not is_shared}
    members_by_group = defaultdict(set)
    for ip, group in group_by_ip.items():
        members_by_group[group].add(ip)
    for group, members in members_by_group.items():
        assert group == min(members)
        assert (
            set(brute_force.search(graph, group, avoid=graph.keys() - members)[0])
            == members
        )
    return [
        pair for pair in pairs if all(ip in group_by_ip for ip in pair)
    ], group_by_ip


@parametrize_fleets("move_groups", "medium", "awkward", "empty")
def test_move_groups_are_connected_and_exclude_shared_servers(result, pairs):
    validate_communities(result, pairs)


@parametrize_fleets("move_groups", "medium")
def test_move_groups_have_high_modularity(result, pairs):
    assert brute_force.modularity(*validate_communities(result, pairs)) > 0.7


def test_move_groups_recover_noisy_planted_communities(spark):
    rng = random.Random(5)
    planted = {
        f"{group}-{member}": group for group in range(12) for member in range(20)
    }
    pairs = [
        (a, b)
        for a, b in combinations(planted, 2)
        if rng.random() < (0.3 if planted[a] == planted[b] else 0.007)
    ]
    detected = validate_communities(
        communities.move_groups(links(spark, pairs)).toArrow(), pairs
    )
    assert (
        brute_force.modularity(*detected)
        > brute_force.modularity(pairs, planted) - 0.05
    )


@parametrize_fleets("move_groups", "grid")
def test_move_groups_iterate_until_no_merge_improves_modularity(result, pairs):
    _, group_by_ip = validate_communities(result, pairs)
    final_modularity = brute_force.modularity(pairs, group_by_ip)
    assert final_modularity > 0.72
    for target, source in {(group_by_ip[a], group_by_ip[b]) for a, b in pairs}:
        merged = {
            ip: target if group == source else group
            for ip, group in group_by_ip.items()
        }
        assert brute_force.modularity(pairs, merged) <= final_modularity + 1e-12


def test_hub_group_does_not_need_one_iteration_per_neighbour(spark, monkeypatch):
    planted = {f"{hub}{leaf:02}": f"{hub}00" for hub in "abc" for leaf in range(41)}
    pairs = [(ip, hub) for ip, hub in planted.items() if ip != hub]
    original_write, writes = scratch._write, []
    monkeypatch.setattr(
        scratch, "_write", lambda *args: writes.append(1) or original_write(*args)
    )

    def assign_single_label(network):
        return scratch.save(network.vertices.selectExpr("vertex", "'a00' AS label"))

    monkeypatch.setattr(communities, "_vote", assign_single_label)
    _, groups = validate_communities(
        communities.move_groups(links(spark, pairs)).toArrow(), pairs
    )
    assert groups == planted and len(writes) < 40


def test_long_chain_is_one_connected_component(spark):
    chain = [f"{n:04}" for n in range(3000)]
    components_df = islands.dependency_components(
        links(spark, [*pairwise(chain), ("y", "x")])
    )
    assert_rows(
        components_df,
        [*((ip, "0000", 3000) for ip in chain), ("x", "x", 2), ("y", "x", 2)],
    )


@pytest.mark.parametrize("hub_degree", [0, 2])
def test_indirect_dependents_are_exact_when_hub_clients_are_grouped(
    spark, fleets, hub_degree
):
    links_df = stored_links(FleetTables(spark, fleets["medium"]).stored_relationships)
    expected = ask(fleets["medium"], load_statements()["indirect_dependents"])
    assert_rows(
        neighbourhoods.indirect_dependents(links_df, hub_degree), rows(expected)
    )


@parametrize_fleets("graph_layout", "medium", "awkward", "empty")
def test_layout_assigns_each_node_a_unique_position_in_unit_square(result, folder):
    nodes = ask(folder, load_statements()["repair_stored_nodes"]).select(["node_name"])
    assert_rows(result.select(["node_name"]), rows(nodes))
    positions = rows(result.select(["x", "y"]))
    assert len(set(positions)) == len(positions)
    assert all(
        0 <= coordinate <= 1 for position in positions for coordinate in position
    )


@parametrize_fleets("graph_layout", "medium")
def test_layout_keeps_links_short_without_collapsing(result, pairs):
    positions = {ip: (x, y) for _, ip, x, y in rows(result)}
    mean_link_length = mean(
        math.dist(positions[src], positions[dst]) for src, dst in pairs
    )
    mean_pairwise_distance = mean(
        math.dist(*pair) for pair in combinations(positions.values(), 2)
    )
    assert mean_link_length < 0.45 * mean_pairwise_distance
    assert all(pstdev(axis) > 0.15 for axis in zip(*positions.values()))
