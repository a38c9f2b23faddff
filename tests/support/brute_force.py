"""Pure Python reference implementations of the jobs and graph algorithms."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np

RECORD_PATTERN = re.compile(r"(\S+),(\S+),(\S+),(\S+),(\S+),(\S+)", re.ASCII)


def edge_labels(lines) -> dict[tuple[str, str], str]:
    """Return the edge label for each (source, destination) vertex pair in the log lines."""
    ports = defaultdict(lambda: defaultdict(set))
    for match in filter(None, (RECORD_PATTERN.search(line or "") for line in lines)):
        endpoints = [(match[5], match[4]), (match[3], match[2])]
        (port, server), (_, client) = sorted(
            endpoints, key=lambda endpoint: endpoint[0]
        )
        if client != server:
            ports[f"{client}_s", f"{server}_d"][match[6]].add(port)
    return {
        pair: ",".join(
            f"{name}({','.join(sorted(by_process[name]))})"
            for name in sorted(by_process)
        )
        + f"-{sum(map(len, by_process.values()))}"
        for pair, by_process in ports.items()
    }


def replay(
    stored_nodes, stored_relationships, runs: dict[datetime, list[str]]
) -> list[tuple]:
    """Apply the runs chronologically and return the store's node and relationship rows."""
    nodes = {name: tuple(values) for name, *values in stored_nodes}
    relationships = {(src, dst): label for src, dst, label in stored_relationships}
    for run in sorted(runs):
        edges = edge_labels(runs[run])
        if not edges:
            continue
        relationships |= edges
        for pair in edges:
            for name, category in zip(pair, ("SOURCE", "TARGET")):
                nodes[name] = (
                    name[:-2],
                    category,
                    f"{run:%d-%m-%Y}",
                    int(run.timestamp() * 1000),
                )
        cutoff = (run - timedelta(days=30)).timestamp() * 1000
        expired = {
            name
            for name, node in nodes.items()
            if node[3] is not None and node[3] <= cutoff
        }
        nodes = {name: node for name, node in nodes.items() if name not in expired}
        relationships = {
            p: label for p, label in relationships.items() if expired.isdisjoint(p)
        }
    return [("node", name, "", *node, None) for name, node in nodes.items()] + [
        ("relationship", *pair, None, None, None, None, label)
        for pair, label in relationships.items()
    ]


def successors(edges) -> dict[str, set[str]]:
    graph = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        graph[src].add(dst)
    return graph


def neighbours(edges) -> dict[str, set[str]]:
    return successors([*edges, *((dst, src) for src, dst in edges)])


def search(graph, source, avoid=()) -> tuple[dict[str, int], Counter]:
    """Run BFS from ``source``; return each reachable vertex's distance and shortest-path count."""
    hops = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for vertex in queue:
        for successor in graph[vertex].difference(avoid):
            if successor not in hops:
                hops[successor] = hops[vertex] + 1
                queue.append(successor)
            if hops[successor] == hops[vertex] + 1:
                path_counts[successor] += path_counts[vertex]
    return hops, path_counts


def page_rank(edges, damping=0.85) -> dict[str, float]:
    graph = successors(edges)
    index = {vertex: i for i, vertex in enumerate(graph)}
    transitions = np.zeros((len(graph), len(graph)))
    for vertex, targets in graph.items():
        for target in targets or graph:
            transitions[index[target], index[vertex]] = 1 / len(targets or graph)
    teleport = np.full(len(graph), 1 - damping) / len(graph)
    return dict(
        zip(
            graph, np.linalg.solve(np.eye(len(graph)) - damping * transitions, teleport)
        )
    )


def core_numbers(edges) -> dict[str, int]:
    graph = neighbours(edges)
    cores, members, k = {}, set(graph), 1
    while members:
        while low_degree := {
            vertex for vertex in members if len(graph[vertex] & members) < k
        }:
            members -= low_degree
        cores |= dict.fromkeys(members, k)
        k += 1
    return cores


def choke_points(edges) -> list[tuple[str, int, int]]:
    graph, articulation_points = neighbours(edges), []
    for vertex, adjacent in graph.items():
        components = {
            frozenset(search(graph, source, avoid=[vertex])[0]) for source in adjacent
        }
        sizes = sorted(map(len, components))
        if len(sizes) > 1:
            articulation_points.append((vertex, len(sizes), sum(sizes[:-1])))
    return articulation_points


def betweenness(edges) -> dict[str, float]:
    graph = successors(edges)
    bfs_results = {vertex: search(graph, vertex) for vertex in graph}
    centrality = dict.fromkeys(graph, 0.0)
    for source, (hops, path_counts) in bfs_results.items():
        for via in hops.keys() - {source}:
            via_hops, via_path_counts = bfs_results[via]
            for target in via_hops.keys() - {source, via}:
                if hops[via] + via_hops[target] == hops[target]:
                    centrality[via] += (
                        path_counts[via] * via_path_counts[target] / path_counts[target]
                    )
    return centrality


def brandes_betweenness(edges) -> dict[str, float]:
    """Compute betweenness with one backward pass per source, fast enough for large graphs."""
    graph = successors(edges)
    centrality = dict.fromkeys(graph, 0.0)
    for source in graph:
        (hops, path_counts), dependency = search(graph, source), {}
        for vertex in list(hops)[:0:-1]:
            children = [
                child for child in graph[vertex] if hops[child] == hops[vertex] + 1
            ]
            dependency[vertex] = path_counts[vertex] * sum(
                (1 + dependency[c]) / path_counts[c] for c in children
            )
            centrality[vertex] += dependency[vertex]
    return centrality


def modularity(pairs, communities: dict[str, str]) -> float:
    edges = {frozenset(pair) for pair in pairs}
    volumes = Counter(communities[vertex] for edge in edges for vertex in edge)
    n_internal = sum(
        len({communities[vertex] for vertex in edge}) == 1 for edge in edges
    )
    return n_internal / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )
