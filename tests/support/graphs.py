"""Synthetic dependency graphs, each with a topology that stresses a graph algorithm."""

import random
from itertools import pairwise


def applications_with_desks(chance):
    edges = {
        (f"app{src}", f"app{dst}")
        for src in range(30)
        for dst in chance.sample(range(30), 3)
    }
    return edges | {(f"desk{i}", f"app{chance.randrange(30)}") for i in range(7500)}


def two_way_hub(chance):
    edges = {(f"desk{i}", f"gate{chance.randrange(40)}") for i in range(2500)}
    edges |= {(f"gate{i}", "proxy") for i in range(40)}
    return edges | {("proxy", f"site{i}") for i in range(300)}


def sparse_mesh(chance):
    return {
        (str(chance.randrange(4000)), str(chance.randrange(4000))) for _ in range(3400)
    }


def linked_clusters(chance):
    def sample_node(cluster):
        return f"{cluster}-{chance.randrange(8)}"

    edges = {
        (sample_node(cluster), sample_node(cluster))
        for cluster in range(500)
        for _ in range(20)
    }
    return edges | {
        (sample_node(cluster), sample_node(cluster // 12)) for cluster in range(1, 500)
    }


def closed_and_leaking_rings(chance):
    edges = [
        ("a", "b"),
        ("b", "a"),
        ("c", "a"),
        *((src, sink) for src in "ab" for sink in "uvwxyz"),
    ]
    for size in (2, 3, 5):
        edges += pairwise(["c", *(f"ring{size}-{i % size}" for i in range(size + 1))])
    return edges


def grid(chance):
    cells = [[f"{row},{column}" for column in range(20)] for row in range(20)]
    return [edge for line in [*cells, *zip(*cells)] for edge in pairwise(line)]


def long_chain_with_a_ring(chance):
    return [*pairwise(f"{i:03}" for i in range(70)), ("045", "020")]


GRAPH_GENERATORS = [
    applications_with_desks,
    two_way_hub,
    sparse_mesh,
    linked_clusters,
    closed_and_leaking_rings,
    grid,
    long_chain_with_a_ring,
]


def as_tables(shape) -> dict[str, list[tuple]]:
    edges = sorted(shape(random.Random(2)))
    return {
        "stored_relationships": [
            (f"{src}_s", f"{dst}_d", "p(1)-1") for src, dst in edges
        ]
    }
