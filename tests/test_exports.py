"""Exports are valid documents for other programs, and hold exactly the graph."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetweave import FleetTables, dependency_graph
from fleetweave.sinks import gexf, sigma, triplets
from fleetweave.sql import load_statements
from fleetweave.topology.applications import write_application_graphs
from fleetweave.topology.links import stored_links
from tests.support.compare import ask, assert_rows, parametrize_fleets, rows
from tests.support.documents import (
    gexf_elements,
    concat_part_files,
    sanitize_xml,
    pieces,
)
from tests.support.fleets import frame, log

COLORS = {"SOURCE": "rgb(255,51,51)", "TARGET": "rgb(1,179,255)"}


@pytest.fixture(scope="module")
def graph(spark, fleets):
    return dependency_graph(FleetTables(spark, fleets["awkward"]).socket_lines)


def check_sigma_elements(nodes, edges, folder):
    assert all(3 <= node.pop(axis) <= 4 for node in nodes for axis in "xy")
    assert nodes == [
        {
            "id": str(number),
            "label": ip,
            "size": "55.5",
            "color": COLORS[category],
            "category": category,
            "ip": ip,
        }
        for number, _, ip, category in rows(
            ask(folder, "FROM log_vertices ORDER BY id")
        )
    ]
    expected = ask(folder, load_statements()["sigma_edges"]).to_pylist()
    assert edges == sorted(expected, key=lambda edge: int(edge["id"]))


@parametrize_fleets("write_sigma_json")
def test_sigma_query_returns_every_element(result, folder):
    elements = {"node": [], "edge": []}
    for row in sorted(result.to_pylist(), key=lambda element: int(element["id"])):
        kind = row.pop("kind")
        elements[kind].append(
            {key: value for key, value in row.items() if value is not None}
        )
    check_sigma_elements(elements["node"], elements["edge"], folder)


@parametrize_fleets("sigma_nodes")
def test_sigma_nodes_are_the_vertices_in_different_places(result, folder):
    expected = ask(folder, "SELECT id::VARCHAR, ip, category FROM log_vertices")
    assert_rows(result.select(["id", "ip", "category"]), rows(expected))
    assert len(set(rows(result.select(["x", "y"])))) == result.num_rows


@pytest.mark.parametrize("single_file", [False, True])
def test_sigma_pieces_join_into_one_document(
    graph, fleets, tmp_path, many_partitions, single_file
):
    written = sigma.write_sigma_json(graph, str(tmp_path), single_file)
    assert (len(pieces(written)) == 1) == single_file
    document = json.loads(concat_part_files(written))
    assert list(document) == ["nodes", "edges"]
    check_sigma_elements(document["nodes"], document["edges"], fleets["awkward"])


def test_sigma_labels_are_cut_after_thirty_characters(spark):
    fits = "\N{GRINNING FACE}" * 25
    too_long = '"' * 26
    graph = dependency_graph(log(spark, [f"h,a,9,b,1,{fits}", f"h,a,9,c,1,{too_long}"]))
    expected = [("1", f"{fits}(1)-1"), ("2", f"{too_long}(1)-...")]
    assert_rows(sigma.sigma_edges(graph).select("id", "label"), expected)


def test_sigma_nodes_follow_a_layout_where_it_has_them(spark, graph):
    layout = frame(
        spark, "node_name string, x double, y double", [("db_1_d", 0.25, 0.5)]
    )
    moved = sigma.sigma_nodes(graph, layout=layout).exceptAll(sigma.sigma_nodes(graph))
    assert_rows(
        moved.select("ip", "category", "x", "y"), [("db_1", "TARGET", 3.25, 3.5)]
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_gexf_pieces_join_into_one_document(
    graph, tmp_path, many_partitions, single_file
):
    written = gexf.write_gexf(graph, str(tmp_path), single_file)
    assert (len(pieces(written)) == 1) == single_file
    nodes, edges = gexf_elements(written)
    assert nodes == [
        {"id": str(number), "label": name}
        for number, name, *_ in sorted(rows(graph.vertices))
    ]
    assert edges == [
        {"source": str(src), "target": str(dst), "label": sanitize_xml(label)}
        for src, dst, label in sorted(rows(graph.edges))
    ]


def test_triplets_come_in_one_sorted_file_on_request(graph, tmp_path, many_partitions):
    (piece,) = pieces(triplets.write_triplets(graph, str(tmp_path), single_file=True))
    lines = [
        "(({},{}),({},{}),{})\n".format(*row) for row in sorted(rows(graph.triplets))
    ]
    assert piece.read_bytes().decode() == "".join(lines)


def test_an_empty_graph_replaces_each_export_with_a_valid_empty_one(
    spark, graph, tmp_path
):
    empty = dependency_graph(log(spark, ["junk", "h,a,1,a,2,loop"]))

    def replaced(write, read):
        path = str(tmp_path / write.__name__)
        write(graph, path)
        written = write(empty, path)
        assert read(spark, path).isEmpty()
        return written

    document = concat_part_files(
        replaced(sigma.write_sigma_json, sigma.read_sigma_json)
    )
    assert json.loads(document) == {"nodes": [], "edges": []}
    assert gexf_elements(replaced(gexf.write_gexf, gexf.read_gexf)) == ([], [])
    assert (
        concat_part_files(replaced(triplets.write_triplets, triplets.read_triplets))
        == b""
    )


def test_each_application_gets_a_well_formed_document(
    spark, fleets, tmp_path, many_partitions
):
    tables = FleetTables(spark, fleets["awkward"])
    links = stored_links(tables.stored_relationships)
    written = Path(
        write_application_graphs(links, tables.host_inventory, str(tmp_path))
    )
    index = rows(pq.read_table(written / "index"))
    assert len(list(written.glob("documents/*/part-*"))) > len(index)

    found = []
    for title, document in index:
        nodes, edges = gexf_elements(written / "documents" / f"document={document}")
        names = {node["id"]: node["label"] for node in nodes}
        assert len(names) == len(nodes)
        assert set(names) == {
            edge[end] for edge in edges for end in ("source", "target")
        }
        found += [
            (title, names[e["source"]], names[e["target"]], e["label"]) for e in edges
        ]
    assert_rows(
        ask(tables.folder, load_statements()["write_application_graphs"]), found
    )
