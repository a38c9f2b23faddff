"""Tests for building the dependency graph."""

import random

import pytest
from pyspark.sql.functions import col, desc

from fleetweave.operators.graph import build_graph, dependency_graph, resolve_edges
from fleetweave.operators.numbering import with_row_number
from tests.support.compare import assert_rows
from tests.support.fleets import SMALL_LOG, frame, log

DATABASE_EDGE = (
    0,
    "192.0.2.10_s",
    1,
    "192.0.2.20_d",
    "database-listener(1521),java(1521,443)-3",
)
SMALL_GRAPHS = {
    "lexical": [
        DATABASE_EDGE,
        (2, "192.0.2.20_s", 3, "192.0.2.30_d", "ntpd(123)-1"),
        (4, "192.0.2.30_s", 5, "192.0.2.10_d", "curl(50004)-1"),
    ],
    "numeric": [
        DATABASE_EDGE,
        (0, "192.0.2.10_s", 2, "192.0.2.30_d", "curl(8080)-1"),
        (3, "192.0.2.20_s", 2, "192.0.2.30_d", "ntpd(123)-1"),
    ],
}


@pytest.mark.parametrize("port_order", SMALL_GRAPHS)
def test_builds_graph_from_small_log(spark, port_order):
    graph = dependency_graph(log(spark, SMALL_LOG), port_order)
    assert_rows(graph.triplets, SMALL_GRAPHS[port_order])


def test_graph_is_invariant_to_row_order_duplicates_and_partitioning(
    spark, many_partitions
):
    lines = SMALL_LOG * 3
    random.Random(1).shuffle(lines)
    graph = dependency_graph(log(spark, lines).repartition(5))
    assert_rows(graph.triplets, SMALL_GRAPHS["lexical"])


def test_preserves_underscores_and_hyphens_in_addresses(spark):
    graph = dependency_graph(log(spark, ["h,db_d,9,db-1,1,p", "h,db,9,db_d,1,p"]))
    expected = [
        (0, "db_s", "db", "SOURCE"),
        (1, "db_d_d", "db_d", "TARGET"),
        (2, "db_d_s", "db_d", "SOURCE"),
        (3, "db-1_d", "db-1", "TARGET"),
    ]
    assert_rows(graph.vertices, expected)


def test_edge_label_with_many_ports_is_not_truncated(spark):
    ports = [str(port) for port in range(40000, 60000)]
    graph = dependency_graph(log(spark, [f"h,a,{port},b,80,web" for port in ports]))
    assert_rows(graph.edges, [(0, 1, f"web({','.join(ports)})-20000")])


def test_resolve_edges_drops_edges_with_unknown_endpoint(spark):
    vertices = frame(spark, "id bigint, name string", [(0, "a_s"), (1, "b_d")])
    edges = frame(
        spark, "src_name string, dst_name string", [("a_s", "b_d"), ("a_s", "c_d")]
    )
    assert_rows(resolve_edges(edges, vertices).select("src", "dst"), [(0, 1)])


def test_build_graph_adds_default_vertex_for_unknown_id(spark):
    vertices = frame(spark, "id bigint, name string", [(0, "a_s"), (1, "b_d")])
    edges = frame(
        spark, "src bigint, dst bigint, label string", [(0, 1, "x"), (0, 7, "y")]
    )
    graph = build_graph(vertices, edges)
    assert_rows(graph.vertices.select("id", "ip"), [(0, "a"), (1, "b"), (7, "none")])
    assert_rows(graph.triplets, [(0, "a_s", 1, "b_d", "x"), (0, "a_s", 7, "none", "y")])


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_row_numbers_are_dense_across_partitions(spark, many_partitions, size):
    numbered_df = with_row_number(
        spark.range(size).repartition(4), [desc("id")], "number"
    )
    assert_rows(numbered_df, [(value, size - 1 - value) for value in range(size)])


def test_row_numbers_restart_in_groups_that_span_partitions(spark, many_partitions):
    df = spark.range(1000).withColumn("late", col("id") >= 900).repartition(4)
    numbered_df = with_row_number(df, ["id"], "number", by=["late"]).select(
        "id", "number"
    )
    assert_rows(numbered_df, [(value, value % 900) for value in range(1000)])
