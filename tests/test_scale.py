"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from fleetweave.catalog import QUERIES
from fleetweave.operators.graph import resolve_edges
from fleetweave.storage import scratch
from fleetweave.topology.traversal import Network


@pytest.fixture
def plans(spark, fleets, monkeypatch, capsys):
    """Return a function that captures the physical plans of a query and its intermediate tables."""
    write = scratch._write

    def explain_and_write(df, folder):
        df.explain()
        return write(df, folder)

    def capture_plans(query):
        QUERIES[query](spark, fleets["small"]).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(scratch, "_write", explain_and_write)
    return capture_plans


@pytest.fixture
def final_plan(settings, capsys):
    """Return a function that executes a DataFrame and captures its final physical plan.

    Spark is configured to plan small inputs as if they were large.
    """
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )

    def capture_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return capture_final_plan


@pytest.mark.parametrize(
    "query", ["sigma_edges", "service_catalog", "dependency_changes", "zone_matrix"]
)
def test_plan_parses_log_once_and_avoids_unscalable_operators(plans, query):
    plan = plans(query)
    assert len(re.findall(r"ReadSchema: \S*line:string", plan)) == 1
    assert plan.count("split(_word") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_edge_labels_prunes_columns_and_aggregates_before_first_shuffle(plans):
    first_stage = plans("edge_labels").rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage
    assert "ReadSchema: struct<line:string>" in first_stage


def test_ranking_applies_group_limit_before_shuffle(plans):
    assert re.search("WindowGroupLimit .* Partial", plans("top_servers_per_port"))


def make_skewed_edges(spark):
    """Build an edge DataFrame in which half of the edges start at vertex 0."""
    return spark.range(0, 40_000, numPartitions=8).selectExpr(
        "string(if(id % 2 = 0, 0, id)) AS src", "md5(string(id)) AS dst"
    )


def test_resolve_edges_uses_skew_join_for_hub_vertex(spark, final_plan):
    edges = scratch.materialize(make_skewed_edges(spark).toDF("src_name", "dst_name"))
    vertices = scratch.materialize(
        spark.range(40_000).withColumn("name", expr("string(id)"))
    )
    all_vertices = vertices.union(edges.select(lit(-1), "dst_name"))
    assert "SortMergeJoin(skew=true)" in final_plan(resolve_edges(edges, all_vertices))


@pytest.mark.usefixtures("final_plan")
def test_traversal_step_distributes_hub_edges_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    network = Network.of(make_skewed_edges(spark))
    reached = network.step(network.vertices.withColumn("active", lit(True))).filter(
        "moved"
    )
    row_counts = [
        row["count"] for row in reached.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 40_000 and max(row_counts) < 10_000


@pytest.mark.parametrize("source", ["id", "if(id % 2 = 0, 0, id)"], ids=["even", "hub"])
def test_traversal_step_shuffles_frontier_but_not_edges(spark, final_plan, source):
    network = Network.of(
        spark.range(2000).selectExpr(f"{source} AS src", "id + 1 AS dst")
    )
    result = network.step(
        spark.range(7, 8).selectExpr("id AS vertex", "true AS active")
    )
    plan = final_plan(result).partition("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert sorted(row.vertex for row in result.collect()) == [7, 8]
