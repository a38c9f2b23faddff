"""Test joins where one hot key has a third of the rows, without broadcasts or AQE skew handling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from fleetweave.learning.sides import classify_sides
from fleetweave.operators.connections import records_to_traffic
from fleetweave.operators.numbering import with_running_total
from fleetweave.operators.skew import salted_join
from fleetweave.reports.hosts import find_unused_listeners
from fleetweave.reports.rollups import zone_matrix
from fleetweave.reports.services import orient_services_by_listener
from fleetweave.topology.islands import dependency_components
from tests.support.compare import assert_rows, rows
from tests.support.fleets import frame

TASKS, ROWS = 24, 12_000


@pytest.fixture(autouse=True)
def unaided(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": str(TASKS),
        }
    )


@pytest.fixture
def join_loads(spark, monkeypatch):
    """Record the largest partition's row share for each large input to a join on column names."""
    df_class = type(spark.range(0))
    max_partition_shares = []
    original_join = df_class.join

    def instrumented_join(left, right, on=None, how=None):
        join_keys = [on] if isinstance(on, str) else on
        for side in (left, right) if isinstance(join_keys, list) else ():
            partition_id = pmod(F.hash(*join_keys), lit(TASKS))
            row_counts = [
                row["count"] for row in side.groupBy(partition_id).count().collect()
            ]
            if sum(row_counts) > ROWS / 4:
                max_partition_shares.append(max(row_counts) / sum(row_counts))
        return original_join(left, right, on, how)

    monkeypatch.setattr(df_class, "join", instrumented_join)
    return max_partition_shares


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts = spark.range(3000).selectExpr(
        "id", "array(7L, NULL, id)[id % 3] AS key", "map(1, 2) m"
    )
    lookup = spark.range(1000).selectExpr("int(id % 500) AS key", "id AS value")
    expected = rows(facts.join(lookup, "key", how).drop("m"))
    assert_rows(salted_join(facts, lookup, ["key"], how).drop("m"), expected)


@pytest.mark.parametrize("job", ["sides", "listeners", "unused", "zones", "islands"])
def test_high_traffic_proxy_does_not_skew_joins(spark, join_loads, job):
    records = spark.range(ROWS).selectExpr(
        "id AS line_id",
        "if(id % 3 = 0, 1, id) AS host_id",
        "format_string('10.1.%d.%d', host_id DIV 256, host_id % 256) AS ip_1",
        "if(id % 3 = 0, '3128', string(id % 500 + 1)) AS port_1",
        "format_string('10.2.%d.%d', id DIV 256, id % 256) AS ip_2",
        "string(20000 + id) AS port_2",
    )
    traffic = records_to_traffic(records)
    listeners = frame(spark, "listening_sockets", [(1, "::", 3128, "proxy")])
    inventory = frame(spark, "host_id bigint, ip string", [(1, "10.1.0.1")])
    registry = frame(spark, "port_registry", [(3128, "proxy")])
    subnets = frame(spark, "subnets", [(1, "10.0.0.0/8", "north", "campus")])
    jobs = {
        "sides": lambda: classify_sides(traffic, listeners),
        "listeners": lambda: orient_services_by_listener(traffic, listeners, inventory),
        "unused": lambda: find_unused_listeners(records, listeners, registry),
        "zones": lambda: zone_matrix(traffic, subnets),
        "islands": lambda: dependency_components(traffic),
    }
    jobs[job]()
    assert max(join_loads) < 2 / TASKS


def test_running_totals_continue_across_range_partitions(spark, many_partitions):
    totals = with_running_total(
        spark.range(500).selectExpr("id", "id AS n"), ["id"], "n", "before"
    )
    assert_rows(totals, [(n, n, n * (n - 1) // 2) for n in range(500)])
