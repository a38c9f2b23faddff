"""Data quality reports for the socket log and the dependency graph built from it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    shiftright,
    struct,
    when,
)

from fleetweave.functions.network import is_valid_address, is_valid_port
from fleetweave.functions.times import to_micros, micros_between
from fleetweave.operators.dependencies import PAIR_KEY, with_vertex_names
from fleetweave.operators.partitions import estimate_partitions_for_input
from fleetweave.operators.records import parse_records
from fleetweave.operators.runs import build_run_calendar, count_runs, with_run_time
from fleetweave.storage.scratch import materialize

LATE_AFTER = timedelta(hours=24)

# Shuffle lines in blocks of 2^10 ids, since adjacent lines usually share a host and run.
_BLOCK_BITS = 10
_FIELD_CHECKS = {
    "ip_1": is_valid_address,
    "port_1": is_valid_port,
    "ip_2": is_valid_address,
    "port_2": is_valid_port,
}


def summarize_log_quality(
    lines: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Count rows per run, split into duplicates, malformed lines, self-loops and usable records.

    Also counts reporting hosts and lines whose timestamp is late, ahead of the run or missing.
    """
    age_micros = micros_between("collected_at", "run_time")
    quality_flags = {
        "malformed": ~col("is_valid"),
        "self_loops": col("ip_1") == col("ip_2"),
        "usable": col("ip_1") != col("ip_2"),
        "late": age_micros > to_micros(late_after),
        "ahead": age_micros < 0,
        "untimed": age_micros.isNull(),
    }
    dedup_key = ["block", "line_id", "run_time", "host_id", *quality_flags]
    host_metrics = (
        parse_records(lines)
        .withColumns(quality_flags | {"block": shiftright("line_id", _BLOCK_BITS)})
        .select(*dedup_key)
        # Duplicates are rare, so map-side aggregation would just buffer every line in memory.
        .repartition(estimate_partitions_for_input(lines), "block")
        .groupBy(*dedup_key)
        .agg(count("*").alias("copies"))
        .groupBy("run_time", "host_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(col("copies") - 1).alias("repeats"),
            *[count_if(flag).alias(flag) for flag in quality_flags],
        )
    )
    return host_metrics.groupBy("run_time").agg(
        *[
            F.sum(metric).alias(metric)
            for metric in ("n_rows", "repeats", *quality_flags)
        ],
        count("host_id").alias("hosts"),
    )


def find_invalid_field_values(records: DataFrame) -> DataFrame:
    """Return each invalid address or port per field, with its distinct line and host counts."""

    def validate_field(field: str) -> Column:
        value = col(field)
        bad_value = when(~_FIELD_CHECKS[field](value), value)
        return struct(lit(field).alias("field"), bad_value.alias("bad_value"))

    return (
        records.select(
            "line_id", "host_id", inline(array(*map(validate_field, _FIELD_CHECKS)))
        )
        .filter(col("bad_value").isNotNull())
        .groupBy("field", "bad_value")
        .agg(
            count_distinct("line_id").alias("n_lines"),
            count_distinct("host_id").alias("hosts"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def find_collection_gaps(records: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each range of consecutive runs in which an active host sent no records.

    Runs with no records from any host do not count as missed.
    """
    host_runs = materialize(records.select("host_id", "run_time").distinct())
    calendar = build_run_calendar(host_runs)
    active_hosts = inventory.filter(col("lifecycle") == "active").select("host_id")

    # A sentinel row after the last run closes ongoing gaps, even for hosts that never reported.
    sentinels = active_hosts.select(
        "host_id", count_runs(calendar).alias("run_no"), lit(True).alias("ongoing")
    )
    boundaries = (
        host_runs.join(active_hosts, "host_id", "left_semi")
        .join(calendar, "run_time")
        .select("host_id", "run_no", lit(False).alias("ongoing"))
        .unionByName(sentinels)
    )
    prev_run_no = lag("run_no", default=-1).over(
        Window.partitionBy("host_id").orderBy("run_no")
    )
    gaps = boundaries.withColumns(
        {"first_no": prev_run_no + 1, "last_no": col("run_no") - 1}
    )
    gaps = gaps.filter(col("first_no") <= col("last_no"))
    gaps = with_run_time(gaps, calendar, "first_no", "first_run")
    gaps = with_run_time(gaps, calendar, "last_no", "last_run")
    gap_size = col("last_no") - col("first_no") + 1
    return gaps.select(
        "host_id", "first_run", "last_run", gap_size.alias("runs_missed"), "ongoing"
    )


def audit_port_order(traffic: DataFrame) -> DataFrame:
    """Count the connections per port that are reversed when ports are compared as strings.

    ``false_edges`` counts the resulting reversed edges that match no real connection.
    """
    is_reversed = (col("port_1") < col("port_2")) != col("side_1_serves")
    dependencies = (
        traffic.select(
            "line_id", "client", "server", "port", is_reversed.alias("is_reversed")
        )
        .distinct()
        .groupBy("client", "server", "port")
        .agg(count("*").alias("connections"), count_if("is_reversed").alias("reversed"))
    )
    # Window partitions stay small: even the busiest pair has one row per port and direction.
    pair_window = Window.partitionBy(
        least("client", "server"), greatest("client", "server")
    )
    direction = col("client") < col("server")
    is_one_way = F.min(direction).over(pair_window) == F.max(direction).over(
        pair_window
    )
    return (
        dependencies.withColumn("is_false_edge", is_one_way & (col("reversed") > 0))
        .groupBy("port")
        .agg(
            F.sum("connections").alias("connections"),
            F.sum("reversed").alias("reversed"),
            count_if("is_false_edge").alias("false_edges"),
        )
    )


def find_stale_relationships(
    connections: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return stored relationships that are absent from the log while both nodes still appear in it.

    Retention is based on node timestamps, so it will never remove these relationships.
    """
    pairs = connections.groupBy(*PAIR_KEY).agg(F.max("run_time").alias("last_run"))
    edges = with_vertex_names(materialize(pairs))
    vertices = materialize(
        edges.select(explode(array("src_name", "dst_name")).alias("name"), "last_run")
        .groupBy("name")
        .agg(F.max("last_run").alias("last_run"))
    )
    return (
        relationships.join(edges, ["src_name", "dst_name"], "left_anti")
        .join(vertices.toDF("src_name", "src_last_run"), "src_name")
        .join(vertices.toDF("dst_name", "dst_last_run"), "dst_name")
        .select("src_name", "dst_name", "rel_type", "src_last_run", "dst_last_run")
    )
