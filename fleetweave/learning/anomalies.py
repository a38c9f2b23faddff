"""Anomaly scoring for each host and run, relative to the host's own history and its role."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    median,
    min_by,
    struct,
    when,
)

from fleetweave.functions.text import normalize_process_name
from fleetweave.operators.connections import PortOrder
from fleetweave.storage.scratch import materialize

FACETS = ("peer", "port", "program")

# Lower bound, in nats, on the median absolute deviation (MAD) of a host's surprise across runs.
_MIN_SPREAD = 3.0


def host_anomaly_scores(records: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute an anomaly score per host and run from its peers, service ports and programs.

    A value's probability is the fraction of the host's *other* runs that contain it, smoothed
    towards the fraction of other hosts with the same role that ever report it. ``surprise`` is the
    sum of negative log probabilities, and ``score`` is its distance above the host's median in
    median absolute deviations. The ``novel_`` columns count values the host reported only in this
    run; ``top_finding`` is the least likely value.
    """
    observations = materialize(_extract_facet_values(records))
    probabilities = materialize(_leave_one_out_probabilities(observations, inventory))
    surprise = col("surprise")
    finding = concat_ws(" ", "facet", "value")
    run_stats = (
        observations.join(probabilities, ["host_id", "facet", "value"])
        .groupBy("host_id", "run_time")
        .agg(
            *[
                count_if((col("facet") == facet) & col("is_novel")).alias(
                    f"novel_{facet}s"
                )
                for facet in FACETS
            ],
            min_by(finding, struct("chance", finding)).alias("top_finding"),
            F.sum(-log("chance")).alias("surprise"),
        )
    )
    host_window = Window.partitionBy("host_id")
    mad = greatest(median(F.abs("excess")).over(host_window), lit(_MIN_SPREAD))
    return (
        run_stats.withColumn("excess", surprise - median(surprise).over(host_window))
        .withColumn("score", greatest(col("excess") / mad, lit(0.0)))
        .drop("excess")
    )


def _extract_facet_values(records: DataFrame) -> DataFrame:
    """Return the distinct ``(facet, value)`` pairs observed per host and run."""
    port = when(PortOrder.NUMERIC.side_1_serves(), col("port_1")).otherwise(
        col("port_2")
    )
    return (
        records.filter(col("host_id").isNotNull() & (col("ip_1") != col("ip_2")))
        .select(
            "host_id",
            "run_time",
            col("ip_2").alias("peer"),
            port.alias("port"),
            "process",
        )
        .distinct()
        .withColumn("program", normalize_process_name(col("process")))
        .unpivot(["host_id", "run_time"], list(FACETS), "facet", "value")
        .distinct()
    )


def _leave_one_out_probabilities(
    observations: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Estimate the probability (``chance``) of each value per host, leaving out the scored run."""
    hosts = materialize(
        observations.groupBy("host_id")
        .agg(count_distinct("run_time").alias("host_runs"))
        .join(inventory.select("host_id", "host_role"), "host_id", "left")
        .fillna({"host_role": ""})
    )
    value_counts = observations.groupBy("host_id", "facet", "value").agg(
        count("*").alias("runs")
    )
    value_counts = materialize(value_counts.join(hosts, "host_id"))
    role_keys = ["host_role", "facet", "value"]
    role_counts = materialize(
        value_counts.groupBy(*role_keys).agg(count("*").alias("hosts"))
    )
    role_sizes = materialize(
        hosts.groupBy("host_role").agg(count("*").alias("role_hosts"))
    )

    def leave_one_out(count_col: str, total_col: str, prior: Column | float) -> Column:
        return (col(count_col) - 1 + prior) / col(total_col)

    probability = leave_one_out(
        "runs", "host_runs", leave_one_out("hosts", "role_hosts", 0.5)
    )
    return (
        value_counts.join(role_counts, role_keys)
        .join(role_sizes, "host_role")
        .withColumns({"chance": probability, "is_novel": col("runs") == 1})
        .select("host_id", "facet", "value", "chance", "is_novel")
    )
