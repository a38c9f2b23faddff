"""PageRank scores that rank machines by their direct and transitive dependents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, expr, lit, when

from fleetweave.operators.skew import salted_join
from fleetweave.storage.scratch import (
    StagedTable,
    materialize,
    read_staged_tables,
    save,
)
from fleetweave.topology.links import to_directed_edges
from fleetweave.topology.traversal import STEPS_PER_WRITE, Network, chain_steps

DAMPING = 0.85
TOLERANCE = 1e-11

# Residuals in a closed cycle of length 2, 3, 4 or 6 return to their start after this many steps.
_EXTRAPOLATION_PERIOD = 12


def server_criticality(
    links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the PageRank of each address, normalised to sum to 1.

    Every address starts with a residual of 1 and pushes its damped residual to its servers, until
    no residual exceeds ``tolerance``. Dangling vertices would redistribute their rank uniformly,
    which only scales the totals, so the final normalisation accounts for them.

    Each step processes only addresses with a pending residual, which soon leaves just those fed by
    cycles. Residuals within a cycle decay slowest, so they are extrapolated instead of iterated.
    """
    edges = to_directed_edges(links)
    out_degrees = materialize(edges.groupBy("src").count())
    edges_with_degree = salted_join(edges, out_degrees, ["src"], counts=out_degrees)
    network = Network.of(edges_with_degree.withColumn("weight", damping / col("count")))
    stages = [
        _save_stage(
            network.vertices.selectExpr("*", "1D AS received", "1D AS amount"),
            tolerance,
        )
    ]
    period_start = 0
    while stages[-1].metrics["active"]:
        period = stages[period_start:]
        if (len(period) - 1) * STEPS_PER_WRITE < _EXTRAPOLATION_PERIOD:
            stages.append(
                _save_stage(_propagate_residuals(network, stages[-1].frame), tolerance)
            )
            continue
        extrapolated = _save_stage(_extrapolate_flows(period, damping), tolerance)
        if extrapolated.metrics["pending"] < stages[-1].metrics["pending"]:
            stages.append(extrapolated)
        period_start = len(stages) - 1
    totals = materialize(
        read_staged_tables(stages).groupBy("vertex").agg(expr("sum(received) total"))
    )
    score = col("total") / totals.agg(F.sum("total")).scalar()
    return totals.select(col("vertex").alias("ip"), score.alias("score"))


def _save_stage(flows: DataFrame, tolerance: float) -> StagedTable:
    """Save the rank each ``vertex`` has ``received`` in a stage and its residual ``amount``."""
    abs_residual = coalesce(F.abs("amount"), lit(0.0))
    flagged = flows.select(
        "vertex", "received", "amount", (abs_residual > tolerance).alias("active")
    )
    return save(flagged, active=count_if("active"), pending=F.sum(abs_residual))


def _propagate_residuals(network: Network, stage: DataFrame) -> DataFrame:
    contribution = when(col("moved"), col("amount") * col("weight"))
    aggregates = [
        F.sum(coalesce(contribution, "received")).alias("received"),
        F.sum(contribution).alias("amount"),
        bool_or("moved").alias("active"),
    ]
    frontier = stage.filter("active").withColumn("received", lit(0.0))
    return chain_steps(
        frontier, lambda state: network.step(state).groupBy("vertex").agg(*aggregates)
    )


def _extrapolate_flows(period: list[StagedTable], damping: float) -> DataFrame:
    """Extrapolate the period's flows as an infinite, damped geometric series.

    Non-periodic flow remains in the residual, so the fixed point is unchanged. This is the power
    extrapolation method of Haveliwala et al. (2003).
    """
    series_sum = damping**_EXTRAPOLATION_PERIOD / (1 - damping**_EXTRAPOLATION_PERIOD)
    zero, residual = lit(0.0), col("amount")
    return (
        read_staged_tables(period[1:])
        .select("vertex", series_sum * col("received"), zero)
        .union(
            period[-1]
            .frame.filter("active")
            .select("vertex", zero, (1 + series_sum) * residual)
        )
        .union(
            period[0]
            .frame.filter("active")
            .select("vertex", zero, -series_sum * residual)
        )
        .toDF("vertex", "received", "amount")
        .groupBy("vertex")
        .agg(F.sum("received").alias("received"), F.sum("amount").alias("amount"))
    )
