"""Next-run socket count forecasts per server, backtested against the latest run in the log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    lit,
    median,
    percentile,
    weekday,
    when,
)

from fleetweave.functions.times import to_micros, micros_between, utc_date
from fleetweave.operators.connections import count_server_sockets
from fleetweave.operators.runs import get_latest_run_time
from fleetweave.storage.scratch import materialize, save

HALF_LIFE = timedelta(days=7)
MIN_ACTIVE_RUNS = 3

# Spark's weighted percentile requires integer weights. The latest historical run gets this weight.
_WEIGHT_SCALE = 1000


def forecast_server_load(
    traffic: DataFrame, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Return each server's ``forecast`` and ``actual`` latest load, and its ``previous`` load.

    Only servers active in at least :data:`MIN_ACTIVE_RUNS` earlier runs are included.

    The forecast uses only earlier runs. It multiplies the expected fleet load for the day of the
    week by the server's median share of fleet load. The median is robust to a single spike or
    outage, and its weights decay exponentially with ``half_life``.
    """
    loads = materialize(count_server_sockets(traffic))
    run_time = col("run_time")
    sockets = col("sockets")
    target_time = get_latest_run_time(loads)
    history = loads.filter(run_time < target_time)
    previous_time = get_latest_run_time(history)

    decay = F.pow(
        0.5, micros_between(run_time, lit(previous_time)) / to_micros(half_life)
    )
    is_same_weekday = weekday(utc_date(run_time)) == target_time.weekday()
    run_totals = save(
        history.groupBy("run_time")
        .agg(F.sum(sockets).alias("fleet"))
        .withColumn("weight", ceil(_WEIGHT_SCALE * decay)),
        weight=F.sum("weight"),
        fleet=coalesce(median(when(is_same_weekday, col("fleet"))), median("fleet")),
    )

    shares = history.join(run_totals.frame, "run_time").select(
        "server", (sockets / col("fleet")).alias("share"), "weight"
    )
    # Represent each server's idle runs as a single zero-share row with their combined weight.
    idle_weight = lit(run_totals.metrics["weight"] or 0) - F.sum("weight")
    idle_shares = shares.groupBy("server").agg(lit(0.0), idle_weight)
    median_share = percentile("share", 0.5, col("weight"))
    forecasts = (
        shares.union(idle_shares)
        .groupBy("server")
        .agg((median_share * (run_totals.metrics["fleet"] or 0.0)).alias("forecast"))
    )
    observed = loads.groupBy("server").agg(
        F.sum(when(run_time == previous_time, sockets).otherwise(0)).alias("previous"),
        F.sum(when(run_time == target_time, sockets).otherwise(0)).alias("actual"),
        count_if(run_time < target_time).alias("active_runs"),
    )
    eligible_servers = observed.filter(col("active_runs") >= MIN_ACTIVE_RUNS).drop(
        "active_runs"
    )
    return eligible_servers.join(forecasts, "server")
