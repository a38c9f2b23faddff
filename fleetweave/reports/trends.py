"""Trend reports on dependency and load changes across runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    median,
    sort_array,
    struct,
    when,
)

from fleetweave.functions.times import to_micros, micros_between, shift_timestamp
from fleetweave.operators.connections import count_server_sockets
from fleetweave.operators.runs import build_run_calendar, with_run_time
from fleetweave.storage.scratch import materialize

TRAILING_WEEK = timedelta(days=7)
SPIKE_MIN_RUNS = 5
SPIKE_SPREADS = 5
BURST_TARGETS = 20


def dependency_changes(traffic: DataFrame) -> DataFrame:
    """Return client-server pairs added, removed or with changed ports since the previous run."""
    ports = array_join(sort_array(collect_list("port")).cast("array<string>"), ",")
    snapshots = materialize(
        traffic.select("client", "server", "run_time", "port")
        .distinct()
        .groupBy("client", "server", "run_time")
        .agg(ports.alias("ports"))
    )
    calendar = build_run_calendar(snapshots)
    snapshots = snapshots.join(calendar, "run_time").drop("run_time")
    current = snapshots.withColumnRenamed("ports", "new_ports")
    previous = snapshots.withColumnRenamed("ports", "old_ports")
    changes = (
        previous.withColumn("run_no", col("run_no") + 1)
        .join(current, ["client", "server", "run_no"], "full")
        .filter((col("run_no") > 0) & ~col("old_ports").eqNullSafe(col("new_ports")))
    )
    change_kind = (
        when(col("old_ports").isNull(), "added")
        .when(col("new_ports").isNull(), "removed")
        .otherwise("changed")
    )
    return with_run_time(changes, calendar, "run_no", "run_time").select(
        "run_time",
        "client",
        "server",
        change_kind.alias("change_kind"),
        "old_ports",
        "new_ports",
    )


def dependency_lifetimes(traffic: DataFrame) -> DataFrame:
    """Return each dependency's first and last run, and its longest streak and gap in runs."""
    dependency_key = ["client", "server", "port"]
    dependency_runs = materialize(
        traffic.select(*dependency_key, "run_time").distinct()
    )
    dependency_window = Window.partitionBy(*dependency_key).orderBy("run_no")
    run_no = col("run_no")
    streak_start = F.max(when(~col("gap").eqNullSafe(0), run_no)).over(
        dependency_window
    )
    return (
        dependency_runs.join(build_run_calendar(dependency_runs), "run_time")
        .withColumn("gap", run_no - lag(run_no).over(dependency_window) - 1)
        .withColumn("streak", run_no - streak_start + 1)
        .groupBy(*dependency_key)
        .agg(
            F.min("run_time").alias("first_run"),
            F.max("run_time").alias("last_run"),
            count("*").alias("runs_seen"),
            F.max("streak").alias("longest_streak"),
            coalesce(F.max("gap"), lit(0)).alias("longest_gap"),
        )
    )


def rolling_client_counts(traffic: DataFrame) -> DataFrame:
    """Count current, rolling 7-day and first-time clients per server and run.

    A client emits +1 when it appears after a week's absence and -1 a week after it was last seen.
    The rolling distinct count is the running sum of these deltas, which avoids holding client sets.
    """
    pair_window = Window.partitionBy("server", "client").orderBy("run_time")
    since_last = micros_between(lag("run_time").over(pair_window), "run_time")
    until_next = micros_between("run_time", lead("run_time").over(pair_window))

    def flag_week_gap(gap_col: str) -> Column:
        return when(col(gap_col) < to_micros(TRAILING_WEEK), 0).otherwise(1)

    def build_event(event_time: Column, is_visit: bool, delta: Column) -> Column:
        return struct(
            event_time.alias("run_time"),
            lit(is_visit).alias("is_visit"),
            delta.alias("change"),
        )

    events = array(
        build_event(col("run_time"), True, flag_week_gap("since_last")),
        build_event(
            shift_timestamp("run_time", TRAILING_WEEK),
            False,
            -flag_week_gap("until_next"),
        ),
    )
    is_visit = col("is_visit")
    cumulative_window = Window.partitionBy("server").orderBy("run_time")
    return (
        traffic.select("server", "client", "run_time")
        .distinct()
        .withColumns({"since_last": since_last, "until_next": until_next})
        .select("server", col("since_last").isNull().alias("is_first"), inline(events))
        .groupBy("server", "run_time")
        .agg(
            count_if(is_visit).alias("clients"),
            F.sum("change").alias("change"),
            count_if(is_visit & col("is_first")).alias("new_clients"),
        )
        .withColumn("clients_7d", F.sum("change").over(cumulative_window))
        .filter(col("clients") > 0)
        .select("server", "run_time", "clients", "clients_7d", "new_clients")
    )


def connection_spikes(
    traffic: DataFrame, min_runs: int = SPIKE_MIN_RUNS, spreads: float = SPIKE_SPREADS
) -> DataFrame:
    """Return runs in which a server's socket count is more than ``spreads`` MADs above its median.

    The median and median absolute deviation (MAD) keep a spike from inflating its own threshold.
    """
    window = Window.partitionBy("server")
    sockets = col("sockets")
    baseline = col("usual")
    return (
        count_server_sockets(traffic)
        .withColumns(
            {"runs": count("*").over(window), "usual": median(sockets).over(window)}
        )
        .filter(col("runs") >= min_runs)
        .withColumn("spread", median(F.abs(sockets - baseline)).over(window))
        .filter(sockets > baseline + spreads * greatest("spread", lit(1)))
        .drop("runs")
    )


def fan_out_bursts(
    traffic: DataFrame, min_new_targets: int = BURST_TARGETS
) -> DataFrame:
    """Return runs in which a client connected to many new services, excluding its first run."""
    run_time = col("run_time")
    is_new = col("is_new")
    first_seen = F.min(run_time).over(Window.partitionBy("client", "server", "port"))
    return (
        traffic.select("client", "server", "port", "run_time")
        .distinct()
        .withColumn("is_new", run_time == first_seen)
        .groupBy("client", "run_time")
        .agg(
            count("*").alias("targets"),
            count_if(is_new).alias("new_targets"),
            count_distinct(when(is_new, col("server"))).alias("new_target_servers"),
        )
        .withColumn("first_run", F.min(run_time).over(Window.partitionBy("client")))
        .filter((run_time > col("first_run")) & (col("new_targets") >= min_new_targets))
        .drop("first_run")
    )
