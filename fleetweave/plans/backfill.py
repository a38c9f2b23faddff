"""Backfill one graph per log run, processing all runs in a single pass."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from fleetweave.functions.times import as_utc, from_epoch_micros, run_key, parse_run_key
from fleetweave.operators.connections import PortOrder
from fleetweave.operators.graph import TRIPLET_COLUMNS, dependency_graph
from fleetweave.sinks.triplets import format_triplet_line
from fleetweave.storage.scratch import materialize
from fleetweave.storage.versions import RUN_COLUMN, RunTable


def open_triplet_text_table(spark: SparkSession, path: str) -> RunTable:
    """Open the triplet text table at ``path``, partitioned by run."""
    return RunTable(spark, path, "value string", file_format="text")


def open_triplet_row_table(spark: SparkSession, path: str) -> RunTable:
    """Open the structured triplet table, needed because the text format does not escape names."""
    schema = "src bigint, src_name string, dst bigint, dst_name string, label string"
    return RunTable(spark, f"{path}/rows", schema)


def backfill_graphs(
    lines: DataFrame,
    path: str,
    port_order: PortOrder | str = PortOrder.LEXICAL,
    force_runs: Collection[datetime] = (),
) -> DataFrame:
    """Write triplets for the runs missing from ``path``, and reprocess those in ``force_runs``.

    Other runs are neither parsed nor modified, so a restart processes only what is missing. Return
    the triplets of all runs at ``path`` with their ``run_time``. Vertex ids are assigned per run.
    """
    text_table = open_triplet_text_table(lines.sparkSession, path)
    row_table = open_triplet_row_table(lines.sparkSession, path)
    completed = text_table.folders().keys() & row_table.folders().keys()
    forced = {as_utc(run) for run in force_runs}
    pending = {
        key: run
        for key, run in _collect_runs_by_key(lines).items()
        if key not in completed or run in forced
    }
    if pending:
        pending_lines = lines.filter(col("run_time").isin(list(pending.values())))
        triplets = dependency_graph(pending_lines, port_order, by=["run_time"]).triplets
        keyed = materialize(
            triplets.select(*TRIPLET_COLUMNS, run_key("run_time").alias(RUN_COLUMN))
        )
        rebalanced = keyed.hint("rebalance", RUN_COLUMN)
        row_table.replace(rebalanced, pending)
        text_table.replace(
            rebalanced.select(format_triplet_line(), RUN_COLUMN), pending
        )
    return row_table.read().select(
        parse_run_key(RUN_COLUMN).alias("run_time"), *TRIPLET_COLUMNS
    )


def _collect_runs_by_key(lines: DataFrame) -> dict[str, datetime]:
    runs = lines.select("run_time").distinct()
    rows = runs.select(run_key("run_time"), unix_micros("run_time")).collect()
    return {key: from_epoch_micros(micros) for key, micros in rows}
