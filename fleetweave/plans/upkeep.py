"""Graph store update jobs. They match on vertex names and do not need vertex ids."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetweave.functions.times import as_utc
from fleetweave.operators.connections import PortOrder, parse_log_connections
from fleetweave.operators.dependencies import build_labelled_pairs, with_vertex_names
from fleetweave.operators.history import RETENTION, apply_run, apply_runs
from fleetweave.operators.runs import collect_run_times
from fleetweave.sinks.store import GraphStore
from fleetweave.storage.scratch import materialize

RUNS_PER_COMMIT = 31

logger = logging.getLogger(__name__)


def merge_run(
    store: GraphStore,
    edges: DataFrame,
    run_time: datetime,
    retention: timedelta = RETENTION,
) -> None:
    """Merge one run's named, labelled edges into the store. The merge is idempotent.

    Empty input is treated as a failed collection rather than an empty fleet, so the store is left
    unchanged and nothing expires.
    """
    run_time = as_utc(run_time)
    store.require_in_order(run_time)
    if edges.isEmpty():
        logger.warning(
            "The run of %s has no connections; the store is unchanged.", run_time
        )
        return
    store.commit(apply_run(store.read(), edges, run_time, retention), [run_time])


def refresh_store(
    store: GraphStore,
    lines: DataFrame,
    run_time: datetime,
    port_order: PortOrder | str = PortOrder.LEXICAL,
    retention: timedelta = RETENTION,
) -> None:
    """Merge an entire log into the store as a single run."""
    pairs = materialize(build_labelled_pairs(parse_log_connections(lines, port_order)))
    merge_run(store, with_vertex_names(pairs), run_time, retention)


def replay_runs(
    store: GraphStore,
    lines: DataFrame,
    port_order: PortOrder | str = PortOrder.LEXICAL,
    retention: timedelta = RETENTION,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> list[datetime]:
    """Apply the runs missing from the store in chronological order and return their run times.

    This is equivalent to running the daily job once per run. Progress is committed after every
    ``runs_per_commit`` runs, so an interrupted job resumes from its last commit.

    A run with no connections is not recorded, so it can be collected again. If later runs have been
    applied by then, it is rejected like any other out-of-order run.
    """
    pending = sorted(set(collect_run_times(lines)) - set(store.runs()))
    applied = []
    for start in range(0, len(pending), runs_per_commit):
        batch = lines.filter(
            col("run_time").isin(pending[start : start + runs_per_commit])
        )
        pairs = materialize(
            build_labelled_pairs(
                parse_log_connections(batch, port_order), by=["run_time"]
            )
        )
        if runs := collect_run_times(pairs):
            store.require_in_order(runs[0])
            store.commit(
                apply_runs(store.read(), with_vertex_names(pairs), retention), runs
            )
            applied += runs
            logger.info("The store now holds the runs up to %s.", runs[-1])
    return applied
