"""Stage intermediate tables in the cluster's shared checkpoint directory.

Jobs materialize a result as Parquet when they reuse it or iterate on it. This truncates lineage,
tolerates executor loss and gives Spark accurate size statistics, so a staged table is broadcast
in a join only if it is actually small. A table is deleted when its job discards it, when the
enclosing :func:`scratch_scope` exits or, at the latest, at interpreter shutdown.
"""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from fleetweave.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ScratchFolder]] = ContextVar("scratch_scope")
_in_use: set[ScratchFolder] = set()


class ScratchFolder(Folder):
    """A new, uniquely named checkpoint subdirectory. Only scratch directories are ever deleted."""

    def __init__(self, spark: SparkSession, outlives_scope: bool = False) -> None:
        super().__init__(
            spark, f"{_get_shared_root(spark)}/fleetweave-{uuid.uuid4().hex}"
        )
        _in_use.add(self)
        if not outlives_scope:
            _scope.get([]).append(self)

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._location, True)
        _in_use.discard(self)


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table and the metrics observed while writing it."""

    frame: DataFrame
    metrics: Mapping[str, Any]
    folder: ScratchFolder

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self.metrics["rows"]


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to scratch storage and return a DataFrame backed by those files."""
    return _write(frame, ScratchFolder(frame.sparkSession))


def materialize_bucketed(
    frame: DataFrame, keys: Sequence[str], num_buckets: int, distinct: bool = False
) -> DataFrame:
    """Materialize ``frame`` bucketed by ``keys``, so joining or grouping on them avoids a shuffle."""
    spark = frame.sparkSession
    table_name = f"fleetweave_{uuid.uuid4().hex}"
    partitioned_df = frame.repartition(num_buckets, *keys)
    writer = (partitioned_df.distinct() if distinct else partitioned_df).write.bucketBy(
        num_buckets, *keys
    )
    writer.sortBy(*keys).saveAsTable(
        table_name, "parquet", path=ScratchFolder(spark).uri
    )
    # Bucketing metadata is only available through the catalog. The DataFrame and its files
    # remain valid after the table is dropped.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def save(frame: DataFrame, **metrics: Column) -> StagedTable:
    """Like :func:`materialize`, but also collect the row count and ``metrics`` during the write."""
    aggregates = [count("*").alias("rows")]
    aggregates += [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    folder = ScratchFolder(frame.sparkSession)
    staged_df = _write(frame.observe(observation, *aggregates), folder)
    return StagedTable(staged_df, observation.get, folder)


def discard(*tables: StagedTable) -> None:
    """Delete staged tables that are no longer needed."""
    for table in tables:
        table.folder.discard()


def read_staged_tables(tables: Sequence[StagedTable]) -> DataFrame:
    """Read multiple staged tables with the same schema in a single scan."""
    first_df = tables[0].frame
    paths = [table.folder.path for table in tables]
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary output that is not needed after the application exits."""
    return ScratchFolder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    DataFrames built in the block may depend on those directories, so write them out before exiting.
    """
    folders: list[ScratchFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


@atexit.register
def _cleanup_scratch_folders() -> None:
    # Best effort: nothing can be deleted if the JVM has already shut down.
    with suppress(Py4JError, ConnectionError):
        for folder in list(_in_use):
            folder.discard()


def _write(frame: DataFrame, folder: ScratchFolder) -> DataFrame:
    frame.write.parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return _get_local_root().name


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fleetweave-", ignore_cleanup_errors=True)
