"""Incremental Parquet tables for streaming output and state, whose cost scales with the changes."""

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    count,
    lit,
    max_by,
    struct,
    unix_micros,
)

from fleetweave.functions.times import to_micros
from fleetweave.operators.partitions import estimate_partitions_for_rows
from fleetweave.storage.versions import PARTS, VersionedFolder

BATCH_COLUMN = "batch_id"
COMPACT_AFTER = 16

# For batches up to this size, broadcast the keys to filter earlier rows with a semi join.
_SMALL_BATCH_ROWS = 100_000

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest_per_key(key_columns: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row with the highest batch ID for each key."""

    def merge(changes: DataFrame) -> DataFrame:
        values = struct(*changes.drop(*key_columns, BATCH_COLUMN).columns)
        latest = changes.groupBy(*key_columns).agg(
            max_by(values, BATCH_COLUMN).alias("latest")
        )
        return latest.select(*key_columns, "latest.*")

    return merge


def appended(changes: DataFrame) -> DataFrame:
    """Keep all rows from all batches. This is the merge function for append-only tables."""
    return changes.drop(BATCH_COLUMN)


class UpsertTable:
    """A merge-on-read table: each batch adds a folder of changes, and ``merge_fn`` combines them.

    Once there are ``compact_after`` folders, they are compacted into one to keep reads cheap;
    ``None`` disables compaction. Writes are idempotent: a batch retried after a failure replaces
    its previous attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFunction,
        compact_after: int | None = COMPACT_AFTER,
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._schema = f"{schema}, {BATCH_COLUMN} bigint"
        self._fold = merge_fn
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._fold(self._changes(self._batches()))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch."""
        batches = self._batches()
        _validate_batch_order(self._versions, batches, batch_id)
        batches.pop(batch_id, None)
        if self._compact_after is not None and len(batches) >= self._compact_after:
            batches = self._add({}, self._fold(self._changes(batches)), max(batches))
        self._add(batches, changes, batch_id)

    def _batches(self) -> dict[int, str]:
        """Return the table's current folders, keyed by batch ID."""
        return {
            int(batch_id): folder for batch_id, folder in self._versions.parts().items()
        }

    def _changes(self, batches: dict[int, str]) -> DataFrame:
        if not batches:
            return self._spark.createDataFrame([], self._schema)
        paths = [f"{self._versions.path}/{folder}" for folder in batches.values()]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _add(
        self, batches: dict[int, str], df: DataFrame, batch_id: int
    ) -> dict[int, str]:
        with self._versions.publish() as version:
            batch_df = df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint"))
            batch_df.write.parquet(version.path)
            batches = batches | {batch_id: version.name}
            version.manifest[PARTS] = batches
        return batches


class _Batch(NamedTuple):
    """Metadata for a stored batch, with its ``first`` and ``last`` event times in microseconds."""

    number: int
    folder: str
    rows: int
    first: int
    last: int


class RollingWindowTable:
    """Streaming state covering the last ``retention`` period, for jobs that must track every line.

    A state store would look up and write rows one at a time. Here each batch is one Parquet folder,
    combined with earlier ones in a single shuffle. As with a watermark, rows whose ``time_column``
    is more than ``retention`` behind an earlier batch are ignored, and batches that old are evicted.
    """

    def __init__(
        self, spark: SparkSession, path: str, time_column: str, retention: timedelta
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._time = time_column
        self._horizon = retention

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        margin: timedelta = timedelta(),
    ) -> DataFrame:
        """Store a batch, replacing any previous attempt, and return it with related earlier rows.

        The result includes at least the earlier rows with the same ``keys`` within ``margin`` of
        the batch's rows. It is deduplicated, flagged with ``is_new`` and partitioned by ``keys``.
        """
        prior_batches = [
            _Batch(*batch) for batch in self._versions.manifest().get("batches", [])
        ]
        _validate_batch_order(
            self._versions, (batch.number for batch in prior_batches), batch_id
        )
        prior_batches = [
            batch for batch in prior_batches if batch.number < batch_id and batch.rows
        ]
        if prior_batches:
            watermark = max(batch.last for batch in prior_batches) - to_micros(
                self._horizon
            )
            df = df.filter(unix_micros(self._time) >= watermark)
            prior_batches = [
                batch
                for batch in prior_batches
                if batch.last >= watermark - to_micros(margin)
            ]
        batch = self._store(df, batch_id, prior_batches)

        def read_batches(*batches: _Batch) -> DataFrame:
            paths = [f"{self._versions.path}/{b.folder}" for b in batches]
            return self._spark.read.schema(df.schema).parquet(*paths)

        flagged_df = read_batches(batch).withColumn("is_new", lit(True))
        start = batch.first - to_micros(margin)
        end = batch.last + to_micros(margin)
        if overlapping := [
            b for b in prior_batches if b.first <= end and b.last >= start
        ]:
            prior_df = read_batches(*overlapping).filter(
                unix_micros(self._time).between(start, end)
            )
            if batch.rows <= _SMALL_BATCH_ROWS:
                prior_df = prior_df.join(
                    broadcast(flagged_df.select(*keys)), list(keys), "left_semi"
                )
            flagged_df = flagged_df.unionByName(
                prior_df.withColumn("is_new", lit(False))
            )
        num_partitions = estimate_partitions_for_rows(
            self._spark, sum(b.rows for b in (batch, *overlapping))
        )
        grouped = flagged_df.repartition(num_partitions, *keys).groupBy(*df.columns)
        return grouped.agg(bool_and("is_new").alias("is_new"))

    def _store(
        self, df: DataFrame, batch_id: int, retained_batches: list[_Batch]
    ) -> _Batch:
        event_time = unix_micros(self._time)
        observation = Observation()
        metric_exprs = (
            count("*").alias("rows"),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
        )
        with self._versions.publish() as version:
            df.observe(observation, *metric_exprs).write.parquet(version.path)
            metrics = {name: value or 0 for name, value in observation.get.items()}
            batches = [*retained_batches, _Batch(batch_id, version.name, **metrics)]
            version.manifest[PARTS] = {batch.number: batch.folder for batch in batches}
            version.manifest["batches"] = batches
        return batches[-1]


def _validate_batch_order(
    versions: VersionedFolder, stored_ids: Iterable[int], batch_id: int
) -> None:
    if batch_id < max(stored_ids, default=batch_id):
        raise ValueError(
            f"{versions.path} is ahead of batch {batch_id}; was the checkpoint lost?"
        )
