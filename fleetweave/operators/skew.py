"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only for some plan shapes, and only when the skew
shows in the compressed partition sizes. These joins count and salt hot keys regardless of the
session configuration.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetweave.operators.partitions import estimate_partitions_for_rows
from fleetweave.storage.scratch import materialize_bucketed

SALT_COLUMN = "_part"

# Keep the rows per salt well below the average task size, as several salts may hash to one task.
_SALTS_PER_TASK = 8
_MIN_ROWS_PER_SALT = 100
_UNHASHABLE_TYPES = ("map<", "variant")


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the join columns ``keys``. ``parts`` maps each value's hash to its salt count.

    There are at most a few hot keys per shuffle partition, which bounds the broadcast size.
    """

    keys: Sequence[str]
    parts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def among(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting ``rows`` per key."""
        return cls.by_count(rows.select(*keys, lit(1).alias("count")), keys)

    @classmethod
    def by_count(cls, counts: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from precomputed row counts in the ``count`` column."""
        slots = _SALTS_PER_TASK * int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hashed = counts.select(xxhash64(*keys).alias("key"), "count")
        totals = hashed.rollup("key").agg(F.sum("count").alias("count"))
        top_counts = dict(totals.orderBy(desc("count")).limit(slots + 1).collect())
        max_rows = max(top_counts.pop(None, 0) / slots, _MIN_ROWS_PER_SALT)
        num_salts = {
            key: math.ceil(n / max_rows)
            for key, n in top_counts.items()
            if n > max_rows
        }
        return cls(keys, num_salts)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join on ``keys`` plus the ``also`` columns, replicating ``lookup`` for each salt."""
        on = [*self.keys, *also]
        if not self.parts:
            return rows.join(lookup, on, how)
        return (
            self.deal(rows)
            .join(self.copy(lookup, rows), [*on, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def deal(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add :data:`SALT_COLUMN` by hashing the ``by`` columns (default: all hashable columns).

        The salt is deterministic, so a retried task partitions the rows the same way.
        """
        hash_cols = by or [
            f"`{name.replace('`', '``')}`"
            for name, dtype in rows.dtypes
            if not any(unhashable in dtype for unhashable in _UNHASHABLE_TYPES)
        ]
        salt = pmod(F.hash(*hash_cols), coalesce("_parts", lit(1)))
        return self._with_parts(rows).withColumn(SALT_COLUMN, salt).drop("_parts")

    def copy(self, lookup: DataFrame, rows: DataFrame) -> DataFrame:
        """Replicate each ``lookup`` row once per :data:`SALT_COLUMN` value of its key.

        The join keys are cast to their types in ``rows`` so that the hashes match.
        """
        key_casts = {key: col(key).cast(rows.schema[key].dataType) for key in self.keys}
        salts = explode(sequence(lit(0), coalesce("_parts", lit(1)) - 1))
        with_salt_counts = self._with_parts(lookup.withColumns(key_casts))
        return with_salt_counts.withColumn(SALT_COLUMN, salts).drop("_parts")

    def _with_parts(self, df: DataFrame) -> DataFrame:
        counts_json = json.dumps(
            [{"_hot": key, "_parts": n} for key, n in self.parts.items()]
        )
        entries = from_json(
            lit(counts_json), "array<struct<_hot: bigint, _parts: int>>"
        )
        salt_counts = broadcast(
            df.sparkSession.range(0, 1, 1, 1).select(inline(entries))
        )
        return df.join(salt_counts, xxhash64(*self.keys) == col("_hot"), "left").drop(
            "_hot"
        )


class BucketedTable:
    """A table of ``count`` rows, bucketed for repeated joins on ``hot_keys.keys`` plus ``also``.

    The rows are written once to buckets of bounded size, with hot keys salted. Each join then
    shuffles only the other side, and neither side passes through the driver.
    """

    def __init__(
        self, rows: DataFrame, count: int, hot_keys: HotKeys, also: Sequence[str] = ()
    ) -> None:
        self._hot = hot_keys
        self._on = [*hot_keys.keys, *also]
        if hot_keys.parts:
            rows = hot_keys.deal(rows)
            self._on = [*self._on, SALT_COLUMN]
        self._rows = materialize_bucketed(
            rows, self._on, estimate_partitions_for_rows(rows.sparkSession, count)
        )

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner-join the bucketed rows with ``lookup``."""
        if self._hot.parts:
            lookup = self._hot.copy(lookup, self._rows)
        return self._rows.hint("shuffle_hash").join(lookup, self._on).drop(SALT_COLUMN)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, keys, how)``, salting hot keys to spread them across tasks.

    ``lookup`` should have few rows per key. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. ``rows`` is scanned twice unless ``counts`` supplies a row ``count`` per key.
    Hot key detection is skipped if Spark will broadcast one side, since that needs no shuffle.
    """
    if fits_broadcast(lookup) or how == "inner" and fits_broadcast(rows):
        return rows.join(lookup, list(keys), how)
    hot_keys = (
        HotKeys.among(rows, keys) if counts is None else HotKeys.by_count(counts, keys)
    )
    return hot_keys.join(rows, lookup, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
