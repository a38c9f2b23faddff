"""Scale partition counts with data volume to keep the amount of data per task bounded."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
# Logs stored as Parquet take about ten bytes per line.
INPUT_BYTES_PER_TASK = 8 << 20

_MIN_PARTITIONS = 8
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def estimate_partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Estimate the number of partitions needed for the given row count."""
    return _apply_min_partitions(spark, rows / ROWS_PER_TASK)


@contextmanager
def shuffles_for_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase the session's shuffle partitions if the row count requires more."""
    original_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    spark.conf.set(
        _SHUFFLE_PARTITIONS_SETTING,
        max(original_partitions, estimate_partitions_for_rows(spark, rows)),
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


def estimate_partitions_for_input(df: DataFrame) -> int:
    """Estimate the number of partitions from the size of the sources that ``df`` reads.

    Falls back to the session's shuffle partition count if the input size is unknown.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    if input_bytes >= sql_conf.defaultSizeInBytes():
        return sql_conf.numShufflePartitions()
    return _apply_min_partitions(df.sparkSession, input_bytes / INPUT_BYTES_PER_TASK)


def _apply_min_partitions(spark: SparkSession, tasks: float) -> int:
    return max(math.ceil(tasks), spark.sparkContext.defaultParallelism, _MIN_PARTITIONS)
