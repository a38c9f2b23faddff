"""Compute consecutive row numbers and running totals without moving all rows to one partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetweave.storage.scratch import materialize

# monotonically_increasing_id stores the position within a partition in its lowest 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a zero-based row number in ``order_by`` order within each ``by`` group.

    Rows are sorted into range partitions, and each row's number is its position in its partition
    plus the row counts of all preceding partitions. Spark samples the data to choose partition
    boundaries, so the sorted rows are materialized before counting. Only one count per partition
    is collected to the driver.
    """
    partitioned = materialize(
        df.orderBy(*by, *order_by).withColumns(
            {
                "_range": spark_partition_id(),
                output_col: monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        )
    )
    offset = _compute_partition_offset(partitioned, count("*"))
    numbered = partitioned.withColumn(output_col, col(output_col) + offset).drop(
        "_range"
    )
    if not by:
        return numbered
    group_offsets = materialize(
        numbered.groupBy(*by).agg(F.min(output_col).alias("_first"))
    )
    renumbered = numbered.join(group_offsets, list(by)).withColumn(
        output_col, col(output_col) - col("_first")
    )
    return renumbered.drop("_first")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the running total of integer ``value_col`` excluding the current row.

    ``order_by`` must uniquely identify each row. As in :func:`with_row_number`, each task
    processes only its own range partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    running_sum = F.sum(value_col).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total = (
        _compute_partition_offset(partitioned, F.sum(value_col))
        + running_sum
        - col(value_col)
    )
    return partitioned.withColumn(output_col, total).drop("_range")


def _compute_partition_offset(partitioned: DataFrame, agg_expr: Column) -> Column:
    """Return a column with the sum of ``agg_expr`` over all preceding partitions."""
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).collect())
    preceding_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = from_json(
        lit(json.dumps([0, *accumulate(preceding_totals)])), "array<bigint>"
    )
    return get(offsets, "_range")
