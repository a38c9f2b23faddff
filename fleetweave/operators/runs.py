"""Helpers for log runs. A run is one fleet-wide collection, identified by its start time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from fleetweave.functions.times import from_epoch_micros
from fleetweave.operators.numbering import with_row_number


def collect_run_times(df: DataFrame) -> list[datetime]:
    """Collect the distinct ``run_time`` values to the driver, in ascending order.

    The result grows with the number of days, not with fleet size.
    """
    runs = df.select(unix_micros("run_time")).distinct().collect()
    return sorted(from_epoch_micros(micros) for (micros,) in runs)


def get_latest_run_time(df: DataFrame) -> datetime:
    """Return the latest ``run_time``, or the Unix epoch if ``df`` is empty."""
    (micros,) = df.agg(unix_micros(F.max("run_time"))).first()
    return from_epoch_micros(micros or 0)


def build_run_calendar(df: DataFrame) -> DataFrame:
    """Assign a consecutive ``run_no`` to each distinct ``run_time``, in chronological order."""
    return with_row_number(df.select("run_time").distinct(), ["run_time"], "run_no")


def count_runs(calendar: DataFrame) -> Column:
    """Return the number of runs in ``calendar`` as a scalar subquery."""
    return calendar.agg(count("*")).scalar()


def with_run_time(
    df: DataFrame, calendar: DataFrame, run_no_col: str, time_col: str
) -> DataFrame:
    """Look up the run time for ``run_no_col`` as ``time_col``, dropping unmatched rows."""
    times = calendar.select(
        col("run_no").alias(run_no_col), col("run_time").alias(time_col)
    )
    return df.join(times, run_no_col)
