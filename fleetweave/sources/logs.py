"""Batch and streaming readers for socket logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from fleetweave.functions.text import remove_suffix
from fleetweave.functions.times import parse_run_key
from fleetweave.sources.tables import SCHEMAS
from fleetweave.storage.versions import RUN_COLUMN, extract_partition_value


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log file, or a directory of logs recursively, into a ``line`` column.

    Lines are split on LF and one trailing CR is stripped, so LF and CRLF logs yield the same rows.
    """
    return _normalize_lines(
        spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
    )


def read_run_logs(spark: SparkSession, path: str, run_keys: Sequence[str]) -> DataFrame:
    """Read the given ``run=<key>`` partitions of ``path`` into ``line`` and ``run`` columns."""
    partition_paths = [f"{path}/{RUN_COLUMN}={run_key}" for run_key in run_keys]
    raw_df = spark.read.option("basePath", str(path)).text(
        partition_paths, lineSep="\n"
    )
    if RUN_COLUMN not in raw_df.columns:
        # Spark cannot infer the partition column when the directories contain no files.
        raw_df = raw_df.withColumn(RUN_COLUMN, lit(""))
    return _normalize_lines(raw_df)


def stream_socket_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``socket_lines`` Parquet files from a directory, oldest file first."""
    return (
        _create_stream_reader(spark, max_files_per_trigger)
        .schema(SCHEMAS["socket_lines"])
        .parquet(str(path))
    )


def stream_run_logs(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream text files from ``run=<key>`` partitions into ``run_time`` and ``line`` columns."""
    reader = _create_stream_reader(spark, max_files_per_trigger)
    raw_df = reader.text(str(path), lineSep="\n", recursiveFileLookup=True)
    return _normalize_lines(
        raw_df.withColumn(
            "run_time", parse_run_key(extract_partition_value(RUN_COLUMN))
        )
    )


def _create_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    if max_files_per_trigger is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)


def _normalize_lines(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("line", remove_suffix(col("value"), "\r")).drop("value")
