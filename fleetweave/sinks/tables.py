"""Read and atomically replace Parquet result tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetweave.storage.versions import VersionedFolder


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a DataFrame backed by the new files."""
    spark = df.sparkSession
    with VersionedFolder(spark, path).publish() as version:
        df.write.parquet(version.path)
    return spark.read.schema(df.schema).parquet(version.path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`publish_table`."""
    return spark.read.parquet(VersionedFolder(spark, path).current_path())
