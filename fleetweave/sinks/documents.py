"""Parallel writing of a single text document.

Lines are range-partitioned and sorted, and each task writes one part file. Concatenating the files
in part-number order, e.g. with ``hadoop fs -getmerge``, produces the document.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from fleetweave.storage.versions import VersionedFolder


def build_section(
    df: DataFrame, text: Column, sort_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Build one line of ``text`` per row, ordered by ``sort_cols``, which must share a type."""
    return df.withColumns({"position": array(*sort_cols), "value": text})


def build_static_section(spark: SparkSession, text: str) -> DataFrame:
    """Build a document section from constant text."""
    return build_section(spark.range(0, 1, numPartitions=1), lit(text))


def concat_sections(
    sections: Sequence[DataFrame],
    keys: Sequence[str] = (),
    format_key: Callable[[Column], Column] = lambda key: key,
    text: Column | str = "value",
) -> DataFrame:
    """Concatenate sections in order, producing one document per distinct value of ``keys``.

    To reduce shuffle size, derived values are computed after the shuffle: ``format_key`` maps each
    key value to a unique name, and ``text`` renders each line from its ``position`` and ``value``.
    """
    indexed = [
        section.select(*keys, lit(index).alias("section"), "position", "value")
        for index, section in enumerate(sections)
    ]
    sort_cols = [*keys, "section", "position"]
    partitioned = reduce(DataFrame.unionByName, indexed).repartitionByRange(*sort_cols)
    formatted = partitioned.withColumns({key: format_key(col(key)) for key in keys})
    return (
        formatted.sortWithinPartitions(*sort_cols)
        .select(*keys, text)
        .toDF(*keys, "value")
    )


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> str:
    """Replace the text at ``path`` and return the directory containing the new part files.

    ``single_file`` coalesces to one partition, which is only suitable for small outputs.
    """
    with VersionedFolder(lines.sparkSession, path).publish() as version:
        (lines.coalesce(1) if single_file else lines).write.text(version.path)
    return version.path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the current version at ``path`` into the ``value`` column."""
    return spark.read.text(VersionedFolder(spark, path).current_path(), lineSep="\n")
