"""Read and write graphs as text, with one ``((id,name),(id,name),label)`` line per edge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract

from fleetweave.operators.graph import TRIPLET_COLUMNS, Graph
from fleetweave.sinks import documents

LINE_FORMAT = "((%d,%s),(%d,%s),%s)"

_LINE_PATTERN = r"(?s)^\(\(([0-9]+),(.*?_s)\),\(([0-9]+),(.*?_d)\),(.*)\)\z"


def format_triplet_line() -> Column:
    """Format a triplet row as a line of text. Values are not escaped."""
    return format_string(LINE_FORMAT, *TRIPLET_COLUMNS)


def write_triplets(graph: Graph, path: str, single_file: bool = False) -> str:
    """Replace the triplet text at ``path`` and return the output directory.

    Single-file output is sorted by vertex ids; multi-file output is unordered.
    """
    triplets_df = (
        graph.triplets.orderBy("src", "dst") if single_file else graph.triplets
    )
    return documents.write_lines(
        triplets_df.select(format_triplet_line()), path, single_file
    )


def read_triplets(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_triplets` output into a ``line`` column."""
    return documents.read_lines(spark, path).withColumnRenamed("value", "line")


def parse_triplets(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into a triplet row.

    A name is assumed to end at the first ``_s`` or ``_d`` suffix followed by a closing parenthesis.
    """
    fields = [
        regexp_extract("line", _LINE_PATTERN, 1 + group)
        for group in range(len(TRIPLET_COLUMNS))
    ]
    id_casts = {id_col: col(id_col).cast("bigint") for id_col in ("src", "dst")}
    return lines_df.select(fields).toDF(*TRIPLET_COLUMNS).withColumns(id_casts)
