"""DataFrame helpers for corpus-scale tables."""

import json
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    inline_outer,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from fleetweave.session import default_settings
from fleetweave.storage.scratch import StagedTable, save

WHITE_SPACE = r"\x20\x09-\x0D"
TEXT_KEY = ["text_hash", "text_salt"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when a query ends instead of waiting for GC."""
    return default_settings(spark, {_SHUFFLE_CLEANUP: "true"})


def materialize(df: DataFrame, **metrics: Column) -> StagedTable:
    """Write ``df`` to the shared checkpoint directory and clean up its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return save(df, **metrics)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to a string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_key() -> dict[str, Column]:
    """Build the ``TEXT_KEY`` columns, a document join key that tolerates null or duplicate ids.

    Rows with the same key have the same text. The salt spreads duplicate texts across tasks.
    """
    hashes = xxhash64(text_or_empty()), xxhash64(col("doc_id").cast("bigint"))
    return dict(zip(TEXT_KEY, hashes))


def deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one arbitrary row per key. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a small nested value as a single literal in the query plan."""
    return from_json(lit(json.dumps(value)), data_type)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind an optimizer barrier so Catalyst does not inline each use."""
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline_outer(array(struct(*fields))))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so ``extra_columns`` cannot clash with them."""
    columns = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(struct("*").alias("row"), *columns)


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Undo :func:`pack_row`, keeping ``extra_columns``, which overwrite same-named columns."""
    row = col("row")
    for name in extra_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")
