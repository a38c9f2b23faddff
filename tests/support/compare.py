"""Helpers for querying Parquet tables with DuckDB and comparing rows regardless of order."""

from collections import Counter
from functools import cache

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from fleetweave.sources.tables import SCHEMAS
from fleetweave.sql import with_shared_relations


def parametrize_fleets(query, *fleets):
    """Parametrise a test so that ``result`` holds the output of ``query`` for each fleet."""
    cases = [(query, fleet) for fleet in fleets or ("small", "awkward", "empty")]
    return pytest.mark.parametrize(("query", "fleet"), cases)


@cache
def ask(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return connection.sql(with_shared_relations(statement)).to_arrow_table()


def rows(table: pa.Table | DataFrame) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: pa.Table | DataFrame, expected) -> None:
    actual_counts = Counter(rows(actual))
    expected_counts = Counter(iter(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        actual_counts == expected_counts
    ), f"surplus: {extra[:5]}, missing: {missing[:5]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert_rows(actual, rows(expected))
