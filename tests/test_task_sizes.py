"""Tests that reports needing line-level aggregation scale their shuffle with the log size."""

import re

import pytest

from fleetweave.catalog import QUERIES
from fleetweave.operators import partitions
from tests.support.fleets import START, log_rows, write


@pytest.fixture
def first_shuffle(spark, tmp_path, monkeypatch, capsys):
    """Return a function that inspects a query's first shuffle on a log sized for 40 tasks.

    The function returns the shuffle's partition count and the map-side plan.
    """
    lines = [f"h,a,{20000 + n},db,1,p" for n in range(2000)]
    folder = write(tmp_path, {"socket_lines": log_rows({START: lines})})
    input_bytes = (tmp_path / "socket_lines.parquet").stat().st_size
    monkeypatch.setattr(partitions, "INPUT_BYTES_PER_TASK", input_bytes // 40)

    def inspect_first_shuffle(query_name):
        QUERIES[query_name](spark, folder).explain()
        map_side_plan = (
            capsys.readouterr().out.partition("FileScan")[0].rpartition("Exchange")[2]
        )
        return int(re.search(r", (\d+)\)", map_side_plan)[1]), map_side_plan

    return inspect_first_shuffle


def test_unknown_input_size_falls_back_to_session_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "line string")
    assert partitions.estimate_partitions_for_input(df) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_log_quality_report_repartitions_before_aggregating(first_shuffle):
    num_partitions, map_side_plan = first_shuffle("log_quality_report")
    assert num_partitions >= 40 and "Aggregate" not in map_side_plan


def test_service_catalog_repartitions_before_aggregating(first_shuffle):
    num_partitions, map_side_plan = first_shuffle("service_catalog")
    assert num_partitions >= 40 and "Aggregate" not in map_side_plan
