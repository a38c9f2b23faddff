"""Shared fixtures for the Spark session, test fleets and end-to-end query results."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from fleetweave import configure
from fleetweave.catalog import QUERIES
from tests.support import fleets as built_fleets

SAMPLES = {"small": "sf0.001", "medium": "sf0.01"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the time zone. This one has a DST change within the test logs.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # The remaining settings only speed up the many small queries in a test run.
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    # Retry failed tasks once to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the rest of the test."""
    original_values = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so that small data spans several partitions, as large data would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


class FleetFolders(dict):
    """Table directories by fleet name. Only tests that use a sample dataset need TEST_DATA_DIR."""

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
        return f"{os.environ['TEST_DATA_DIR']}/{SAMPLES[name]}"


@pytest.fixture(scope="session")
def fleets(tmp_path_factory):
    """Write the fleets for end-to-end query tests and return their directories by name."""
    return FleetFolders(
        (name, built_fleets.write(tmp_path_factory.mktemp(name), build()))
        for name, build in built_fleets.FLEET_BUILDERS.items()
    )


@pytest.fixture(scope="session")
def queries():
    return QUERIES


@pytest.fixture(scope="module")
def results(request, spark, fleets, queries):
    """Return a result future for each ``(query, fleet)`` parameter pair in the module's tests.

    Planning dominates the runtime of small queries, so they run concurrently.
    """

    def run_query(query, fleet):
        return queries[query](spark, fleets[fleet]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    keys = dict.fromkeys((case["query"], case["fleet"]) for case in cases)
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        return {key: pool.submit(run_query, *key) for key in keys}


@pytest.fixture
def result(results, query, fleet):
    """Return the result for the test's query and fleet as an Arrow table."""
    return results[query, fleet].result()


@pytest.fixture
def folder(fleets, fleet):
    return fleets[fleet]
