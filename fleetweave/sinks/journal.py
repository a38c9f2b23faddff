"""A fake graph database that logs the statements it receives, for dry runs and audits."""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline_outer, lit, when

from fleetweave.sinks.delivery import SessionFactory
from fleetweave.sinks.graphdb import DELETE_EXPIRED, MERGE_NODES, MERGE_RELATIONSHIPS
from fleetweave.storage.files import Folder

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = """
    received_ns bigint,
    statement string,
    parameters struct<
        batch_no: bigint,
        cutoff_ms: bigint,
        rows: array<struct<
            node_name: string, ip: string, category: string, lastupdatetime: string,
            timestamp_ms: bigint, src_name: string, dst_name: string, rel_type: string
        >>
    >
"""


class JournalSession:
    """A session that logs statements to its own JSON Lines file in a shared directory.

    The file stays hidden until the session exits successfully, so a failed task never exposes
    a partially written line.
    """

    def __init__(self, folder_uri: str) -> None:
        self._files, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._name = f"{uuid.uuid4().hex}.json"

    def __enter__(self) -> JournalSession:
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(f"{self._folder}/_{self._name}")
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._stream.close()
        if exc_value is None:
            self._files.move(
                f"{self._folder}/_{self._name}", f"{self._folder}/{self._name}"
            )

    def run(self, statement: str, parameters: Mapping[str, Any]) -> None:
        """Append a statement and its parameters to the journal."""
        entry = {
            "received_ns": time.time_ns(),
            "statement": statement,
            "parameters": parameters,
        }
        self._stream.write(json.dumps(entry).encode() + b"\n")


def make_journal_session_factory(spark: SparkSession, path: str) -> SessionFactory:
    """Return a factory for sessions that log to ``path``. PyArrow must support its file system."""
    return partial(JournalSession, Folder(spark, path).uri)


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """Read all logged statements with their parameters and arrival timestamps."""
    if not Folder(spark, path).names():
        return spark.createDataFrame([], _ENTRY_SCHEMA)
    return spark.read.schema(_ENTRY_SCHEMA).json(path, mode="FAILFAST")


def get_received_items(journal_df: DataFrame) -> DataFrame:
    """Return one row per node, relationship and retention request, deduplicating retries."""
    statement = col("statement")
    kind = (
        when(statement == MERGE_NODES, "node")
        .when(statement == MERGE_RELATIONSHIPS, "relationship")
        .when(statement == DELETE_EXPIRED, "expire")
    )
    items_df = journal_df.filter(kind.isNotNull()).select(
        kind.alias("kind"),
        "parameters.batch_no",
        "parameters.cutoff_ms",
        inline_outer("parameters.rows"),
    )
    return items_df.select(
        "kind",
        coalesce("batch_no", lit(0)).alias("batch_no"),
        coalesce("node_name", "src_name", lit("")).alias("node_name"),
        coalesce("dst_name", lit("")).alias("dst_name"),
        "ip",
        "category",
        "lastupdatetime",
        coalesce("timestamp_ms", "cutoff_ms").alias("timestamp_ms"),
        "rel_type",
    ).distinct()
