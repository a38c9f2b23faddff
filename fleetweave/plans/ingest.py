"""Ingest text logs from multiple runs into a record table, quarantining malformed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetweave.functions.lines import FIELDS
from fleetweave.functions.times import is_run_key, parse_run_key
from fleetweave.operators.records import parse_records
from fleetweave.sources.logs import read_run_logs
from fleetweave.storage.versions import RUN_COLUMN, RunTable, list_run_folders

_COLUMNS = [*FIELDS, "rejected_line"]


class LogArchive:
    """Records and quarantined lines under ``path``: two partitions per run, replaced together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        schema = ", ".join(f"{name} string" for name in _COLUMNS)
        self.runs = RunTable(spark, path, schema, split_by=["table"])

    def load(self, log_path: str, run_keys: Sequence[str] | None = None) -> None:
        """Ingest all run folders in ``log_path``, or only those in ``run_keys``.

        Folders are named like ``run=20250303T020000Z``. The input is scanned once. Reloading a run
        overwrites only that run.
        """
        if run_keys is None:
            run_keys = list(list_run_folders(self._spark, log_path))
        if not run_keys:
            return
        if invalid_keys := [key for key in run_keys if not is_run_key(key)]:
            raise ValueError(
                f"Runs must be named like 20250303T020000Z, unlike {invalid_keys}."
            )
        parsed = parse_records(read_run_logs(self._spark, log_path, run_keys))
        classified = parsed.selectExpr(
            RUN_COLUMN,
            "if(is_valid, 'records', 'quarantine') AS table",
            *FIELDS,
            "if(is_valid, NULL, line) AS rejected_line",
        )
        self.runs.replace(classified, run_keys)

    def records(self) -> DataFrame:
        """Return the ``run_time`` and six parsed fields of each valid record."""
        return self.lines().filter("is_valid").select("run_time", *FIELDS)

    def quarantine(self) -> DataFrame:
        """Return each quarantined ``rejected_line`` with its ``run_time``."""
        return self.lines().filter("NOT is_valid").select("run_time", "rejected_line")

    def lines(self) -> DataFrame:
        """Return all lines with ``run_time``, ``is_valid``, and parsed fields or rejected text."""
        is_valid = (col("table") == "records").alias("is_valid")
        run_time = parse_run_key(RUN_COLUMN).alias("run_time")
        return self.runs.read().select(run_time, is_valid, *_COLUMNS)
