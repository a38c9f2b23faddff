"""Versioned outputs with atomic commits.

Overwriting a directory in place exposes missing or partial data to readers during the write, and
loses the data if the write fails. Instead, each write goes to a new ``version-N`` directory and is
committed by writing a manifest. The latest directory with a manifest is the current version.
Spark does not treat these directories as partitions, so a plain read of their parent never mixes
versions. This module never deletes a version, since only the owner knows when a superseded one
has no readers left.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from fleetweave.storage.files import Folder

RUN_COLUMN = "run"
# Manifest key for outputs that span multiple directories, possibly from earlier versions.
PARTS = "parts"

_MANIFEST = "_manifest.json"
# Also match the legacy version=N format written by release 0.1.
_VERSION_NAME_PATTERN = re.compile(r"version[-=]([0-9]+)")
_RUN_PREFIX = f"{RUN_COLUMN}="


@dataclass(frozen=True)
class Version:
    """A single version of an output. The manifest holds arbitrary writer-defined metadata."""

    name: str
    path: str
    manifest: dict[str, Any]


class VersionedFolder:
    """A versioned output directory that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._published: Version | None = None

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for name in reversed(self._recent_names()):
            manifest_json = self._root.read_text(f"{name}/{_MANIFEST}")
            if manifest_json is not None:
                return Version(name, f"{self.path}/{name}", json.loads(manifest_json))
        return None

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return version

    def current_path(self) -> str:
        """Return the path of the :meth:`current` version."""
        return self.current().path

    def manifest(self) -> dict[str, Any]:
        """Return the latest committed manifest, or an empty dict before the first commit."""
        version = self.latest()
        return version.manifest if version else {}

    def parts(self) -> dict[str, str | None]:
        """Return the current version's part directories by name, relative to :attr:`path`."""
        return self.manifest().get(PARTS, {})

    def superseded(self) -> list[str]:
        """Return paths of older versions, committed or not, unreferenced by the current version."""
        version = self.latest()
        if version is None:
            return []
        referenced_names = {
            part.split("/")[0]
            for part in version.manifest.get(PARTS, {}).values()
            if part
        }
        older_names = [
            name
            for name in self._version_names()
            if _parse_version_number(name) < _parse_version_number(version.name)
        ]
        return [
            f"{self.path}/{name}"
            for name in older_names
            if name not in referenced_names
        ]

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it as current if the block succeeds."""
        existing_names = self._recent_names()
        name = _name(
            _parse_version_number(existing_names[-1]) + 1 if existing_names else 1
        )
        version = Version(name, f"{self.path}/{name}", {})
        yield version
        self._root.create_text(f"{name}/{_MANIFEST}", json.dumps(version.manifest))
        self._published = version

    def _recent_names(self) -> list[str]:
        """Return recent version names.

        A long-running writer caches its last published version to avoid a full directory listing.
        """
        cached = self._published
        if (
            cached
            and self._root.has(cached.name)
            and not self._root.has(_name(_parse_version_number(cached.name) + 1))
        ):
            return [cached.name]
        return self._version_names()

    def _version_names(self) -> list[str]:
        return sorted(
            filter(_VERSION_NAME_PATTERN.fullmatch, self._root.names()),
            key=_parse_version_number,
        )


class RunTable:
    """A table partitioned by run, where each write overwrites only the specified runs.

    The manifest maps each run to its current partition directory, which may be in an earlier
    version, or to null if the run was written with no rows. ``split_by`` lists string columns
    used to subpartition each run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        split_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._schema = schema
        self._levels = [RUN_COLUMN, *split_by]
        self._format = file_format

    def folders(self) -> dict[str, str | None]:
        """Map each written run's key to its partition directory, relative to the table root."""
        return self._versions.parts()

    def replace(self, df: DataFrame, run_keys: Iterable[str]) -> None:
        """Overwrite the ``run_keys`` partitions with ``df``, which must include the run column."""
        with self._versions.publish() as version:
            df.write.format(self._format).partitionBy(self._levels).save(version.path)
            written_partitions = {
                run_key: f"{version.name}/{_RUN_PREFIX}{run_key}"
                for run_key in list_run_folders(self._spark, version.path)
            }
            version.manifest[PARTS] = (
                self.folders() | dict.fromkeys(run_keys) | written_partitions
            )

    def read(self) -> DataFrame:
        """Read the current rows of all runs. Filters on the run key prune entire directories."""
        root = self._versions.path
        paths = [f"{root}/{folder}" for folder in self.folders().values() if folder]
        if not paths:
            partition_schema = ", ".join(f"{name} string" for name in self._levels)
            return self._spark.createDataFrame(
                [], f"{self._schema}, {partition_schema}"
            )
        df = self._spark.read.load(
            paths, self._format, self._schema, recursiveFileLookup=True
        )
        return df.withColumns(
            {name: extract_partition_value(name) for name in self._levels}
        )


def extract_partition_value(name: str) -> Column:
    """Extract the value of the innermost ``name=value`` partition from a row's source file path."""
    return substring_index(
        substring_index("_metadata.file_path", f"/{name}=", -1), "/", 1
    )


def list_run_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Map run keys to their ``run=<key>`` partition directories directly under ``path``."""
    return {
        name.removeprefix(_RUN_PREFIX): f"{path}/{name}"
        for name in Folder(spark, path).names()
        if name.startswith(_RUN_PREFIX)
    }


def _name(version_number: int) -> str:
    return f"version-{version_number:08d}"


def _parse_version_number(name: str) -> int:
    return int(_VERSION_NAME_PATTERN.fullmatch(name)[1])
