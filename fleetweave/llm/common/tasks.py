"""Run Python functions on Arrow batches inside Spark tasks with bounded memory."""

import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fleetweave
from fleetweave.llm.common.arrays import lengths_to_bounds, run_starts
from fleetweave.storage.scratch import ScratchFolder

Batches = Iterable[pa.RecordBatch]

_ROWS_PER_BATCH = 128
_SHIP_LOCK = threading.Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``slice_bytes`` of ``column``."""
    return map_partitions(
        df,
        lambda batches: map(func, slice_batches(batches, slice_bytes, column)),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over rows. Intended for logic that is inherently row-at-a-time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        starts = (
            (batch, i)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = (
            row
            for batch, i in starts
            for row in batch.slice(i, _ROWS_PER_BATCH).to_pylist()
        )
        results = chain.from_iterable(map(func, rows))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound group sizes."""
    _ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def slice_batches(
    batches: Batches, slice_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a slice exceeds ``slice_bytes`` of ``column`` by less than one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_bounds(sizes)[:-1] // slice_bytes)
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def _ship_library(spark: SparkSession) -> None:
    with _SHIP_LOCK:
        _ship_once(spark.sparkContext)


@functools.cache
def _ship_once(context: SparkContext) -> None:
    """Zip the package and ship it to executors, unless it was already submitted as an archive."""
    package_dir = Path(fleetweave.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = ScratchFolder(SparkSession.active(), outlives_scope=True)
    archive_name = f"{Path(folder.path).name}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{archive_name}")
