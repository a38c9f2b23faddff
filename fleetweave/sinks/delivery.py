"""Batched statement execution with retries, using caller-provided database sessions."""

import json
import random
import sys
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any, Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    to_json,
)

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_SIZE = 100
WRITERS = 4

_BATCHES_PER_SESSION = 50


class Session(Protocol):
    """Minimal database session interface. All statements must complete by the time it closes."""

    def run(self, statement: str, parameters: Mapping[str, Any], /) -> Any:
        """Execute one statement."""


SessionFactory = Callable[[], AbstractContextManager[Session]]


@dataclass(frozen=True)
class BatchWriter:
    """Send statements to the database in batches. All statements must be idempotent.

    Batches are sent from the executors, so ``open_session`` must be picklable. Most batches lock
    a shared server's node, so concurrency is limited to ``writers`` sessions. A batch that fails,
    e.g. on a deadlock, is tried up to ``attempts`` times in total, with jittered exponential
    backoff starting at ``backoff_seconds``.
    """

    open_session: SessionFactory
    batch_size: int = BATCH_SIZE
    writers: int = WRITERS
    attempts: int = 5
    backoff_seconds: float = 0.2

    def send(self, statement: str, **parameters: Any) -> None:
        """Send one statement."""
        self._send_with_retries(statement, [parameters])

    def send_rows(self, statement: str, df: DataFrame, payload: Column) -> None:
        """Send each row's ``payload``, batched by dense ``id``, as ``rows`` and ``batch_no``."""
        batch_no = call_function("div", col("id"), lit(self.batch_size))
        rows = sort_array(collect_list(struct("id", payload.alias("item"))))["item"]
        partitioned = df.withColumn("batch_no", batch_no).repartition(
            self.writers, "batch_no"
        )
        batches = partitioned.groupBy("batch_no").agg(rows.alias("rows"))
        serialized = batches.select(to_json(struct("batch_no", "rows")))
        serialized.foreachPartition(partial(self._send_partition, statement))

    def _send_partition(self, statement: str, rows: Iterable[Row]) -> None:
        batches = (json.loads(parameters) for (parameters,) in rows)
        while session_batches := list(islice(batches, _BATCHES_PER_SESSION)):
            self._send_with_retries(statement, session_batches)

    def _send_with_retries(
        self, statement: str, batches: Sequence[Mapping[str, Any]], attempt: int = 1
    ) -> None:
        """Send batches in one session. Errors can surface late, so on failure retry each singly."""
        try:
            with self.open_session() as session:
                for parameters in batches:
                    session.run(statement, parameters)
        except Exception:
            if attempt >= self.attempts:
                raise
            time.sleep(
                self.backoff_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
            )
            for parameters in batches:
                self._send_with_retries(statement, [parameters], attempt + 1)
