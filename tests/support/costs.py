"""Collect Spark stage metrics for a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def counted(spark) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with metrics summed over the block's stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    for stage in map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        metrics.update(
            tasks=stage.numCompleteTasks(),
            rows_read=stage.inputRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
        )
