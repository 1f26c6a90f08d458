"""Collect task metrics for Spark jobs from the application's status store."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    bytes_written: int
    rows_written: int
    most_rows_in_a_task: int


def measure_shuffles(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run the action and return its shuffle metrics."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    total_bytes = total_rows = max_rows_read = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        for metrics in (
            tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
        ):
            write_metrics = metrics.shuffleWriteMetrics()
            total_bytes = total_bytes + write_metrics.bytesWritten()
            total_rows = total_rows + write_metrics.recordsWritten()
            max_rows_read = max(
                max_rows_read, metrics.shuffleReadMetrics().recordsRead()
            )
    return ShuffleMetrics(total_bytes, total_rows, max_rows_read)
