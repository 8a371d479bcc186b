"""Fault injection: simulate executor loss in a local session by dropping shuffle output and cached blocks."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Repeatedly simulate executor loss while the block runs, then assert that at least one stage was retried.

    Each job is disrupted at most once, because Spark aborts a stage after a few failed attempts.
    """
    jsc = spark.sparkContext._jsc
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    block_manager = jsc.sc().env().blockManager()
    disrupted_job_ids = set()

    def inject_failures() -> None:
        while not stop_event.wait(0.002):
            active_job_ids = set(tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(disrupted_job_ids):
                jsc.sc().dagScheduler().workerRemoved(
                    "test", block_manager.blockManagerId().host(), "lost on purpose"
                )
                for rdd_id in jsc.getPersistentRDDs():
                    block_manager.master().removeRdd(rdd_id, False)
                disrupted_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = (
        tracker.getStageInfo(stage_id)
        for job in filter(None, map(tracker.getJobInfo, disrupted_job_ids))
        for stage_id in job.stageIds
    )
    assert any(
        stage.currentAttemptId for stage in filter(None, stages)
    ), "no loss took effect"
