"""Fault injection that simulates losing an executor's shuffle files in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.005


@contextmanager
def losing_shuffle_files(
    spark: SparkSession, jobs_between: int = 6
) -> Iterator[list[int]]:
    """Repeatedly unregister all shuffle output while jobs run. Yields a list of the affected job IDs.

    This causes fetch failures, which make Spark recompute the upstream stages. Each job is affected at most once,
    because Spark aborts a stage that fails repeatedly.
    """
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = []
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def inject_failures() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            active_job_ids = status_tracker.getActiveJobsIds()
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) > max(affected_job_ids) + jobs_between
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.extend(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()
