"""Helpers for retries and for running independent Spark actions concurrently."""

import logging
import time
import uuid
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")
K = TypeVar("K", bound=Hashable)


def retry(action: Callable[[], T], tries: int = 3, pause_seconds: float = 0.2) -> T:
    """Call ``action`` up to ``tries`` times with exponential backoff, raising the last error if all attempts fail."""
    if tries < 1:
        raise ValueError(f"tries must be at least 1, got {tries}")
    for attempt in range(1, tries):
        try:
            return action()
        except Exception as error:
            log.warning("Try %d of %d failed: %s", attempt, tries, error)
            time.sleep(pause_seconds * 2 ** (attempt - 1))
    return action()


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[K, Callable[[], T]],
    parallelism: int = 8,
    timeout_seconds: float | None = None,
) -> dict[K, Future[T]]:
    """Run the actions concurrently and return their completed futures. A failed action does not stop the others.

    On timeout, cancel the Spark jobs of unfinished actions and raise ``TimeoutError``.
    """
    sc = spark.sparkContext
    tag = f"tastemill-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable[[], T]) -> T:
        sc.addJobTag(tag)
        return action()

    with ThreadPoolExecutor(parallelism) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(run_with_job_tag), action)
            for key, action in actions.items()
        }
        timed_out = wait(futures.values(), timeout_seconds).not_done
        running = [future for future in timed_out if not future.cancel()]
        while running:
            sc.cancelJobsWithTag(tag)
            running = wait(running, 0.2).not_done
    if timed_out:
        timed_out_keys = [key for key, future in futures.items() if future in timed_out]
        raise TimeoutError(
            f"Not finished after {timeout_seconds} seconds: {timed_out_keys}"
        )
    return futures


def gather(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently and return their results in input order, propagating any exception."""
    return [
        future.result()
        for future in run_concurrently(spark, dict(enumerate(actions))).values()
    ]
