"""Submit independent Spark jobs concurrently, so that one job's straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Key = TypeVar("Key")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    keys: Iterable[Key],
    job: Callable[[Key], Result],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Key, Result]:
    """Run ``job`` concurrently for each key, in the caller's job group, and return the results by key in input order.

    Exceptions are raised only after all jobs have finished, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the given jobs with ``map_concurrently`` and return their results in input order."""
    return list(map_concurrently(spark, jobs, lambda job: job()).values())
