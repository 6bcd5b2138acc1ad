"""Run independent Spark jobs concurrently, so that short stages do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, parallelism: int
) -> list:
    """Run ``job(item)`` for each item in a thread pool and return the results in input order.

    The jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        # Each job needs its own copy of the local properties, because Spark mutates them during execution.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run a small number of jobs concurrently, one thread each, and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs, len(jobs))
