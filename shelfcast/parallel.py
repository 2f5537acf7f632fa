"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 6


def run_together(
    spark: SparkSession,
    tasks: Iterable[Callable[[], Result]],
    at_once: int = _MAX_THREADS,
) -> list[Result]:
    """Run tasks in a thread pool, at most ``at_once`` at a time, and return their results in order.

    Fitting a boosted model runs a long series of short jobs, so concurrent fits improve cluster
    utilization. If a task fails, its exception is raised only after the other tasks have finished.
    """
    with ThreadPoolExecutor(min(at_once, _MAX_THREADS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
