"""Run independent Spark actions concurrently so that short ones do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_REQUESTS = 16


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order.

    Actions inherit the caller's job group, so cancelling the group cancels them. Exceptions are
    raised only after all actions have finished, so no write is left running in the background.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(func: Callable[[Any], Any], items: Iterable) -> list[Any]:
    """Apply ``func`` to each item in a bounded thread pool. Intended for I/O-bound storage calls."""
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))
