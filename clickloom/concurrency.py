"""Overlapping the small waits before a job can start: file listings, footers and rule lookups."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 16


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], Any]]) -> list:
    """Run the tasks in threads that keep the caller's job group and pool, and return their results in order."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [task.result() for task in running]


def computed_once(compute: Callable) -> property:
    """Like `functools.cached_property`, but a second thread waits for the value instead of computing it again."""
    name = compute.__name__

    @wraps(compute)
    def get(self):
        with vars(self).setdefault(f"_{name}_lock", Lock()):
            if name not in vars(self):
                vars(self)[name] = compute(self)
            return vars(self)[name]

    return property(get)
