"""Run independent Spark jobs concurrently so that small jobs do not underutilize the cluster."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run tasks concurrently in the caller's job group and context; return results in order."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        wrapped_tasks = (inheritable_thread_target(spark)(task) for task in tasks)
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
        return [future.result() for future in futures]


def computed_once(method: Callable) -> Callable:
    """Memoize a method per instance and arguments; concurrent callers wait for the result."""

    @wraps(method)
    def wrapper(self, *args):
        cache = vars(self).setdefault("_computed", {})
        lock, result = cache.setdefault((method, args), (threading.Lock(), []))
        with lock:
            if not result:
                result.append(method(self, *args))
        return result[0]

    return wrapper
