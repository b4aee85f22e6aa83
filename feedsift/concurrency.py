"""Submit independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in a thread pool and return their results in input order.

    Waits for all actions to finish before raising the first failure.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
