"""Concurrent submission of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group, tags and context. A failure is raised only after all
    actions have finished.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]
