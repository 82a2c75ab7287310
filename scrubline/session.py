"""Spark session setup and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so falling back from whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single job generates several hundred classes, which exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression triples the time to build a cleaning plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("scrubline").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def concurrently() -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action to a thread pool. Wait for all actions on exit.

    Threads inherit the caller's job group and tags, so cancelling the caller's jobs also cancels theirs.
    """
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        yield lambda action, *args: pool.submit(
            copy_context().run, inherit_properties(action), *args
        )


def run_concurrently(actions: Iterable[Callable[[], Result]]) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with concurrently() as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to all items concurrently and return the results in input order."""
    return run_concurrently([partial(action, item) for item in items])
