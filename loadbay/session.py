"""Helpers for building a Spark session, temporarily overriding settings and running jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

JOB_DESCRIPTION_KEY = "spark.job.description"

_settings_lock = threading.Lock()
# One stack per session and setting: the original value, followed by each active override.
_setting_stacks: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)


def build_session(
    app_name: str, *, hive: bool = False, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for a standalone run. Master, memory and connectors come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block.

    Scopes in different threads may overlap. The original value is restored when the last one exits.
    """
    with ExitStack() as scopes:
        for name, value in settings.items():
            scopes.enter_context(_scoped_setting(spark, name, value))
        yield


@contextmanager
def _scoped_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _settings_lock:
        stacks = _setting_stacks.setdefault(spark, {})
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        stack = stacks.setdefault(name, [previous_value])
        stack.append(value)
    try:
        yield
    finally:
        with _settings_lock:
            del stack[stack.index(value, 1)]
            if stack[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, stack[-1])
            if len(stack) == 1:
                del stacks[name]


@contextmanager
def described_jobs(spark: SparkSession, description: str) -> Iterator[None]:
    """Set this thread's Spark job description within a block, so its jobs can be identified in event logs."""
    previous_description = spark.sparkContext.getLocalProperty(JOB_DESCRIPTION_KEY)
    spark.sparkContext.setLocalProperty(JOB_DESCRIPTION_KEY, description)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(JOB_DESCRIPTION_KEY, previous_description)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int = 8,
) -> list[Result]:
    """Run ``job`` for every item, up to ``concurrency`` at a time, and return the results in input order.

    A small table underutilizes the cluster, so independent writes are submitted concurrently. Jobs start
    in order. After a failure, pending jobs are skipped, running jobs finish, and the error is raised.
    """
    items = list(items)
    if concurrency <= 1 or len(items) <= 1:
        return [job(item) for item in items]

    failed = threading.Event()

    def run_unless_failed(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return job(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        # Wrap once per item: each thread needs its own copy of the job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_unless_failed), item)
            for item in items
        ]
    return [future.result() for future in futures]
