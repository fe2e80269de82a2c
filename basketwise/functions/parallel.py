"""Parallelism helpers: explicit partitioning and concurrent execution of independent steps."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cached_property
from math import ceil
from threading import Lock
from types import ModuleType
from typing import Any
from urllib.parse import unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.session import is_local

ROWS_PER_TASK = 1_000_000
STORED_BYTES_PER_TASK = 8 << 20

_MIN_TASKS: ContextVar[int] = ContextVar("least_tasks", default=1)


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or one per core if unset.

    On a cluster the fallback is at least Spark's default, as executors may not have started yet.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_cores = spark.sparkContext.defaultParallelism
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    return (
        num_cores if is_local(spark) else max(num_cores, int(spark.conf.get(conf_key)))
    )


@contextmanager
def sized_for(table: DataFrame) -> Iterator[None]:
    """Temporarily set the minimum partition count based on the size of the table's files."""
    total_bytes = 0
    if files := table.inputFiles():
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files
        ]
        files_df = table.sparkSession.read.format("binaryFile").load(escaped_paths)
        total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    token = _MIN_TASKS.set(max(1, ceil(total_bytes / STORED_BYTES_PER_TASK)))
    try:
        yield
    finally:
        _MIN_TASKS.reset(token)


def partition_count(spark: SparkSession, work: int = 0) -> int:
    """Return the smallest multiple of :func:`task_count` that splits ``work`` rows into at most
    ``ROWS_PER_TASK`` per task and meets the minimum set by :func:`sized_for`."""
    num_tasks = task_count(spark)
    return num_tasks * ceil(max(_MIN_TASKS.get(), work / ROWS_PER_TASK) / num_tasks)


def spread(rows: DataFrame, *keys: Column | str, work: int = 0) -> DataFrame:
    """Hash-partition by ``keys`` before steps that fan out rows or all group by those keys.

    The partition count is explicit because adaptive query execution sizes partitions by input
    bytes, and would coalesce ones that are about to grow a hundredfold. ``work`` is the number of
    rows the downstream steps will process, and is used to bound the rows per task.
    """
    return rows.repartition(partition_count(rows.sparkSession, work), *keys)


def register_pickle_by_value(*modules: ModuleType) -> None:
    """Pickle the modules by value so that executors do not need this package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent steps on up to ``at_once`` threads and return their results in order."""
    with_spark_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, with_spark_properties(step))
            for step in steps
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance.__dict__.setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
