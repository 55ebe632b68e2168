"""Helpers for creating a Spark session and submitting work to it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import cohort_courier
from cohort_courier.functions.hashing import KEY_PATTERN

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affect job results.
_STARTUP_CONFIG = {
    # The Spark UI would expose query plans and patient data paths to the network.
    "spark.ui.enabled": "false",
    # Capturing the Python call site for every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The application runs a single job. Artifact isolation would recompile generated code for each session.
    "spark.sql.artifact.isolation.enabled": "false",
}
_OVERRIDABLE_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.redaction.string.regex": KEY_PATTERN,
}


def start_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. Master, memory and jars come from spark-submit or `config`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONFIG, **(config or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _OVERRIDABLE_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a session setting for the duration of a `with` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit each item's Spark jobs concurrently, so small tables can use the cores a large one leaves idle.

    Results are returned in input order. After a failure, items that have not started are cancelled.
    """
    items = list(items)
    if min(max_workers, len(items)) <= 1:
        return [action(item) for item in items]
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def register_pickle_by_value() -> None:
    """Pickle this package's code by value so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(cohort_courier)


def map_batches(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Apply `mapInArrow`, shipping the function's code to the executors."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)
