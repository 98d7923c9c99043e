"""Spark session setup and helpers for concurrency, timeouts and task sizing."""

import math
import sys
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("termcast").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> str:
    """Return the configured shuffle partition count, defaulting to one per core.

    On a cluster, which may scale up later, the fallback is at least Spark's default of 200.
    """
    cores = spark.sparkContext.defaultParallelism
    return spark.conf.get(SHUFFLE_PARTITIONS, None) or str(
        cores if is_local_mode(spark) else max(cores, 200)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's job group, job tags and scratch scope.
    """
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, deadline: float) -> Iterator[None]:
    """Cancel the Spark jobs this thread starts within the context once `time.monotonic()` passes `deadline`.

    Raises `TimeoutError` if a job was cancelled or the deadline has already passed on entry.
    """
    if time.monotonic() >= deadline:
        raise TimeoutError("No time is left")
    sc = spark.sparkContext
    tag = uuid4().hex
    stop_event = threading.Event()

    def cancel_after_deadline() -> None:
        # Cancel repeatedly: cancellation only affects running jobs, and the calling thread may be between jobs.
        while not stop_event.wait(
            min(max(deadline - time.monotonic(), 0.05), threading.TIMEOUT_MAX)
        ):
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_after_deadline, daemon=True).start()
    try:
        yield
    except Exception as error:
        if tag in str(error):
            raise TimeoutError("The time ran out") from error
        raise
    finally:
        stop_event.set()
        sc.removeJobTag(tag)


def compute_scan_task_count(df: DataFrame) -> int:
    """Return the task count for processing `df`: one per input split, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def compute_balanced_task_count(
    spark: SparkSession, n_rows: int, max_rows_per_task: int
) -> int:
    """Return the smallest multiple of the core count that keeps tasks within `max_rows_per_task`."""
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(n_rows / (cores * max_rows_per_task))


def create_small_dataframe(
    spark: SparkSession, records: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, using Arrow so that reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
