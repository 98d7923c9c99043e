"""Scratch tables for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from termcast.runtime import is_local_mode
from termcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_tables: ContextVar[list[str]] = ContextVar(
    "scratch tables of the enclosing scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="termcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/termcast-{purpose}/{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, using the `spark` session if one is given.

    Later reads benefit from column pruning, and joins get accurate size statistics: Spark broadcasts the result
    if it is under the session's threshold, and otherwise shuffles it and splits skewed partitions.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    _scoped_scratch_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `materialize` created within this scope.

    DataFrames are lazy and may still depend on those folders, so write or collect them before the scope ends.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def leaves_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in its own scratch scope. The returned DataFrame must depend only on persistent tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper
