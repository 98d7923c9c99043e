"""Base class for streaming jobs: query startup, checkpoint recovery and exactly-once batch processing."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from termcast.runtime import SHUFFLE_PARTITIONS, get_shuffle_partitions
from termcast.sources.scratch import materialize, scratch_scope
from termcast.sources.table import Table
from termcast.sources.workspace import Workspace

# Deduplication state never expires, so store it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a query temporarily modifies the session config, so only one thread may do it at a time.
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming query that writes its micro-batches to workspace tables.

    On restart, Spark retries the interrupted batch. Every write is tagged with its batch ID, so the retry
    skips writes that are already committed and each row is applied exactly once.
    """

    name: str
    feeds: tuple[str, ...]
    output_mode = "append"

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.spark = workspace.spark

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Takes one streaming DataFrame per entry in `feeds`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def table(self, name: str, schema: StructType | None = None) -> Table:
        return self.workspace.table(f"{self.name}/{name}", schema)

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query on `streams`. Without a `trigger`, it stops after processing all available data."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.workspace.path(f"{self.name}/progress"))
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._on_batch)
        )
        settings = STATE_SETTINGS | {
            SHUFFLE_PARTITIONS: get_shuffle_partitions(self.spark)
        }
        with _start_lock, _apply_default_settings(self.spark, settings):
            return writer.start()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Stateful operators must process the full batch exactly once, even if its writes are already committed.
            self.process(materialize(batch_df, self.spark), f"batch-{batch_id}")


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
