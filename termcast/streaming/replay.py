"""Replay stored tables through the streaming jobs for backfills or testing."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termcast.functions.values import count_true
from termcast.runtime import run_concurrently
from termcast.sources import files
from termcast.streaming.job import StreamJob

# The column that defines each feed's arrival order.
ARRIVAL_ORDER = {
    "term_files": "file_id",
    "term_updates": "update_id",
    "scenario_requests": "request_id",
    "forecast_log": "forecast_id",
}

# Maximum micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 16 * 2**30


def replay(job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Run `job` over its stored feeds, split into `num_batches` deliveries, and return its result.

    The query stops after each delivery and resumes from its checkpoint for the next, as a scheduled job
    would. An interrupted replay can be restarted in the same workspace.
    """
    inboxes = run_concurrently(
        job.spark, *[partial(Inbox, job, feed, num_batches) for feed in job.feeds]
    )
    for delivery_id in range(num_batches):
        if any([inbox.receive(delivery_id) for inbox in inboxes]):
            job.start(*[inbox.stream() for inbox in inboxes]).awaitTermination()
    return job.result()


def await_pending_data(query: StreamingQuery) -> None:
    """Block until a running query has processed all data delivered before this call."""
    # The first call can return early based on a directory listing that started before the latest delivery.
    query.processAllAvailable()
    query.processAllAvailable()


class Inbox:
    """A streaming source directory that receives a stored feed one delivery at a time."""

    def __init__(self, job: StreamJob, feed: str, num_batches: int):
        self._spark = job.spark
        self._rows = job.workspace.source(feed)
        self._folder = job.workspace.path(f"{job.name}/inbox/{feed}")
        self._waiting = job.table(f"waiting/{feed}")
        if not self._waiting.exists():
            arrival_col = F.col(ARRIVAL_ORDER[feed])
            quantiles = [
                (delivery_id + 1) / num_batches for delivery_id in range(num_batches)
            ]
            (upper_bounds,) = self._rows.agg(
                F.percentile_approx(arrival_col, quantiles)
            ).first()
            if upper_bounds is None:
                # Deliver an empty feed as one empty file so that the job still creates its tables.
                self._rows.write.mode("append").parquet(f"{self._folder}/delivery-0")
            delivery_id = count_true(
                arrival_col > bound for bound in upper_bounds or []
            )
            self._waiting.replace(
                self._rows.withColumn("delivery", delivery_id), partition_by="delivery"
            )
        files.make_folder(self._spark, self._folder)

    def receive(self, delivery_id: int) -> bool:
        """Move a staged delivery into the inbox if it is not already there. Return False if it has no data files."""
        staged_path = f"{self._waiting.folder(self._waiting.live_parts()[0])}/delivery={delivery_id}"
        inbox_path = f"{self._folder}/delivery-{delivery_id}"
        if files.exists(self._spark, staged_path):
            files.rename(self._spark, staged_path, inbox_path)
        return files.exists(self._spark, inbox_path)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._rows.schema)
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
        ).parquet(self._folder)
