"""Exactly-once file ingestion across failures and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termcast.plans.ingest.file_loads import TERM_LINEAGE_SCHEMA, load_lines
from termcast.runtime import run_concurrently
from termcast.sources.deliveries import explode_file_lines
from termcast.sources.scratch import leaves_no_scratch, materialize
from termcast.sources.workspace import Workspace

_LEDGER_SCHEMA = "file_id bigint, status string, duplicate_of bigint, rows_loaded bigint, rows_rejected bigint, digest string"


class LedgerMismatchError(RuntimeError):
    """Raised when the table's row count does not match the total recorded in the ledger."""


class LedgerFileLoader:
    """Loads files in batches of three writes that share a tag: the file manifest, the lines and the ledger entries.

    An interrupted batch resumes with its original manifest, even if more files have arrived since, and
    skips the writes it has already committed.
    """

    def __init__(self, workspace: Workspace):
        self.terms = workspace.table("ledgered_terms", TERM_LINEAGE_SCHEMA)
        self.ledger = workspace.table("load_ledger", StructType.fromDDL(_LEDGER_SCHEMA))
        self.quarantine = workspace.table("ledgered_rejected_lines")
        self._choices = workspace.table("load_steps")
        run_concurrently(
            workspace.spark, self.terms.create_if_absent, self.ledger.create_if_absent
        )

    def load(self, deliveries: DataFrame, up_to: int | None = None) -> None:
        """Load the files in `deliveries` that are not yet in the ledger, optionally limited to file_id <= `up_to`."""
        if self._choices.has(tag := self._next_tag()):
            self._finish(deliveries, self._choices.written(tag), tag)
        pending = deliveries.join(self.ledger.read(), "file_id", "left_anti")
        if up_to is not None:
            pending = pending.filter(F.col("file_id") <= up_to)
        if not pending.isEmpty():
            tag = self._next_tag()
            self._finish(
                deliveries,
                self._choices.append(self._mark_duplicates(pending), tag),
                tag,
            )

    def verify(self) -> None:
        expected_count = self.ledger.read().agg(F.sum("rows_loaded")).first()[0] or 0
        actual_count = self.terms.read().count()
        if expected_count != actual_count:
            raise LedgerMismatchError(
                f"The ledger lists {expected_count} rows, but {self.terms.path} holds {actual_count}"
            )

    def _next_tag(self) -> str:
        return f"step-{self.ledger.version()}"

    def _mark_duplicates(self, pending: DataFrame) -> DataFrame:
        """Return file_id, digest and duplicate_of per file. Compares digests to avoid shuffling file content."""
        digests = materialize(
            pending.select("file_id", F.sha2("content", 256).alias("digest"))
        )
        loaded = self.ledger.read().filter(F.col("status") == "loaded")
        originals = (
            digests.unionByName(
                loaded.select("digest", F.col("file_id").alias("loaded")),
                allowMissingColumns=True,
            )
            .groupBy("digest")
            .agg(F.coalesce(F.min("loaded"), F.min("file_id")).alias("original"))
        )
        files_with_original = digests.join(materialize(originals), "digest")
        return files_with_original.select(
            "file_id", "digest", F.nullif("original", "file_id").alias("duplicate_of")
        )

    def _finish(self, deliveries: DataFrame, manifest: DataFrame, tag: str) -> None:
        is_original = F.col("duplicate_of").isNull()
        lines = explode_file_lines(deliveries, only=manifest.filter(is_original))
        appended, rejected = load_lines(lines, self.terms, self.quarantine, tag)
        entries = (
            manifest.join(
                appended.groupBy("file_id").agg(F.count("*").alias("rows_loaded")),
                "file_id",
                "left",
            )
            .join(
                rejected.groupBy("file_id").agg(F.count("*").alias("rows_rejected")),
                "file_id",
                "left",
            )
            .fillna(0, ["rows_loaded", "rows_rejected"])
            .withColumn("status", F.when(is_original, "loaded").otherwise("duplicate"))
        )
        self.ledger.append(entries, tag)


@leaves_no_scratch
def resume_file_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the delivered files in two runs and return the ledger, with redelivered files marked as duplicates.

    The first run stops after file `stop_after`, by default the median file_id. The second resumes using only
    the state persisted in the workspace. Finally, the table's row count is reconciled with the ledger.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    deliveries = workspace.source("term_files")
    if stop_after is None:
        stop_after = deliveries.agg(F.percentile_approx("file_id", 0.5)).first()[0]
    LedgerFileLoader(workspace).load(deliveries, up_to=stop_after)

    restarted_loader = LedgerFileLoader(workspace)
    restarted_loader.load(deliveries)
    restarted_loader.verify()
    return restarted_loader.ledger.read().drop("digest")
