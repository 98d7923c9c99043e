"""End-to-end pipeline, from file ingestion to model logging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.models.settings import DEFAULT_SETTINGS, TrainingSettings
from termcast.models.store import DEFAULT_VERSION, ModelStore
from termcast.plans.ingest.file_loads import (
    REJECTED_LINES,
    read_delivery_lines,
    load_lines,
)
from termcast.plans.insights.charts import write_charts
from termcast.plans.training.examples import load_examples
from termcast.plans.training.selection import (
    COMPARISON_TABLE,
    log_registered_model,
    select_model,
)
from termcast.schema import METRICS
from termcast.sources.scratch import leaves_no_scratch, materialize
from termcast.sources.workspace import Workspace


class DeliveryChangedError(ValueError):
    """Raised when a run id is reused with different input files."""


@leaves_no_scratch
def full_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_id: str | None = None,
    folder: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Load the delivered files, write the charts, then train, register, evaluate and log the best model.

    Returns a one-row summary. Every write is tagged with the run id, which by default is derived from the files.
    Reruns with the same files and `work_dir` are therefore idempotent: an interrupted run resumes and a completed
    run is a no-op. Different files start a new run, which loads only those not already loaded. Reusing an explicit
    `run_id` with different files raises `DeliveryChangedError`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    summary_table = workspace.table("run_summaries")
    quarantine_table = workspace.table(REJECTED_LINES)
    run_id, loaded_files_df = _register_delivery(workspace, folder, run_id)
    if summary_table.has(run_id):
        return summary_table.written(run_id)

    workspace.create_tables()
    if not workspace.terms.has(run_id):
        new_lines_df = read_delivery_lines(workspace, folder).join(
            loaded_files_df, loaded_files_df.columns, "left_anti"
        )
        load_lines(new_lines_df, workspace.terms, quarantine_table, run_id)
    write_charts(workspace, tag=run_id)
    if not ModelStore(workspace).registry.has(run_id):
        select_model(
            workspace,
            load_examples(workspace, settings.features),
            settings,
            version,
            run_id,
        )
    logged_model_df = log_registered_model(workspace, run_id)

    comparison_row = workspace.table(COMPARISON_TABLE).written(run_id).first()
    counts = {
        "rows_loaded": workspace.terms.written(run_id).count(),
        "rows_rejected": quarantine_table.written(run_id).count(),
        "table_rows": workspace.terms.read().count(),
        "n_examples": comparison_row.n_train + comparison_row.n_test,
    }
    summary_df = logged_model_df.select(
        *[F.lit(count).cast("bigint").alias(name) for name, count in counts.items()],
        "n_test",
        F.col("model_type").alias("best_model"),
        *METRICS,
        F.col("id").alias("history_id"),
    )
    return summary_table.append(summary_df, run_id)


def _register_delivery(
    workspace: Workspace, folder: str | None, run_id: str | None
) -> tuple[str, DataFrame]:
    """Record the run's file manifest in `run_deliveries`; return the run id and its already loaded files."""
    if folder:
        listing_df = workspace.spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        )
        file_key = F.col("_metadata.file_path")
        fingerprint = F.xxhash64("length", "modificationTime")
    else:
        listing_df = workspace.source("term_files")
        file_key = F.col("file_id").cast("string")
        fingerprint = F.xxhash64("content")
    manifest_df = materialize(
        listing_df.select(file_key.alias("file"), fingerprint.alias("stamp"))
    )

    def compute_digest(files_df: DataFrame) -> int:
        return (
            files_df.agg(F.bit_xor(F.xxhash64("file", "stamp"))).first()[0] or 0
        ) % 2**64

    deliveries_table = workspace.table("run_deliveries")
    manifest_digest = compute_digest(manifest_df)
    run_id = run_id or f"run-{manifest_digest:016x}"
    if (
        compute_digest(
            deliveries_table.append(
                manifest_df.withColumn("run_id", F.lit(run_id)), run_id
            )
        )
        != manifest_digest
    ):
        raise DeliveryChangedError(
            f"Run {run_id} was started with other files; give this delivery a new run_id"
        )
    pending_run_ids = [
        part.tag
        for part in deliveries_table.parts()
        if not workspace.terms.has(part.tag)
    ]
    loaded_files_df = manifest_df.join(
        deliveries_table.read().filter(~F.col("run_id").isin(pending_run_ids)),
        ["file", "stamp"],
        "left_semi",
    )
    join_key = (
        F.col("file").alias("file_name")
        if folder
        else F.col("file").cast("bigint").alias("file_id")
    )
    return run_id, loaded_files_df.select(join_key)
