"""Jobs that read registry documents from the `registry_docs` table or, if given, the JSON files under `folder`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from termcast.functions.calendar import format_timestamp
from termcast.operators.keyed import get_max_id, last_per_key, with_sequential_ids
from termcast.schema import HISTORY_SCHEMA
from termcast.sources.registry_documents import read_registry_documents, parse_documents
from termcast.sources.scratch import leaves_no_scratch, materialize
from termcast.sources.workspace import Workspace

# Decimal places of each metric in a report.
METRIC_DECIMAL_PLACES = {"mae": 2, "rmse": 2, "r2": 3, "mape": 2}
SAVE_ORDER = ("saved_at", "registry_id")


def _load_valid_documents(workspace: Workspace, folder: str | None) -> DataFrame:
    """Parse each document once, quarantine invalid ones in `unusable_documents` and return the valid ones."""
    documents = (
        read_registry_documents(workspace.spark, folder)
        if folder
        else workspace.source("registry_docs")
    )
    parsed = parse_documents(documents).drop("description", "note")
    parsed = materialize(
        parsed.withColumn("body", F.when(~F.col("usable"), F.col("body")))
    )
    workspace.table("unusable_documents").replace(
        parsed.filter(~F.col("usable")).select(*SAVE_ORDER, "body")
    )
    return parsed.filter("usable").drop("body", "usable")


def registry_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Report each model's version, best algorithm and rounded metrics from its latest valid document."""
    documents = _load_valid_documents(Workspace(spark, data_dir, work_dir), folder)
    latest = last_per_key(documents, ["model_name"], SAVE_ORDER)
    metrics = [
        F.bround(f"metrics.{name}", scale).alias(name)
        for name, scale in METRIC_DECIMAL_PLACES.items()
    ]
    return latest.select(
        "model_name", "registry_id", "version", "best_model", "algorithms", *metrics
    )


@leaves_no_scratch
def registry_to_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Backfill the history with one row per valid document, oldest first, and return the appended rows.

    Each row records its source `registry_id`, so reruns append only new documents.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    workspace.history.create_if_absent()
    history = workspace.history.read(
        provenance=[StructField("registry_id", LongType())]
    )
    documents = _load_valid_documents(workspace, folder)
    backfilled_ids = history.select("registry_id").dropna()
    if not backfilled_ids.isEmpty():
        documents = materialize(
            documents.join(backfilled_ids, "registry_id", "left_anti")
        )
    entries = with_sequential_ids(
        documents, SAVE_ORDER, after=get_max_id(history)
    ).select(
        "id",
        "registry_id",
        F.col("version").alias("model_version"),
        F.col("best_model").alias("model_type"),
        format_timestamp("saved_at").alias("training_date"),
        "metrics.*",
        F.lit(None).cast("string").alias("model_path"),
    )
    return workspace.history.append(entries).select(
        "id", "registry_id", *HISTORY_SCHEMA.names[1:]
    )
