"""Reports on the metric history of model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.calendar import parse_timestamp
from termcast.functions.values import finite_or_null, is_finite
from termcast.operators.keyed import first_per_key, filter_non_null_keys, last_per_key
from termcast.operators.ordered import with_preceding_aggregates
from termcast.schema import METRICS
from termcast.sources.workspace import Workspace

VERSION = "model_version"


def best_run_per_version(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the run with the highest finite r2 for each model version, breaking ties by earliest logged."""
    history = filter_non_null_keys(
        Workspace(spark, data_dir, work_dir).history.read(), [VERSION]
    )
    runs = history.select(
        VERSION, "id", "model_type", *METRICS, finite_or_null("r2").alias("score")
    )
    first_per_score = first_per_key(
        runs, [VERSION, "score"], ["id"], n_tied=F.count("*")
    )
    best_runs = last_per_key(
        first_per_score, [VERSION], ["score"], n_runs=F.sum("n_tied")
    )
    return best_runs.filter(F.col("score").isNotNull()).select(
        VERSION, "id", "model_type", *METRICS, "n_runs", "n_tied"
    )


def metric_history_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each run's r2 with the previous run and the best earlier run of its version, and flag new highs.

    Runs without a version, a finite r2 or a valid timestamp are ignored.
    """
    history = (
        Workspace(spark, data_dir, work_dir).history.read().filter(is_finite("r2"))
    )
    parsed = history.select(
        "id", VERSION, parse_timestamp("training_date").alias("trained_at"), "r2"
    )
    runs = filter_non_null_keys(parsed, [VERSION, "trained_at"])
    order_cols = ["trained_at", "id"]
    max_exprs = {"previous": F.struct(*order_cols, "r2"), "best_r2_before": F.col("r2")}
    return with_preceding_aggregates(
        runs, [VERSION], order_cols, maxima=max_exprs
    ).select(
        *runs.columns,
        (F.col("r2") - F.col("previous.r2")).alias("r2_change"),
        "best_r2_before",
        F.coalesce(F.col("r2") > F.col("best_r2_before"), F.lit(True)).alias(
            "is_record"
        ),
    )
