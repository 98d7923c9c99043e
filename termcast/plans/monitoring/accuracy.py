"""Forecast accuracy metrics computed against actuals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcast.functions.metrics import (
    forecast_error,
    percentage_error,
    regression_metrics,
)
from termcast.functions.values import finite_or_null
from termcast.models.settings import MODEL_TYPES
from termcast.operators.forecasts import (
    PREDICTED,
    TARGET_KEY,
    get_actuals,
    standing_forecasts,
    filter_timely_forecasts,
)
from termcast.operators.keyed import deduplicate_terms
from termcast.operators.panel import prior_year_measure, build_entity_window
from termcast.operators.summaries import unpivot_finite_values, map_indices_to_names
from termcast.schema import ENROLLMENT, SCHOOL
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace

R2_TIE_MARGIN = 1e-9
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _join_forecasts_to_actuals(workspace: Workspace) -> DataFrame:
    """Join the forecasts in effect to their `actual`. Both sides are deduplicated first, so the join has no key skew."""
    actuals = get_actuals(deduplicate_terms(workspace.terms.read(), ENROLLMENT))
    return standing_forecasts(workspace.source("forecast_log")).join(
        actuals, list(TARGET_KEY)
    )


def baseline_forecast_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate three naive baselines: the previous term, the same term last year, and the running mean."""
    baselines = {
        "last_term": F.lag(ENROLLMENT).over(build_entity_window()),
        "same_term_last_year": prior_year_measure(),
        "running_mean": F.avg(ENROLLMENT).over(
            build_entity_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    terms = deduplicate_terms(
        Workspace(spark, data_dir, work_dir).terms.read(), ENROLLMENT
    ).withColumns(baselines)
    forecasts = unpivot_finite_values(
        terms.filter(F.col(ENROLLMENT).isNotNull()), list(baselines), keep=[ENROLLMENT]
    )
    scores = forecasts.groupBy("place").agg(
        F.count("*").alias("n"), *regression_metrics(ENROLLMENT, "value")
    )
    return map_indices_to_names(scores, list(baselines), "baseline").fillna(0, ["n"])


def forecast_accuracy_by_term(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate issued forecasts by model type and term. A positive `bias` indicates over-forecasting."""
    forecasts_with_actuals = _join_forecasts_to_actuals(
        Workspace(spark, data_dir, work_dir)
    )
    return forecasts_with_actuals.groupBy("model_type", "target_date").agg(
        F.count("*").alias("n"),
        F.avg(forecast_error("actual", PREDICTED)).alias("bias"),
        *regression_metrics("actual", PREDICTED),
    )


def best_model_per_school(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the model type with the highest forecast r2 for each school, preferring the simpler one in near ties."""
    forecasts_with_actuals = _join_forecasts_to_actuals(
        Workspace(spark, data_dir, work_dir)
    )
    metrics = regression_metrics("actual", PREDICTED)
    scores = forecasts_with_actuals.groupBy(SCHOOL, "model_type").agg(
        F.count("*").alias("n"), *metrics
    )
    rank = F.nullif(
        F.array_position(F.lit(list(MODEL_TYPES)), F.col("model_type")), F.lit(0)
    )
    is_outperformed = (
        F.col("r2") < F.max("r2").over(Window.partitionBy(SCHOOL)) - R2_TIE_MARGIN
    )
    sort_key = F.struct(
        "beaten",
        rank.isNull().alias("unlisted"),
        rank.alias("rank"),
        "model_type",
        "n",
        "mae",
        "r2",
    )
    return (
        scores.filter(F.col("r2").isNotNull())
        .withColumn("beaten", is_outperformed)
        .groupBy(SCHOOL)
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("n_candidates"))
        .select(
            SCHOOL, "best.model_type", "best.n", "best.mae", "best.r2", "n_candidates"
        )
    )


def worst_forecast_misses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Return the `top` schools by absolute forecast error for each model type and term."""
    errors = _join_forecasts_to_actuals(
        Workspace(spark, data_dir, work_dir)
    ).withColumns(
        {
            "abs_error": F.abs(forecast_error("actual", PREDICTED)),
            "pct_error": percentage_error("actual", PREDICTED),
        }
    )
    # Spark applies the row_number limit in each task before the shuffle, so no task has to hold an entire term.
    error_window = Window.partitionBy("model_type", "target_date").orderBy(
        F.desc("abs_error"), "forecast_id"
    )
    top_errors = errors.withColumn(
        "position", F.row_number().over(error_window)
    ).filter(F.col("position") <= top)
    return top_errors.select(
        "model_type",
        "target_date",
        "position",
        "forecast_id",
        SCHOOL,
        PREDICTED,
        "actual",
        "abs_error",
        "pct_error",
    )


def forecast_error_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate percentage error quantiles per model type, which are less sensitive to small schools than the mean."""
    pct_error = percentage_error("actual", PREDICTED)
    summary = (
        _join_forecasts_to_actuals(Workspace(spark, data_dir, work_dir))
        .groupBy("model_type")
        .agg(
            F.count("*").alias("n"),
            F.avg(pct_error).alias("mape"),
            F.percentile_approx(
                pct_error, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summary.select("model_type", "n", "mape", *quantile_cols)


def live_vs_logged_accuracy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each run's live MAE with its logged holdout MAE. A `mae_ratio` above 1 means worse live accuracy."""
    workspace = Workspace(spark, data_dir, work_dir)
    issued = filter_timely_forecasts(workspace.source("forecast_log")).filter(
        F.col("history_id").isNotNull()
    )
    forecasts = issued.select(
        "forecast_id", "history_id", *TARGET_KEY, PREDICTED
    ).distinct()

    # Reissued forecasts skew the join key. Spark splits a skewed join only if neither side comes directly from an
    # aggregation, so materialize the actuals first.
    actuals = materialize(
        get_actuals(deduplicate_terms(workspace.terms.read(), ENROLLMENT))
    )
    live_metrics = (
        forecasts.join(actuals, list(TARGET_KEY))
        .groupBy("history_id")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.abs(forecast_error("actual", PREDICTED))).alias("live_mae"),
        )
    )
    logged_mae = finite_or_null("mae")
    return live_metrics.join(
        workspace.history.read(), F.col("history_id") == F.col("id"), "left"
    ).select(
        "history_id",
        F.col("id").isNotNull().alias("known_run"),
        "model_version",
        "n",
        "live_mae",
        logged_mae.alias("logged_mae"),
        F.when(logged_mae > 0, F.col("live_mae") / logged_mae).alias("mae_ratio"),
    )
