"""What-if scenario scoring and sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.models.importance import SHUFFLES, permutation_importance
from termcast.operators.features import (
    get_latest_terms,
    get_numeric_features,
    with_derived_features,
)
from termcast.operators.keyed import filter_non_null_keys
from termcast.operators.splitting import SEED
from termcast.plans.scoring.model_choice import (
    load_saved_model,
    load_model_or_fit_ridge,
)
from termcast.plans.training.examples import load_examples
from termcast.schema import CREDITS, FEATURES, LABEL, SCHOOL, STUDENTS, TREND
from termcast.sources.scratch import leaves_no_scratch
from termcast.sources.workspace import Workspace

# Planners can enter remaining credits as any integer from 0 to this value, inclusive.
MAX_CREDITS = 40


@leaves_no_scratch
def score_scenarios(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score each distinct what-if request and write the predictions to `scored_scenarios`.

    Inputs are not checked for plausibility; use `scenario_coverage_check` to identify unreliable predictions.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    requests = with_derived_features(workspace.source("scenario_requests").distinct())
    scored = load_model_or_fit_ridge(workspace, model_path).predict(
        requests, "raw_prediction"
    )
    rounded_prediction = F.bround("raw_prediction", 2).alias("predicted_enrollment")
    predictions = scored.select(
        "request_id", STUDENTS, TREND, "raw_prediction", rounded_prediction
    )
    return workspace.table("scored_scenarios").replace(predictions)


@leaves_no_scratch
def score_feature_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str = "term_updates",
    model_path: str | None = None,
    shown: Sequence[str] = ("update_id", SCHOOL, LABEL, STUDENTS, TREND),
) -> DataFrame:
    """Score every row of a table containing the model's features, using the values as is.

    `table` is an input table name or a Parquet path. All its rows and columns are written to `scored_features`
    with the predictions. Returns the predictions and any `shown` columns present in the input.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    input_df = spark.read.parquet(table) if "/" in table else workspace.source(table)
    scored = load_model_or_fit_ridge(workspace, model_path).predict(
        input_df, "raw_prediction"
    )
    scored = scored.withColumn("predicted_enrollment", F.bround("raw_prediction", 2))
    output_cols = [name for name in shown if name in input_df.columns]
    return (
        workspace.table("scored_features")
        .replace(scored)
        .select(*output_cols, "raw_prediction", "predicted_enrollment")
    )


def credit_sweep(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score each school's latest row for every remaining-credits value from 0 to `MAX_CREDITS`."""
    workspace = Workspace(spark, data_dir, work_dir)
    model = load_model_or_fit_ridge(workspace, model_path)
    required_cols = [
        name for name in get_numeric_features(model.features) if name != CREDITS
    ]
    latest_terms = filter_non_null_keys(
        get_latest_terms(workspace.terms.read(), model.features), required_cols
    )
    credit_grid = model.encode(latest_terms).withColumn(
        CREDITS, F.explode(F.sequence(F.lit(0), F.lit(MAX_CREDITS)))
    )
    return model.predict_encoded(credit_grid).select(
        SCHOOL, F.col(CREDITS).alias("credits"), "prediction"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_path: str | None = None,
    shuffles: int = SHUFFLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute permutation importance: the increase in MSE when each feature is permuted across all examples."""
    workspace = Workspace(spark, data_dir, work_dir)
    model = load_saved_model(workspace, model_path)
    examples = load_examples(workspace, model.features if model else FEATURES)
    return permutation_importance(
        model or load_model_or_fit_ridge(workspace, None, examples),
        examples,
        seed,
        shuffles,
    )
