"""Model selection, registration and evaluation logging."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.metrics import forecast_error, regression_metrics
from termcast.functions.values import explode_labels
from termcast.models.candidates import evaluate, fit_candidates
from termcast.models.linear import fit_linear
from termcast.models.settings import (
    DEFAULT_SETTINGS,
    MODEL_TYPES,
    RIDGE,
    RIDGE_ONLY,
    TrainingSettings,
)
from termcast.models.store import (
    DEFAULT_VERSION,
    ModelStore,
    load_holdout,
    load_model,
    save_holdout,
)
from termcast.plans.training.examples import (
    ACADEMIC_YEAR,
    load_examples,
    load_dated_examples,
    split_examples,
)
from termcast.runtime import run_concurrently, create_small_dataframe
from termcast.schema import LABEL, STUDENTS
from termcast.sources.scratch import leaves_no_scratch
from termcast.sources.workspace import Workspace

COMPARISON_TABLE = "model_comparison"

# Exclusive upper bounds of the school size bands, in number of students.
SIZE_BANDS = (50, 100, 200, 400)

_SCORE_FIELDS = (
    "n_train bigint, n_test bigint, mae double, rmse double, r2 double, mape double"
)
_COMPARISON_SCHEMA = f"ordinal int, model_type string, {_SCORE_FIELDS}, is_best boolean"
_PROMOTION_SCHEMA = (
    f"model_version string, history_id bigint, {_SCORE_FIELDS}, is_current boolean"
)


def find_best_r2_index(scores: Sequence[dict]) -> int:
    """Return the index of the highest r2. None and NaN rank last, and ties resolve to the lowest index."""
    r2_values = [
        -math.inf if score["r2"] is None or math.isnan(score["r2"]) else score["r2"]
        for score in scores
    ]
    return r2_values.index(max(r2_values))


def select_model(
    workspace: Workspace,
    examples: DataFrame,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    version: str = DEFAULT_VERSION,
    tag: str | None = None,
) -> DataFrame:
    """Fit the candidates on one train/test split of `examples`, promote the best and return the comparison."""
    store = ModelStore(workspace)
    path, report = store.train_once(
        version, tag, partial(_compare_and_save_best, examples, settings)
    )
    comparison = report["candidates"]
    (best_candidate,) = [candidate for candidate in comparison if candidate["is_best"]]
    comparison_df = workspace.table(COMPARISON_TABLE).replace(
        create_small_dataframe(workspace.spark, comparison, _COMPARISON_SCHEMA), tag
    )
    store.promote(
        path,
        version,
        best_candidate["model_type"],
        best_candidate,
        [candidate["model_type"] for candidate in comparison],
        tag,
    )
    return comparison_df.orderBy("ordinal")


def _compare_and_save_best(
    examples: DataFrame, settings: TrainingSettings, path: str
) -> dict:
    spark = examples.sparkSession
    train_df, test_df = split_examples(examples, settings)
    models, holdout_df, n_train = run_concurrently(
        spark,
        lambda: fit_candidates(train_df, settings),
        lambda: save_holdout(test_df, path),
        train_df.count,
    )
    scores = run_concurrently(
        spark, *[partial(evaluate, model, holdout_df) for model in models]
    )
    best_index = find_best_r2_index(scores)
    models[best_index].save(path)
    model_types = [model.model_type for model in models]
    candidates = [
        dict(
            score,
            ordinal=MODEL_TYPES.index(name) + 1,
            model_type=name,
            n_train=n_train,
            is_best=index == best_index,
        )
        for index, (name, score) in enumerate(zip(model_types, scores))
    ]
    return {"candidates": candidates}


def log_registered_model(workspace: Workspace, tag: str | None = None) -> DataFrame:
    """Evaluate a saved model on its holdout set, log the metrics and return the history row with n_test.

    Uses the model registered under `tag`, or the current model if no tag is given.
    """
    store = ModelStore(workspace)
    entry = store.registry.written(tag).first() if tag else store.current()
    scores = evaluate(
        load_model(workspace.spark, entry.model_path),
        load_holdout(workspace.spark, entry.model_path),
    )
    history_df = store.log(
        entry.model_path, entry.version, entry.best_model, scores, tag
    )
    return history_df.withColumn("n_test", F.lit(scores["n_test"]).cast("bigint"))


def _register_ridge_if_missing(workspace: Workspace) -> None:
    if not ModelStore(workspace).registry.exists():
        select_model(workspace, load_examples(workspace), RIDGE_ONLY)


@leaves_no_scratch
def train_select_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Train the four candidates on the same split and register the one with the best holdout r2."""
    workspace = Workspace(spark, data_dir, work_dir)
    return select_model(
        workspace, load_examples(workspace, settings.features), settings, version
    )


@leaves_no_scratch
def evaluate_and_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    train_if_missing: bool = True,
) -> DataFrame:
    """Reload the registered model, evaluate it on its holdout set and append the result to the history.

    The holdout set is saved with the model, so later changes to the terms table do not affect the evaluation.
    If the workspace has no model, a ridge model is trained first unless `train_if_missing` is False.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    if train_if_missing:
        _register_ridge_if_missing(workspace)
    return log_registered_model(workspace)


@leaves_no_scratch
def holdout_errors_by_segment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the registered model's holdout metrics overall, by term label and by school size.

    Overall metrics hide that large schools dominate the rmse and small ones the mape. If the workspace has
    no model, a ridge model is trained first.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    _register_ridge_if_missing(workspace)
    path = ModelStore(workspace).current().model_path
    band_labels = [
        F.when(F.col(STUDENTS) < limit, f"under {limit}") for limit in SIZE_BANDS
    ]
    size_band = F.coalesce(*band_labels, F.lit(f"{SIZE_BANDS[-1]} or more"))
    segments = explode_labels(
        "dimension",
        "segment",
        all=F.lit("all"),
        term_label=F.col(LABEL),
        school_size=size_band,
    )
    predictions_df = (
        load_model(spark, path)
        .predict(load_holdout(spark, path))
        .select(segments, "target", "prediction")
    )
    bias = F.avg(forecast_error("target", "prediction")).alias("bias")
    return predictions_df.groupBy("dimension", "segment").agg(
        F.count("*").alias("n"), bias, *regression_metrics()
    )


@leaves_no_scratch
def retrain_and_promote(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a champion/challenger comparison of two ridge models on the latest academic year.

    The challenger (v2) is trained on one more year of data than the champion (v1). Both are saved and logged.
    v1 is registered first, and v2 is promoted only if its r2 is strictly higher.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    store = ModelStore(workspace)
    examples, counts_by_year = load_dated_examples(workspace)
    latest_year = max(counts_by_year, default=0)
    cutoff_years = {"v1": latest_year - 1, "v2": latest_year}
    if not any(year < cutoff_years["v1"] for year in counts_by_year):
        return create_small_dataframe(spark, [], _PROMOTION_SCHEMA)

    def train_and_evaluate(version: str, cutoff: int) -> dict:
        path = store.new_path(version)
        (model,) = fit_linear(
            examples.filter(F.col(ACADEMIC_YEAR) < cutoff),
            [DEFAULT_SETTINGS.ridge_penalty],
        )
        model.save(path)
        scores = evaluate(
            model,
            save_holdout(examples.filter(F.col(ACADEMIC_YEAR) == latest_year), path),
        )
        n_train = sum(count for year, count in counts_by_year.items() if year < cutoff)
        return {"model_version": version, "path": path, "n_train": n_train, **scores}

    runs = run_concurrently(
        spark, *[partial(train_and_evaluate, *item) for item in cutoff_years.items()]
    )
    best_index = find_best_r2_index(runs)
    for index, run in enumerate(runs):
        run["history_id"] = (
            store.log(run["path"], run["model_version"], RIDGE, run).first().id
        )
        run["is_current"] = index == best_index
        if index <= best_index:
            store.promote(run["path"], run["model_version"], RIDGE, run, [RIDGE])
    return (
        workspace.table("promotion_report")
        .replace(create_small_dataframe(spark, runs, _PROMOTION_SCHEMA))
        .orderBy("history_id")
    )
