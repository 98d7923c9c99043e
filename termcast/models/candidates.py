"""Concurrent training of candidate models, and model evaluation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.functions.metrics import regression_metrics
from termcast.models.base import Model, NoExamplesError
from termcast.models.linear import fit_linear
from termcast.models.settings import (
    BOOSTING,
    FOREST,
    LINEAR,
    MODEL_TYPES,
    RIDGE,
    TrainingSettings,
)
from termcast.models.trees import TreeTrainer
from termcast.runtime import run_concurrently


def linear_penalties(settings: TrainingSettings) -> dict[str, float]:
    """Return the L2 penalty for each linear model type enabled in `settings`."""
    penalties = {LINEAR: 0.0, RIDGE: settings.ridge_penalty}
    return {
        name: penalty
        for name, penalty in penalties.items()
        if name in settings.model_types
    }


def fit_tree_candidates(examples: DataFrame, settings: TrainingSettings) -> list[Model]:
    """Fit ensembles concurrently so boosting's many short jobs and the forest's few heavy ones saturate the cluster."""
    ensemble_configs = {FOREST: settings.forest, BOOSTING: settings.boosting}
    enabled_configs = [
        config
        for name, config in ensemble_configs.items()
        if name in settings.model_types
    ]
    if not enabled_configs:
        return []
    with TreeTrainer(examples, settings) as trainer:
        return run_concurrently(
            examples.sparkSession,
            *[partial(trainer.fit, config) for config in enabled_configs]
        )


def fit_candidates(examples: DataFrame, settings: TrainingSettings) -> list[Model]:
    """Fit every model type enabled in `settings` on `examples` and return the models in order of preference."""
    if examples.isEmpty():
        raise NoExamplesError(
            "No row has all features and a following enrolment to learn from"
        )
    penalties = list(linear_penalties(settings).values())
    linear_models, tree_models = run_concurrently(
        examples.sparkSession,
        lambda: fit_linear(examples, penalties, settings.features) if penalties else [],
        lambda: fit_tree_candidates(examples, settings),
    )
    return sorted(
        linear_models + tree_models,
        key=lambda model: MODEL_TYPES.index(model.model_type),
    )


def evaluate(model: Model, examples: DataFrame) -> dict:
    """Return the row count (`n_test`) and the four regression metrics for `model` on `examples`."""
    return (
        model.predict(examples)
        .agg(F.count("*").alias("n_test"), *regression_metrics())
        .first()
        .asDict()
    )
