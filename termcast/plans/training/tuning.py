"""Hyperparameter tuning for tree ensembles."""

import math
import time
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.models.candidates import evaluate
from termcast.models.settings import DEFAULT_SETTINGS, TrainingSettings, TreeSettings
from termcast.models.store import ModelStore, save_holdout
from termcast.models.trees import TreeTrainer
from termcast.operators.splitting import with_folds
from termcast.plans.scoring.model_choice import load_saved_model
from termcast.plans.training.examples import load_examples
from termcast.runtime import run_concurrently, create_small_dataframe, time_limit
from termcast.sources.scratch import leaves_no_scratch
from termcast.sources.workspace import Workspace

# The default forest and boosting settings, each with smaller and larger variants.
SEARCH_SPACE = (
    DEFAULT_SETTINGS.forest,
    replace(DEFAULT_SETTINGS.forest, max_depth=7),
    replace(DEFAULT_SETTINGS.forest, n_trees=140, max_depth=11),
    DEFAULT_SETTINGS.boosting,
    replace(DEFAULT_SETTINGS.boosting, n_trees=40, learning_rate=0.25),
    replace(DEFAULT_SETTINGS.boosting, max_depth=5),
    replace(DEFAULT_SETTINGS.boosting, n_trees=160, learning_rate=0.08),
)

_TRIALS_SCHEMA = (
    "trial int, model_type string, n_trees int, max_depth int, learning_rate double, status string, "
    "valid_rmse double, valid_r2 double, is_best boolean, test_rmse double, test_r2 double, promoted boolean"
)


def _group_warm_start_trials(
    search_space: Sequence[TreeSettings],
) -> list[list[tuple[int, TreeSettings]]]:
    """Number the trials from 1 and group them so that each can warm-start from the previous one in its group."""
    groups = []
    for trial_number, tree_settings in enumerate(search_space, 1):
        for group in groups:
            if tree_settings.extends(group[-1][1]):
                group.append((trial_number, tree_settings))
                break
        else:
            groups.append([(trial_number, tree_settings)])
    return groups


@leaves_no_scratch
def tune_tree_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    search_space: Sequence[TreeSettings] = SEARCH_SPACE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    budget_seconds: float = 1800.0,
    parallel_trials: int = 4,
    version: str = "tuned",
) -> DataFrame:
    """Search forest and boosting hyperparameters, cheapest first, and save the model with the lowest validation rmse.

    Trials train on three of five folds and validate on a fourth. Trials that have not finished fitting after
    `budget_seconds` are cancelled, except the first, which guarantees at least one model. The best model is then
    refitted on those four folds and evaluated on the fifth, the standard test set, to avoid selection bias. It is
    `promoted` in the registry unless the registered model performs at least as well on that test set.
    """
    deadline = time.monotonic() + budget_seconds
    workspace = Workspace(spark, data_dir, work_dir)
    current_model = load_saved_model(workspace, None)
    features = [*settings.features, *(current_model.features if current_model else ())]
    examples = with_folds(load_examples(workspace, features), 5, settings.seed)
    fold = F.col("fold")

    def run_trial_group(
        trainer: TreeTrainer, group: Sequence[tuple[int, TreeSettings]]
    ) -> list[dict]:
        results, model = [], None
        for trial_number, tree_settings in group:
            trial = {
                "trial": trial_number,
                **asdict(tree_settings),
                "is_best": False,
                "promoted": False,
            }
            try:
                with time_limit(spark, deadline if trial_number > 1 else math.inf):
                    model = trainer.fit(tree_settings, start=model)
            except TimeoutError:
                trial.update(status="out_of_time")
            else:
                scores = evaluate(model, examples.filter(fold == 2))
                trial.update(
                    status="finished", valid_rmse=scores["rmse"], valid_r2=scores["r2"]
                )
            results.append(trial)
        return results

    settings_by_cost = sorted(
        search_space,
        key=lambda tree_settings: tree_settings.n_trees * tree_settings.max_depth,
    )
    with TreeTrainer(examples.filter(fold > 2), settings) as trainer:
        runs = [
            partial(run_trial_group, trainer, group)
            for group in _group_warm_start_trials(settings_by_cost)
        ]
        results_by_group = run_concurrently(spark, *runs, at_most=parallel_trials)
    trials = sorted(
        (trial for results in results_by_group for trial in results),
        key=lambda trial: trial["trial"],
    )
    finished_trials = [trial for trial in trials if trial["status"] == "finished"]
    best_trial = min(finished_trials, key=lambda trial: trial["valid_rmse"])
    with TreeTrainer(examples.filter(fold > 1), settings) as trainer:
        best_model = trainer.fit(settings_by_cost[best_trial["trial"] - 1])

    store = ModelStore(workspace)
    path = store.new_path(version)
    best_model.save(path)
    test_df = save_holdout(examples.filter(fold == 1), path)
    scores = evaluate(best_model, test_df)
    promoted = (
        current_model is None
        or scores["rmse"] < evaluate(current_model, test_df)["rmse"]
    )
    if promoted:
        store.promote(
            path,
            version,
            best_trial["model_type"],
            scores,
            sorted({trial["model_type"] for trial in finished_trials}),
        )
    best_trial.update(
        is_best=True, test_rmse=scores["rmse"], test_r2=scores["r2"], promoted=promoted
    )
    return (
        workspace.table("tuning_trials")
        .replace(create_small_dataframe(spark, trials, _TRIALS_SCHEMA))
        .orderBy("trial")
    )
