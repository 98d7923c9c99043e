"""Jobs that fit a single candidate model for inspection."""

from pyspark.sql import DataFrame, SparkSession

from termcast.models.linear import fit_linear
from termcast.models.settings import DEFAULT_SETTINGS, TrainingSettings, TreeSettings
from termcast.models.store import ModelStore
from termcast.models.trees import TreeTrainer
from termcast.plans.training.examples import load_examples, split_examples
from termcast.runtime import run_concurrently, create_small_dataframe
from termcast.sources.scratch import leaves_no_scratch
from termcast.sources.workspace import Workspace

_TREE_PREDICTIONS_SCHEMA = "id bigint, target bigint, split string, prediction double"
_LEARNING_CURVE_SCHEMA = "n_rounds int, n_train bigint, n_test bigint, train_rmse double, test_rmse double, is_best boolean"


def linear_regression_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit ordinary least squares on all examples, save the model and return its fitted values."""
    workspace = Workspace(spark, data_dir, work_dir)
    examples = load_examples(workspace)
    (model,) = fit_linear(examples, penalties=[0.0])
    return (
        ModelStore(workspace)
        .save_and_reload(model, "linear")
        .predict(examples)
        .select("id", "target", "prediction")
    )


@leaves_no_scratch
def ridge_coefficients(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    penalty: float = DEFAULT_SETTINGS.ridge_penalty
) -> DataFrame:
    """Fit ridge regression on all examples, save the model and return its coefficients, including one per school."""
    workspace = Workspace(spark, data_dir, work_dir)
    (model,) = fit_linear(load_examples(workspace), [penalty])
    return ModelStore(workspace).save_and_reload(model, "ridge").coefficients()


def _fit_ensemble(
    workspace: Workspace,
    settings: TrainingSettings,
    tree_settings: TreeSettings,
    name: str,
) -> DataFrame:
    train_df, test_df = split_examples(
        load_examples(workspace, settings.features), settings
    )
    if test_df.isEmpty():
        return create_small_dataframe(workspace.spark, [], _TREE_PREDICTIONS_SCHEMA)
    with TreeTrainer(train_df, settings) as trainer:
        model = ModelStore(workspace).save_and_reload(trainer.fit(tree_settings), name)
    return model.predict(train_df.unionByName(test_df)).select(
        "id", "target", "split", "prediction"
    )


def random_forest_fit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a random forest on the training set, save the model and return its predictions for all examples."""
    return _fit_ensemble(
        Workspace(spark, data_dir, work_dir), settings, settings.forest, "forest"
    )


def gradient_boosting_fit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit gradient-boosted trees on the training set, save the model and return its predictions for all examples."""
    return _fit_ensemble(
        Workspace(spark, data_dir, work_dir), settings, settings.boosting, "boosting"
    )


@leaves_no_scratch
def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training and test rmse after each boosting round, flagging the round with the lowest test rmse."""
    workspace = Workspace(spark, data_dir, work_dir)
    train_df, test_df = split_examples(
        load_examples(workspace, settings.features), settings
    )
    model = TreeTrainer(train_df, settings).fit(settings.boosting)
    train_errors, test_errors, n_train, n_test = run_concurrently(
        spark,
        lambda: model.staged_rmse(train_df),
        lambda: model.staged_rmse(test_df),
        train_df.count,
        test_df.count,
    )
    best_index = test_errors.index(min(test_errors))
    curve = [
        {
            "n_rounds": index + 1,
            "n_train": n_train,
            "n_test": n_test,
            "train_rmse": train_error,
            "test_rmse": test_error,
            "is_best": index == best_index,
        }
        for index, (train_error, test_error) in enumerate(
            zip(train_errors, test_errors)
        )
    ]
    return (
        workspace.table("learning_curve")
        .replace(create_small_dataframe(spark, curve, _LEARNING_CURVE_SCHEMA))
        .orderBy("n_rounds")
    )
