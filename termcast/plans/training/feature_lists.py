"""Feature selection by comparing models trained on different feature lists."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.models.candidates import evaluate, fit_candidates
from termcast.models.settings import DEFAULT_SETTINGS, RIDGE, TrainingSettings
from termcast.models.store import ModelStore
from termcast.operators.features import feature_list
from termcast.plans.training.examples import ACADEMIC_YEAR, load_dated_examples
from termcast.plans.training.selection import find_best_r2_index
from termcast.runtime import run_concurrently, create_small_dataframe
from termcast.schema import (
    ENROLLMENT,
    FEATURES,
    LABEL,
    LAG1,
    LAG2,
    NUMERIC_FEATURES,
    TREND,
)
from termcast.sources.scratch import leaves_no_scratch
from termcast.sources.workspace import Workspace

FEATURE_LISTS = {
    "default": FEATURES,
    "with_enrollment": (*FEATURES, ENROLLMENT),
    "without_school": (LABEL, *NUMERIC_FEATURES),
    "without_categories": NUMERIC_FEATURES,
    "without_lags": tuple(name for name in FEATURES if name not in (LAG1, LAG2, TREND)),
}

_COMPARISON_SCHEMA = (
    "feature_list string, n_features int, n_train bigint, n_test bigint, "
    "mae double, rmse double, r2 double, mape double, is_best boolean, model_path string"
)


@leaves_no_scratch
def compare_feature_lists(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    lists: Mapping[str, Sequence[str]] = FEATURE_LISTS,
    model_type: str = RIDGE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train one model per named feature list and compare them, holding out the latest academic year for testing.

    All models train on the same examples: those that are complete for every list. Each model is saved with its feature
    list at the path recorded in `feature_list_comparison`. Returns an empty DataFrame if there are fewer than two years.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    variants = {
        name: replace(settings, model_types=(model_type,), features=cols)
        for name, cols in lists.items()
    }
    examples, counts_by_year = load_dated_examples(
        workspace, feature_list(chain(*lists.values()))
    )
    if len(counts_by_year) < 2:
        return create_small_dataframe(spark, [], _COMPARISON_SCHEMA).drop("model_path")
    *train_years, test_year = counts_by_year

    def train_and_evaluate(name: str, variant_settings: TrainingSettings) -> dict:
        (model,) = fit_candidates(
            examples.filter(F.col(ACADEMIC_YEAR) < test_year), variant_settings
        )
        model = ModelStore(workspace).save_and_reload(model, f"features-{name}")
        metadata = {
            "feature_list": name,
            "n_features": len(variant_settings.features),
            "model_path": model.path,
        }
        return metadata | evaluate(
            model, examples.filter(F.col(ACADEMIC_YEAR) == test_year)
        )

    runs = run_concurrently(
        spark,
        *[partial(train_and_evaluate, *variant) for variant in variants.items()],
        at_most=3,
    )
    best_index = find_best_r2_index(runs)
    n_train = sum(counts_by_year[year] for year in train_years)
    report = [
        dict(run, n_train=n_train, is_best=index == best_index)
        for index, run in enumerate(runs)
    ]
    written = workspace.table("feature_list_comparison").replace(
        create_small_dataframe(spark, report, _COMPARISON_SCHEMA)
    )
    return written.drop("model_path")
