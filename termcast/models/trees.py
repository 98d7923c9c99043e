"""Random forests and gradient-boosted trees, trained on about a dozen dense features.

One-hot encoding would add a column per school. Each category is therefore target-encoded by its lift: its
enrollment rate relative to the overall rate, estimated from the training rows only.
"""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.values import clip_lower
from termcast.models.base import Model, NoExamplesError, code_of, encode_categories
from termcast.models.ensembles import staged_mse, make_ensemble_predictor, write_trees
from termcast.models.growing import BinnedRows
from termcast.models.settings import (
    DEFAULT_SETTINGS,
    FOREST,
    TrainingSettings,
    TreeSettings,
)
from termcast.models.splits import Tree
from termcast.operators.features import get_categorical_features, get_numeric_features
from termcast.runtime import (
    run_concurrently,
    compute_balanced_task_count,
    get_shuffle_partitions,
)
from termcast.schema import LABEL, SCHOOL, STUDENTS
from termcast.sources.scratch import materialize

ENSEMBLE_FOLDER = "trees"

# Smooth each category's lift with this many average pseudo-rows, which shrinks rare categories towards 0.
SMOOTHING_ROWS = 2

SIZE_CLASS_RATIO = 1.25

MAX_ROWS_PER_TASK = 1_000_000

# Default per-task memory budget for building histograms; the settings can override it.
HISTOGRAM_MEGABYTES = 32


@dataclass
class TreeModel(Model):
    """A tree ensemble. A forest averages the predictions of its `trees`, and a boosted model sums them."""

    trees: list[Tree]

    def staged_rmse(self, examples_df: DataFrame) -> list[float]:
        """Compute a boosted model's RMSE on `examples_df` after each boosting iteration, in a single pass."""
        labelled_df = self.encode(examples_df).select(
            _assemble_inputs(self.features).alias("inputs"), _label_column()
        )
        return [math.sqrt(mse) for mse in staged_mse(self.trees, labelled_df)]

    def predict_encoded(
        self, encoded_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        total = self._summed(_assemble_inputs(self.features))
        return encoded_df.withColumn(
            output_col, total / len(self.trees) if self.model_type == FOREST else total
        )

    @cached_property
    def _summed(self) -> Callable[[Column], Column]:
        return make_ensemble_predictor(self.trees)

    def _parameters(self) -> dict:
        return {"n_trees": len(self.trees)}

    def _extra_writes(self, path: str) -> list[Callable[[], None]]:
        return [
            partial(write_trees, self.spark, self.trees, f"{path}/{ENSEMBLE_FOLDER}")
        ]


class TreeTrainer:
    """Encodes the training data once and fits any number of ensembles on it.

    Fits inside a `with` block also share one binned, cached copy of the data.
    """

    def __init__(
        self, train_df: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
    ):
        self._spark = train_df.sparkSession
        self._settings = settings
        size_col = _size_column(settings.features)
        categorical_cols = get_categorical_features(settings.features)
        n_rows, total_enrolled, total_students = train_df.agg(
            F.count("*"), F.sum("target"), F.sum(size_col)
        ).first()
        if not n_rows:
            raise NoExamplesError("Trees need at least one training example")
        lift_dfs = [
            _compute_lift_encoding(
                train_df,
                name,
                F.sum(size_col) * (total_enrolled / total_students),
                total_enrolled / n_rows,
            )
            for name in categorical_cols
        ]
        encoding_dfs = run_concurrently(
            self._spark, *[partial(materialize, df) for df in lift_dfs]
        )
        self._encodings = dict(zip(categorical_cols, encoding_dfs))
        features_col = _assemble_inputs(settings.features).alias("inputs")
        self._encoded = materialize(
            encode_categories(train_df, self._encodings).select(
                "id", features_col, _label_column()
            )
        )
        # Every task emits its own histograms, so use more than one task per core only when memory requires it.
        max_tasks = compute_balanced_task_count(self._spark, n_rows, MAX_ROWS_PER_TASK)
        self._n_tasks = min(
            tree_task_count(self._spark, n_rows, settings.rows_per_task), max_tasks
        )
        self._binned: dict[int, BinnedRows] = {}
        self._lock, self._n_users = threading.Lock(), 0

    def __enter__(self) -> "TreeTrainer":
        with self._lock:
            self._n_users += 1
        return self

    def __exit__(self, *_) -> None:
        with self._lock:
            self._n_users -= 1
            while self._binned and not self._n_users:
                self._binned.popitem()[1].release()

    def fit(
        self, tree_settings: TreeSettings, start: TreeModel | None = None
    ) -> TreeModel:
        """Fit an ensemble, optionally warm-starting from `start`.

        `start` must be a forest from this trainer whose settings `tree_settings` extends. It saves work without
        changing the predictions.
        """
        with self:
            binned_rows = self._binned_into(tree_settings.max_bins)
            if tree_settings.model_type == FOREST:
                trees = binned_rows.forest(
                    tree_settings.n_trees,
                    tree_settings.max_depth,
                    start.trees if start else (),
                )
            else:
                trees = binned_rows.boosted(
                    tree_settings.n_trees,
                    tree_settings.max_depth,
                    tree_settings.learning_rate,
                )
        return TreeModel(
            self._spark,
            tree_settings.model_type,
            self._settings.features,
            self._encodings,
            trees,
        )

    def _binned_into(self, n_bins: int) -> BinnedRows:
        megabytes = self._settings.histogram_megabytes or HISTOGRAM_MEGABYTES
        with self._lock:
            if n_bins not in self._binned:
                self._binned[n_bins] = BinnedRows(
                    self._encoded, n_bins, self._n_tasks, self._settings.seed, megabytes
                )
            return self._binned[n_bins]


def tree_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return one task per `rows_per_task` rows, capped at the shuffle partition count unless memory requires more."""
    capped_tasks = min(
        math.ceil(n_rows / rows_per_task), int(get_shuffle_partitions(spark))
    )
    return max(capped_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def _size_column(features: Sequence[str]) -> Column:
    return clip_lower(STUDENTS, 1) if STUDENTS in features else F.lit(1)


def _label_column() -> Column:
    return F.col("target").cast("double").alias("label")


def _compute_lift_encoding(
    train_df: DataFrame, category_col: str, expected_total: Column, mean_target: float
) -> DataFrame:
    lift = F.try_divide(
        F.sum("target") - expected_total, expected_total + SMOOTHING_ROWS * mean_target
    )
    return train_df.groupBy(category_col).agg(lift.alias("code"))


def _assemble_inputs(features: Sequence[str]) -> Column:
    """Build the feature array. The school becomes its lift-weighted size, an interaction shallow trees cannot learn.

    Spark splits at quantiles, which puts the few very large schools in one bin even though they account for most of
    the squared error. The interaction is therefore also included in log-scale buckets.
    """
    demand = (1 + F.col(code_of(SCHOOL))) * _size_column(features)
    encoded_cols = {
        SCHOOL: [demand, F.floor(F.log(SIZE_CLASS_RATIO, clip_lower(demand, 1)))],
        LABEL: [F.col(code_of(LABEL))],
    }
    feature_cols = [
        column
        for name in get_categorical_features(features)
        for column in encoded_cols[name]
    ]
    feature_cols += map(F.col, get_numeric_features(features))
    return F.array(
        *[F.coalesce(column.cast("double"), F.lit(0.0)) for column in feature_cols]
    )
