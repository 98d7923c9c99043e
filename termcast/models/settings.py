"""Candidate model types and their hyperparameters."""

from dataclasses import dataclass, replace

from termcast.operators.features import feature_list
from termcast.operators.splitting import SEED, TEST_FRACTION
from termcast.schema import FEATURES

LINEAR = "Linear Regression"
RIDGE = "Ridge Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"

# In order of preference: ties in model selection go to the earlier, simpler model.
MODEL_TYPES = (LINEAR, RIDGE, FOREST, BOOSTING)


@dataclass(frozen=True)
class TreeSettings:
    model_type: str
    n_trees: int
    max_depth: int
    learning_rate: float | None = None
    max_bins: int = 256

    def __post_init__(self):
        if self.model_type != (FOREST if self.learning_rate is None else BOOSTING):
            raise ValueError(
                f"Expected {FOREST} without a learning rate or {BOOSTING} with one, got {self}"
            )
        rate = 1 if self.learning_rate is None else self.learning_rate
        if (
            self.n_trees < 1
            or self.max_depth < 0
            or self.max_bins < 2
            or not 0 < rate <= 2
        ):
            raise ValueError(
                f"Expected at least 1 tree, depth 0 and 2 bins, and a rate in (0, 2], got {self}"
            )

    def extends(self, other: "TreeSettings") -> bool:
        """Return whether both are forests with equal `max_bins` and this one is at least as large and deep as `other`."""
        is_compatible = (
            self.model_type == other.model_type == FOREST
            and self.max_bins == other.max_bins
        )
        return (
            is_compatible
            and self.n_trees >= other.n_trees
            and self.max_depth >= other.max_depth
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration, including cluster resource settings for tree models.

    `rows_per_task` controls the parallelism of tree training, and `histogram_megabytes` limits how many nodes a task
    processes at a time.
    """

    model_types: tuple[str, ...] = MODEL_TYPES
    features: tuple[str, ...] = FEATURES
    test_share: float = TEST_FRACTION
    seed: int = SEED
    ridge_penalty: float = 1.0
    forest: TreeSettings = TreeSettings(FOREST, n_trees=100, max_depth=10)
    boosting: TreeSettings = TreeSettings(
        BOOSTING, n_trees=100, max_depth=3, learning_rate=0.1
    )
    rows_per_task: int = 125_000
    histogram_megabytes: int | None = None

    def __post_init__(self):
        object.__setattr__(self, "features", feature_list(self.features))
        if not self.model_types or not set(self.model_types) <= set(MODEL_TYPES):
            raise ValueError(
                f"Choose model types from {MODEL_TYPES}, got {self.model_types}"
            )

    @classmethod
    def with_changes(cls, overrides: dict) -> "TrainingSettings":
        """Return the default settings with `overrides` applied, e.g. {"seed": 7, "forest": {"max_depth": 12}}."""
        tree_settings = {
            name: replace(getattr(cls, name), **overrides.get(name, {}))
            for name in ("forest", "boosting")
        }
        return cls(**(overrides | tree_settings))


DEFAULT_SETTINGS = TrainingSettings()
RIDGE_ONLY = TrainingSettings(model_types=(RIDGE,))
