"""Model persistence, the registry that tracks the current model, and the evaluation history."""

import json
from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from termcast.models.base import DESCRIPTION_FILE, Model, read_encodings
from termcast.models.ensembles import read_spark_ml_trees, read_trees
from termcast.models.linear import LinearModel
from termcast.models.settings import BOOSTING, FOREST
from termcast.models.trees import ENSEMBLE_FOLDER, TreeModel
from termcast.operators.keyed import get_max_id
from termcast.runtime import create_small_dataframe
from termcast.schema import HISTORY_SCHEMA, METRICS, REGISTRY_SCHEMA
from termcast.sources import files
from termcast.sources.table import Table
from termcast.sources.workspace import Workspace

MODEL_NAME = "next-term-enrollment"
DESCRIPTION = "Forecasts how many of a school's students will take the course in the following term"
DEFAULT_VERSION = "v1"
HOLDOUT_FOLDER = "holdout"
REPORT_FILE = "training_report.json"

_ENTRY_SCHEMA = StructType([*REGISTRY_SCHEMA, StructField("model_path", StringType())])


class ModelNotFoundError(FileNotFoundError):
    """Raised when an expected saved model does not exist."""


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model of any of the four model types."""
    if not files.exists(spark, f"{path}/{DESCRIPTION_FILE}"):
        raise ModelNotFoundError(
            f"No saved model at {path}; train one first, for example with train_select_model"
        )
    metadata = json.loads(files.read_text(spark, f"{path}/{DESCRIPTION_FILE}"))
    model_type = metadata["model_type"]
    features = tuple(metadata["features"])
    common_args = spark, model_type, features, read_encodings(spark, path, features)
    if model_type not in (FOREST, BOOSTING):
        return LinearModel(
            *common_args, metadata["intercept"], metadata["weights"], path=path
        )
    ensemble_dir = f"{path}/{ENSEMBLE_FOLDER}"
    if "n_ensembles" not in metadata:
        return TreeModel(*common_args, read_trees(spark, ensemble_dir), path=path)
    ensembles = [
        read_spark_ml_trees(spark, f"{ensemble_dir}/{index}")
        for index in range(metadata["n_ensembles"])
    ]
    return TreeModel(
        *common_args, [tree for ensemble in ensembles for tree in ensemble], path=path
    )


def save_holdout(holdout_df: DataFrame, path: str) -> DataFrame:
    """Write the holdout set to the model directory and return it reloaded from there."""
    holdout_df.write.parquet(f"{path}/{HOLDOUT_FOLDER}")
    return load_holdout(holdout_df.sparkSession, path)


def load_holdout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{HOLDOUT_FOLDER}")


class ModelStore:
    """Storage and registry for a workspace's models.

    Saved models are immutable. A model is promoted by atomically replacing the registry entry, which holds its
    path, so the registry is always consistent with the model it points to.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._spark = workspace.spark
        path = workspace.path("registry")
        options = {"ignoreNullFields": "false"}
        self.registry = Table(
            self._spark, path, _ENTRY_SCHEMA, file_format="json", options=options
        )

    def new_path(self, version: str) -> str:
        """Reserve the next numbered directory for a model of this version."""
        version_dir = self._workspace.path(f"models/{version}")
        existing_ids = [
            int(name)
            for name in files.list_names(self._spark, version_dir)
            if name.isdigit()
        ]
        path = f"{version_dir}/{max(existing_ids, default=0) + 1:04d}"
        files.make_folder(self._spark, path)
        return path

    def train_once(
        self, version: str, tag: str | None, train_fn: Callable[[str], dict]
    ) -> tuple[str, dict]:
        """Call `train_fn` to write a model to a directory, and return the model path and the training report.

        Tagged runs are idempotent: the path is derived from the tag, and the staging directory is renamed to it only
        once complete. A restarted job therefore reuses the saved model instead of retraining.
        """
        if tag is None:
            path = self.new_path(version)
            return path, train_fn(path)
        path = self._workspace.path(f"models/{version}/{tag}")
        if not files.exists(self._spark, path):
            staging_path = self._workspace.path(f"models/{version}/draft-{uuid4().hex}")
            files.write_text(
                self._spark,
                f"{staging_path}/{REPORT_FILE}",
                json.dumps(train_fn(staging_path), indent=2),
            )
            files.rename(self._spark, staging_path, path)
        return path, json.loads(files.read_text(self._spark, f"{path}/{REPORT_FILE}"))

    def save_and_reload(self, model: Model, version: str) -> Model:
        """Save a model without registering it, and return a reloaded copy that depends only on the saved files."""
        path = self.new_path(version)
        model.save(path)
        return load_model(self._spark, path)

    def promote(
        self,
        path: str,
        version: str,
        model_type: str,
        metrics: dict,
        candidates: list[str],
        tag: str | None = None,
    ) -> None:
        """Register the model saved at `path` as current. `candidates` are the algorithms it was selected from."""
        entry = {
            "model_name": MODEL_NAME,
            "version": version,
            "description": DESCRIPTION,
            "algorithms": candidates,
            "best_model": model_type,
            "metrics": {name: metrics[name] for name in METRICS},
            "note": f"Metrics are those of {metrics['n_test']} examples that the model did not learn from",
            "model_path": path,
        }
        self.registry.replace(
            create_small_dataframe(self._spark, [entry], _ENTRY_SCHEMA), tag
        )

    def current(self) -> Row:
        """Return the registry entry for the current model."""
        if not self.registry.exists():
            raise ModelNotFoundError(
                f"No model is registered in {self._workspace.work_dir}; train one first"
            )
        return self.registry.read().first()

    def log(
        self,
        path: str,
        version: str,
        model_type: str,
        metrics: dict,
        tag: str | None = None,
    ) -> DataFrame:
        """Append an evaluation to the metric history and return the new row."""
        history = self._workspace.history
        history.create_if_absent()
        entry = {
            "id": get_max_id(history.read()) + 1,
            "model_version": version,
            "model_type": model_type,
            "training_date": datetime.now().isoformat(" ", "seconds"),
            **{name: metrics[name] for name in METRICS},
            "model_path": path,
        }
        return history.append(
            create_small_dataframe(self._spark, [entry], HISTORY_SCHEMA), tag
        )
