"""Model resolution and loading for scoring jobs."""

from pyspark.sql import DataFrame

from termcast.models.base import Model
from termcast.models.candidates import fit_candidates
from termcast.models.settings import RIDGE_ONLY
from termcast.models.store import ModelStore, load_model
from termcast.plans.training.examples import load_examples
from termcast.sources.workspace import Workspace


def load_saved_model(workspace: Workspace, model_path: str | None) -> Model | None:
    """Load the model at `model_path`, which must exist. Without a path, return the registered model or None."""
    store = ModelStore(workspace)
    if model_path is None and not store.registry.exists():
        return None
    return load_model(workspace.spark, model_path or store.current().model_path)


def load_model_or_fit_ridge(
    workspace: Workspace, model_path: str | None, examples: DataFrame | None = None
) -> Model:
    """Return the model from `load_saved_model`, or fit and save a ridge model on all examples if there is none."""
    model = load_saved_model(workspace, model_path)
    if model is not None:
        return model
    (ridge,) = fit_candidates(
        load_examples(workspace) if examples is None else examples, RIDGE_ONLY
    )
    return ModelStore(workspace).save_and_reload(ridge, "ridge")
