"""Evaluation of a saved model on the current data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.metrics import regression_metrics
from termcast.models.store import DEFAULT_VERSION, ModelStore
from termcast.operators.features import build_training_examples
from termcast.operators.keyed import get_max_id, with_sequential_ids
from termcast.operators.splitting import with_split
from termcast.plans.scoring.model_choice import (
    load_saved_model,
    load_model_or_fit_ridge,
)
from termcast.plans.training.examples import load_examples
from termcast.runtime import run_concurrently, create_small_dataframe
from termcast.schema import FEATURES, METRICS, TERM_COLUMNS
from termcast.sources.scratch import leaves_no_scratch, materialize
from termcast.sources.workspace import Workspace

_REPORT_SCHEMA = (
    "scope string, model_version string, model_type string, n bigint, "
    "mae double, rmse double, r2 double, mape double, history_id bigint"
)


@leaves_no_scratch
def evaluate_on_current_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_path: str | None = None,
    version: str = DEFAULT_VERSION,
    only_test_share: bool = False,
) -> DataFrame:
    """Evaluate a saved model on the stored terms plus the update feed, and log its metrics on new examples.

    An example's scope is 'known' if the stored table alone produces it with the same target, and 'new' otherwise;
    'all' covers both. The model is never refitted and is logged to the history under `version`. With
    `only_test_share`, only the deterministic 20% random test split of the current examples is evaluated.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    saved_model = load_saved_model(workspace, model_path)
    features = saved_model.features if saved_model else FEATURES
    known_examples = load_examples(workspace, features)
    model, examples = run_concurrently(
        spark,
        lambda: saved_model or load_model_or_fit_ridge(workspace, None, known_examples),
        lambda: materialize(
            build_training_examples(_union_terms_and_updates(workspace), features)
        ),
    )
    if only_test_share:
        examples = with_split(examples).filter(F.col("split") == "test")
    tagged = examples.join(
        known_examples.select("id", "target", F.lit("known").alias("scope")),
        ["id", "target"],
        "left",
    )
    scopes = F.explode(F.array(F.coalesce("scope", F.lit("new")), F.lit("all")))
    by_scope = model.predict(tagged).withColumn("scope", scopes).groupBy("scope")
    metrics = {
        row.scope: row.asDict()
        for row in by_scope.agg(
            F.count("*").alias("n"), *regression_metrics()
        ).collect()
    }

    defaults = {
        "model_version": version,
        "model_type": model.model_type,
        "n": 0,
        **dict.fromkeys(METRICS),
    }
    report = {
        scope: defaults | metrics.get(scope, {"scope": scope})
        for scope in ("known", "new", "all")
    }
    history_entry = ModelStore(workspace).log(
        model.path, version, model.model_type, report["new"]
    )
    report["new"]["history_id"] = history_entry.first().id
    return create_small_dataframe(spark, list(report.values()), _REPORT_SCHEMA)


def _union_terms_and_updates(workspace: Workspace) -> DataFrame:
    """Union the stored rows with the distinct updates, continuing the id sequence. Duplicate term keys are kept."""
    terms = workspace.terms.read()
    updates = materialize(
        workspace.source("term_updates").select("update_id", *TERM_COLUMNS).distinct()
    )
    updates_with_ids = with_sequential_ids(
        updates, ["update_id"], after=get_max_id(terms)
    ).drop("update_id")
    return terms.unionByName(materialize(updates_with_ids), allowMissingColumns=True)
