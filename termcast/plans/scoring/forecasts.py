"""Next-term and multi-step forecasts from each school's latest stored row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.calendar import MONTHS_PER_TERM, TERM_LABELS, next_term_label
from termcast.functions.values import map_values
from termcast.models.settings import DEFAULT_SETTINGS, TrainingSettings
from termcast.operators.features import has_finite_numeric_features, get_latest_terms
from termcast.plans.scoring.model_choice import (
    load_saved_model,
    load_model_or_fit_ridge,
)
from termcast.plans.training.examples import load_examples
from termcast.plans.training.selection import select_model
from termcast.runtime import run_concurrently
from termcast.schema import CREDITS, DATE, ENROLLMENT, LABEL, LAG1, LAG2, SCHOOL, TREND
from termcast.sources.scratch import leaves_no_scratch, materialize
from termcast.sources.workspace import Workspace


@leaves_no_scratch
def predict_next_term(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_path: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each school's enrollment for the term after its latest one and write it to `next_term_forecasts`.

    If there is no saved model, the candidates are trained with `settings` and the best is used. A school whose
    latest row is missing a numeric feature gets a null forecast.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    model = load_saved_model(workspace, model_path)
    if model is None:
        # Run concurrently: selecting the latest rows needs no model, and training leaves cores idle between steps.
        _, latest_terms = run_concurrently(
            spark,
            lambda: select_model(
                workspace, load_examples(workspace, settings.features), settings
            ),
            lambda: materialize(
                get_latest_terms(workspace.terms.read(), settings.features)
            ),
        )
        model = load_saved_model(workspace, None)
    else:
        latest_terms = get_latest_terms(workspace.terms.read(), model.features)
    forecasts = model.predict(latest_terms).select(
        SCHOOL,
        "id",
        DATE,
        F.lit(model.model_type).alias("model_type"),
        F.bround("prediction", 2).alias("predicted_enrollment"),
    )
    return workspace.table("next_term_forecasts").replace(forecasts)


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_path: str | None = None,
    steps: int = len(TERM_LABELS),
) -> DataFrame:
    """Forecast `steps` terms ahead, feeding each prediction back as the enrollment input for the next step.

    Each step advances the term label, shifts the lags and sets credits to the mean for that label, holding school
    size constant. Schools whose latest row is incomplete or has an unknown label are skipped.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    examples = load_examples(workspace)
    model = load_model_or_fit_ridge(workspace, model_path, examples)
    has_valid_label = F.col(LABEL).isin(*TERM_LABELS)
    avg_credits_by_label = dict(
        examples.filter(has_valid_label).groupBy(LABEL).agg(F.avg(CREDITS)).collect()
    )

    is_complete = (
        has_finite_numeric_features(model.features) & F.col(ENROLLMENT).isNotNull()
    )
    state = model.encode(
        get_latest_terms(workspace.terms.read(), model.features).filter(
            has_valid_label & is_complete
        ),
        [SCHOOL],
    )
    prediction_cols = [f"prediction{step + 1}" for step in range(steps)]
    for prediction_col in prediction_cols:
        state = model.predict_encoded(
            model.encode(state, [LABEL]), prediction_col
        ).withColumns(
            {
                LABEL: next_term_label(LABEL),
                CREDITS: F.coalesce(
                    map_values(next_term_label(LABEL), avg_credits_by_label), CREDITS
                ),
                LAG2: F.col(LAG1),
                LAG1: F.col(ENROLLMENT),
                TREND: F.col(ENROLLMENT).cast("double") - F.col(LAG1),
                ENROLLMENT: F.col(prediction_col),
            }
        )
    step = F.col("index") + 1
    return state.select(
        SCHOOL,
        DATE,
        F.posexplode(F.array(*prediction_cols)).alias("index", "prediction"),
    ).select(
        SCHOOL,
        step.alias("step"),
        F.add_months(DATE, step * MONTHS_PER_TERM).alias("target_date"),
        "prediction",
    )
