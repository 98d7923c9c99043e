"""Term close pipeline: upsert the update feed, train a model and log next-term forecasts."""

import re
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.calendar import MONTHS_PER_TERM
from termcast.models.candidates import fit_candidates
from termcast.models.settings import DEFAULT_SETTINGS, RIDGE, TrainingSettings
from termcast.models.store import ModelStore, load_model
from termcast.operators.features import (
    build_training_examples,
    has_finite_numeric_features,
)
from termcast.operators.ordered import with_global_row_number
from termcast.plans.ingest.maintenance import upsert_term_updates
from termcast.schema import DATE, FORECAST_SCHEMA, SCHOOL
from termcast.sources.scratch import leaves_no_scratch, materialize
from termcast.sources.workspace import Workspace


@leaves_no_scratch
def issue_term_forecasts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    term_start: str = "2026-10-01",
    issued_at: str = "2026-12-31 23:59:59",
    model_type: str = RIDGE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the update feed, train on data through the closing term, and log each school's next-term forecast.

    A school gets a forecast if its row for `term_start` has all numeric features. Returns the forecasts appended to
    `forecast_log`. Each step is idempotent per term, issue time and model type, so a restart runs only the
    unfinished steps. Pass a later `issued_at` to reissue.
    """
    closing_term = date.fromisoformat(term_start)
    issue_time = datetime.fromisoformat(issued_at)
    settings = replace(settings, model_types=(model_type,))
    run_tag = re.sub(r"\W+", "-", f"{closing_term} {model_type} {issue_time}")
    workspace = Workspace(spark, data_dir, work_dir)
    if not workspace.terms.has(run_tag):
        upsert_term_updates(workspace, run_tag)
    terms = workspace.terms.written(run_tag).filter(F.col(DATE) <= closing_term)

    def train_and_save(path: str) -> dict:
        examples = materialize(build_training_examples(terms, settings.features))
        fit_candidates(examples, settings)[0].save(path)
        return {"n_train": examples.count()}

    model_path, report = ModelStore(workspace).train_once(
        "issued", run_tag, train_and_save
    )
    complete_rows = terms.filter(
        (F.col(DATE) == closing_term) & has_finite_numeric_features(settings.features)
    )
    scored = (
        load_model(spark, model_path)
        .predict(complete_rows, "raw_prediction")
        .select(SCHOOL, "raw_prediction")
    )
    scored = workspace.table("issued_predictions").append(scored, run_tag)

    forecast_log = workspace.forecast_log
    forecast_log.create_if_absent()
    max_id = forecast_log.read().agg(F.max("forecast_id")).first()[0] or 0
    forecast_cols = {
        "issued_at": F.lit(str(issue_time)).cast("timestamp_ntz"),
        "history_id": F.lit(None).cast("bigint"),
        "model_type": F.lit(model_type),
        "target_date": F.add_months(F.lit(closing_term), MONTHS_PER_TERM),
        "predicted_enrollment": F.bround("raw_prediction", 2),
    }
    entries = with_global_row_number(
        scored, [SCHOOL], "forecast_id", start=max_id + 1
    ).withColumns(forecast_cols)
    appended = forecast_log.append(
        entries.select(*FORECAST_SCHEMA.names), run_tag
    ).join(scored, SCHOOL)
    n_train = F.lit(report["n_train"]).cast("bigint").alias("n_train")
    id_cols = ("forecast_id", "issued_at", "model_type", SCHOOL, "target_date")
    return appended.select(*id_cols, n_train, "raw_prediction", "predicted_enrollment")
