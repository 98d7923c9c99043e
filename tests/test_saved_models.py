"""Tests for feature lists and for the jobs that apply a saved model to other tables."""

import math
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from termcast import jobs
from termcast.models.candidates import fit_candidates
from termcast.models.settings import TrainingSettings
from termcast.models.store import ModelNotFoundError, ModelStore
from termcast.plans.training.examples import load_examples
from termcast.plans.training.feature_lists import FEATURE_LISTS
from termcast.schema import ENROLLMENT, METRICS, MissingColumnsError
from termcast.sources.workspace import Workspace
from tests import brute_force
from tests.brute_force import NUMERIC, Ridge
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import stopped_before_finishing
from tests.tables import add_sequential_ids, read_records, make_term


def assert_metrics(row, model: Ridge, examples) -> None:
    assert {name: row[name] for name in METRICS} == pytest.approx(
        brute_force.metrics(examples.target, model.predict(examples))
    )


def test_feature_list_metrics_match_numpy_ridge(spark, small_data):
    examples = brute_force.examples(small_data).dropna(
        subset=[ENROLLMENT, "academic_year"]
    )
    is_latest = examples.academic_year == examples.academic_year.max()
    results = {
        row.feature_list: row
        for row in jobs.compare_feature_lists(spark, small_data).collect()
    }
    assert [results[name].n_features for name in FEATURE_LISTS] == [11, 12, 10, 9, 8]
    for name, features in FEATURE_LISTS.items():
        assert (results[name].n_train, results[name].n_test) == (
            (~is_latest).sum(),
            is_latest.sum(),
        )
        assert_metrics(
            results[name],
            Ridge.fit(examples[~is_latest], 1.0, features),
            examples[is_latest],
        )
    assert [row for row in results.values() if row.is_best] == [
        max(results.values(), key=lambda row: row.r2)
    ]


@pytest.mark.parametrize("features", [(ENROLLMENT,), ("school",)])
def test_reloaded_models_require_only_their_training_features(
    spark, awkward_data, features
):
    workspace = Workspace(spark, awkward_data)
    settings = TrainingSettings.with_changes(
        {"forest": {"n_trees": 2, "max_depth": 2}, "boosting": {"n_trees": 2}}
    )
    examples_df = load_examples(workspace, features)
    for model in fit_candidates(examples_df, replace(settings, features=features)):
        reloaded = ModelStore(workspace).save_and_reload(model, "narrow")
        assert reloaded.features == features
        expected = model.predict(examples_df).select("id", "prediction")
        assert_same_rows(
            reloaded.predict(examples_df.select("id", *features)).drop(*features),
            expected,
        )


def test_leaky_and_unknown_features_are_rejected(spark, small_data):
    with pytest.raises(ValueError, match="leak.*num_ge"):
        jobs.compare_feature_lists(
            spark, small_data, lists={"cheating": ["school", "num_ge"]}
        )
    with pytest.raises(MissingColumnsError, match="weather"):
        jobs.compare_feature_lists(
            spark, small_data, lists={"hopeful": ["school", "weather"]}
        )


def test_feature_table_is_scored_with_input_rows_preserved(spark, awkward_data, work):
    updates = brute_force.table(awkward_data, "term_updates").sort_values("update_id")
    scored = (
        jobs.score_feature_table(spark, awkward_data, work)
        .toPandas()
        .sort_values("update_id")
    )
    assert list(scored.update_id) == list(updates.update_id)
    expected = Ridge.fit(brute_force.examples(awkward_data)).predict(updates)
    np.testing.assert_allclose(scored.raw_prediction, expected, atol=1e-7)
    np.testing.assert_allclose(
        scored.predicted_enrollment, scored.raw_prediction.round(2)
    )
    workspace = Workspace(spark, awkward_data, work)
    written_df = (
        workspace.table("scored_features")
        .read()
        .drop("raw_prediction", "predicted_enrollment")
    )
    assert_same_rows(written_df, workspace.source("term_updates"))


@pytest.mark.parametrize(
    "job", [jobs.score_feature_table, jobs.evaluate_on_current_table]
)
def test_missing_model_raises_model_not_found(spark, small_data, work, job):
    with pytest.raises(ModelNotFoundError):
        job(spark, small_data, model_path=f"{work}/nothing")


def test_evaluation_separates_known_and_new_examples_and_logs_only_new(
    spark, awkward_data, make_data, work
):
    stored_terms = read_records(awkward_data, "terms_enrollment")
    updates = sorted(
        {
            row["update_id"]: row for row in read_records(awkward_data, "term_updates")
        }.items()
    )
    appended_terms = [
        row | {"id": row_id}
        for row_id, (_, row) in enumerate(
            updates, max(row["id"] for row in stored_terms) + 1
        )
    ]
    training_examples, current_examples = map(
        brute_force.examples,
        (awkward_data, make_data(terms_enrollment=stored_terms + appended_terms)),
    )
    is_known = current_examples.target == training_examples.target.reindex(
        current_examples.index
    )

    rows = jobs.evaluate_on_current_table(spark, awkward_data, work).collect()
    scopes = {
        "known": current_examples[is_known],
        "new": current_examples[~is_known],
        "all": current_examples,
    }
    for row, (scope, scope_examples) in zip(rows, scopes.items(), strict=True):
        assert (row.scope, row.n) == (scope, len(scope_examples))
        assert_metrics(row, Ridge.fit(training_examples), scope_examples)
    history_entry = max(Workspace(spark, awkward_data, work).history.read().collect())
    assert [row.history_id for row in rows] == [
        None,
        history_entry.id,
        None,
    ] and history_entry.mae == rows[1].mae

    test_metrics_df = jobs.evaluate_on_current_table(
        spark, awkward_data, model_path=history_entry.model_path, only_test_share=True
    )
    assert test_metrics_df.where("scope = 'all'").first().n == math.ceil(
        len(current_examples) / 5
    )


def test_new_scope_is_empty_without_updates(spark, make_data):
    data_dir = make_data(
        terms_enrollment=add_sequential_ids(
            [make_term("A", term_index, term_index) for term_index in range(3)]
        ),
        term_updates=[],
    )
    new_scope = (
        jobs.evaluate_on_current_table(spark, data_dir).where("scope = 'new'").first()
    )
    assert (new_scope.n, new_scope.mae, new_scope.history_id) == (0, None, 1)


def test_term_forecasts_are_issued_exactly_once_across_failures(
    spark, small_data, make_data, work
):
    for table in ("terms_enrollment", "issued_predictions", "forecast_log"):
        with stopped_before_finishing(table):
            jobs.issue_term_forecasts(spark, small_data, work)
    result_df = jobs.issue_term_forecasts(spark, small_data, work)
    assert_same_rows(jobs.issue_term_forecasts(spark, small_data, work), result_df)

    closing_term_start = date(2026, 10, 1)
    initial_log = read_records(small_data, "forecast_log")
    merged_terms = [
        row
        for row in run_reference_sql("upsert_terms", small_data).to_pylist()
        if row["term_start_date"] <= closing_term_start
    ]
    data_dir = make_data(terms_enrollment=merged_terms)
    examples = brute_force.examples(data_dir)
    latest_terms = brute_force.table(data_dir).sort_values("school")
    latest_terms = latest_terms[
        (latest_terms.term_start_date.dt.date == closing_term_start)
        & np.isfinite(latest_terms[NUMERIC]).all(axis=1)
    ]
    forecasts = sorted(result_df.collect())
    first_id = max(row["forecast_id"] for row in initial_log) + 1
    assert (
        [(row.forecast_id, row.school) for row in forecasts]
        == list(enumerate(latest_terms.school, first_id))
        != []
    )
    np.testing.assert_allclose(
        [row.raw_prediction for row in forecasts],
        Ridge.fit(examples).predict(latest_terms),
        atol=1e-7,
    )
    forecast_metadata = {
        (row.issued_at, row.target_date, row.n_train) for row in forecasts
    }
    assert forecast_metadata == {
        (datetime(2026, 12, 31, 23, 59, 59), date(2027, 1, 1), len(examples))
    }
    workspace = Workspace(spark, small_data, work)
    assert (workspace.forecast_log.read().count(), workspace.terms.version()) == (
        len(initial_log) + len(forecasts),
        1,
    )
