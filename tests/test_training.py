"""Tests for tree models, model selection, the model registry and the end-to-end pipeline."""

import json
import math
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from termcast import jobs
from termcast.models.base import NoExamplesError
from termcast.models.candidates import fit_candidates
from termcast.models.settings import (
    BOOSTING,
    FOREST,
    MODEL_TYPES,
    RIDGE_ONLY,
    TrainingSettings,
    TreeSettings,
)
from termcast.models.store import (
    ModelNotFoundError,
    ModelStore,
    load_holdout,
    load_model,
)
from termcast.models.trees import TreeTrainer, tree_task_count
from termcast.plans.end_to_end import DeliveryChangedError
from termcast.plans.training.examples import load_examples
from termcast.plans.training.selection import find_best_r2_index
from termcast.plans.training.tuning import SEARCH_SPACE
from termcast.schema import METRICS, MissingColumnsError
from termcast.sources.workspace import Workspace
from tests import brute_force
from tests.brute_force import Ridge
from tests.comparing import assert_same_rows
from tests.stopping import stopped_before_finishing
from tests.tables import to_csv, add_sequential_ids, read_records, make_term

# For testing the pipeline logic around tree models. Model quality is tested at the default size via `selected`.
SMALL_ENSEMBLE_SETTINGS = TrainingSettings.with_changes(
    {"forest": {"n_trees": 5}, "boosting": {"n_trees": 6}}
)


def get_metrics(row) -> dict:
    return {name: row[name] for name in METRICS}


@pytest.fixture(scope="module")
def selected(spark, small_data, tmp_path_factory):
    """Run model selection with default settings and return the workspace and the candidate comparison rows."""
    work = str(tmp_path_factory.mktemp("selected"))
    return Workspace(spark, small_data, work), sorted(
        jobs.train_select_model(spark, small_data, work).collect()
    )


@pytest.fixture(scope="module")
def split(spark, small_data):
    test_ids = [
        row.id
        for row in jobs.train_test_split(spark, small_data)
        .where("split = 'test'")
        .collect()
    ]
    examples = brute_force.examples(small_data)
    return examples.drop(test_ids), examples.loc[test_ids]


@pytest.fixture(scope="module")
def saved(spark, awkward_data, tmp_path_factory):
    """Return the training examples and a mapping from model type to (fitted model, saved path)."""
    examples = load_examples(Workspace(spark, awkward_data))
    models = {}
    for model in fit_candidates(examples, SMALL_ENSEMBLE_SETTINGS):
        path = str(tmp_path_factory.mktemp("saved") / "model")
        model.save(path)
        models[model.model_type] = model, path
    return examples, models


def test_every_candidate_beats_school_size_baseline(selected, split):
    _, comparison = selected
    train, test = split
    assert [row[:4] for row in comparison] == [
        (*item, len(train), len(test)) for item in enumerate(MODEL_TYPES, 1)
    ]
    assert (
        min(row.r2 for row in comparison)
        >= brute_force.compute_baseline_metrics(train, test)["r2"]
    )
    assert [row for row in comparison if row.is_best] == [
        max(comparison, key=lambda row: row.r2)
    ]
    for row, penalty in zip(comparison, (0, 1)):
        predicted = Ridge.fit(train, penalty).predict(test)
        assert get_metrics(row) == pytest.approx(
            brute_force.metrics(test.target, predicted)
        )


def test_registry_records_best_model(selected):
    workspace, comparison = selected
    (best,) = [row for row in comparison if row.is_best]
    (document,) = [
        json.loads(path.read_text())
        for path in Path(workspace.path("registry")).rglob("part-*.json")
    ]
    assert list(document)[:7] == [
        "model_name",
        "version",
        "description",
        "algorithms",
        "best_model",
        "metrics",
        "note",
    ]
    assert (document["version"], document["algorithms"]) == ("v1", list(MODEL_TYPES))
    assert (document["best_model"], document["metrics"]) == (
        best.model_type,
        get_metrics(best),
    )


def test_registry_report_reads_from_given_folder(spark, selected):
    workspace, comparison = selected
    (best,) = [row for row in comparison if row.is_best]
    (report,) = jobs.registry_report(
        spark, workspace.data_dir, folder=workspace.path("registry")
    ).collect()
    assert (report.best_model, report.mae, report.r2) == (
        best.model_type,
        round(best.mae, 2),
        round(best.r2, 3),
    )


def test_errors_by_segment(spark, small_data, split):
    train, test = split
    test = test.assign(prediction=Ridge.fit(train).predict(test))
    bands = ["under 50", "under 100", "under 200", "under 400", "400 or more"]
    sizes = pd.cut(
        test.total_students_in_school,
        [-math.inf, 50, 100, 200, 400, math.inf],
        right=False,
        labels=bands,
    )
    expected = {
        (dimension, segment): segment_pdf
        for dimension, labels in {
            "all": "all",
            "term_label": test.term_label,
            "school_size": sizes,
        }.items()
        for segment, segment_pdf in test.assign(segment=labels).groupby(
            "segment", observed=True
        )
    }
    result = {
        row[:2]: row
        for row in jobs.holdout_errors_by_segment(spark, small_data).collect()
    }
    assert result.keys() == expected.keys()
    for key, segment_pdf in expected.items():
        error = segment_pdf.prediction - segment_pdf.target
        assert result[key][2:5] == pytest.approx(
            (len(segment_pdf), error.mean(), error.abs().mean())
        )


def test_forecasts_beat_naive_last_term_baseline(spark, selected):
    workspace, _ = selected
    forecasts = (
        jobs.predict_next_term(spark, workspace.data_dir, workspace.work_dir)
        .toPandas()
        .set_index("school")
    )
    latest = brute_force.get_latest_terms(workspace.data_dir).set_index("school")
    assert forecasts.id.to_dict() == latest.id.to_dict()
    assert set(forecasts.model_type) == {ModelStore(workspace).current().best_model}
    updates = brute_force.table(workspace.data_dir, "term_updates").sort_values(
        ["sent_at", "update_id"]
    )
    next_term_updates = updates[
        updates.term_start_date
        == updates.school.map(latest.term_start_date + pd.DateOffset(months=3))
    ]
    actual = (
        next_term_updates.drop_duplicates("school", keep="last")
        .set_index("school")
        .enrollment_this_term
    )
    assert (forecasts.predicted_enrollment - actual).abs().mean() < (
        latest.enrollment_this_term - actual
    ).abs().mean()


def test_best_r2_index_prefers_first_on_ties_and_ranks_missing_last():
    assert (
        find_best_r2_index(
            [{"r2": value} for value in (None, math.nan, -3.0, -0.5, -0.5)]
        )
        == 3
    )
    assert find_best_r2_index([{"r2": None}, {"r2": None}]) == 0


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_reloaded_model_matches_original_and_handles_edge_cases(
    spark, saved, model_type
):
    examples, models = saved
    model, path = models[model_type]
    reloaded = load_model(spark, path)
    assert reloaded.model_type == model_type
    assert_same_rows(reloaded.predict(examples), model.predict(examples), tolerance=0)

    edge_cases_df = examples.limit(1).withColumns(
        {"school": F.lit("Unheard of"), "term_label": F.lit(None).cast("string")}
    )
    edge_cases_df = edge_cases_df.withColumn(
        "avg_remaining_credits", F.explode(F.lit([3.0, None, math.nan, math.inf]))
    )
    scored = reloaded.predict(
        edge_cases_df.withColumn("code", F.lit("the caller's own"))
    ).collect()
    assert [row.prediction is None for row in scored] == [False, True, True, True]
    assert scored[0].code == "the caller's own"
    with pytest.raises(MissingColumnsError, match="recent_trend"):
        reloaded.predict(examples.drop("recent_trend"))


@pytest.mark.parametrize("model_type", [FOREST, BOOSTING])
def test_scoring_jobs_are_consistent_for_tree_models(
    spark, awkward_data, saved, model_type
):
    _, path = saved[1][model_type]

    def run_job(job):
        return job(spark, awkward_data, model_path=path).toPandas()

    next_term = run_job(jobs.predict_next_term).set_index("school").predicted_enrollment
    first_steps = (
        run_job(jobs.recursive_forecast)
        .query("step == 1")
        .set_index("school")
        .prediction
    )
    np.testing.assert_allclose(first_steps, next_term[first_steps.index], atol=0.00501)
    assert run_job(jobs.credit_sweep).prediction.notna().all()
    importance = run_job(jobs.feature_importance)
    assert importance.mse_increase.max() > importance.base_mse.max() > 0


@pytest.mark.parametrize(
    "job", [jobs.predict_next_term, jobs.score_scenarios, jobs.stream_score_scenarios]
)
def test_missing_model_raises_model_not_found(spark, small_data, work, job):
    with pytest.raises(ModelNotFoundError, match="train one first"):
        job(spark, small_data, model_path=f"{work}/nothing")


def test_evaluation_without_model_and_training_without_examples_raise(spark, make_data):
    data_dir = make_data(terms_enrollment=add_sequential_ids([make_term("Alone", 0)]))
    with pytest.raises(ModelNotFoundError):
        jobs.evaluate_and_log(spark, data_dir, train_if_missing=False)
    with pytest.raises(NoExamplesError):
        jobs.train_select_model(spark, data_dir)


def test_boosting_shrinks_residual_by_learning_rate(spark):
    # Fit stumps to two additive effects: the first tree removes the larger, and later trees shrink the smaller.
    records = [
        make_term("A", 0, prev_term_enrollment=lag1, prev2_term_enrollment=lag2)
        | {"target": 100 * lag1 + 10 * lag2}
        for lag1 in (0, 1)
        for lag2 in (0, 1)
    ]
    examples = spark.createDataFrame(pd.DataFrame(add_sequential_ids(records)))
    model = TreeTrainer(examples).fit(
        TreeSettings(BOOSTING, n_trees=3, max_depth=1, learning_rate=0.1)
    )
    assert model.staged_rmse(examples) == pytest.approx([5.0, 4.5, 4.05])


def test_forest_is_independent_of_partitioning_and_row_order(saved):
    examples, models = saved
    shuffled_df = examples.repartition(5).sortWithinPartitions(F.desc("target"))
    refitted_model = TreeTrainer(shuffled_df, SMALL_ENSEMBLE_SETTINGS).fit(
        SMALL_ENSEMBLE_SETTINGS.forest
    )
    assert_same_rows(
        refitted_model.predict(examples), models[FOREST][0].predict(examples)
    )


@pytest.mark.parametrize("job", [jobs.random_forest_fit, jobs.gradient_boosting_fit])
def test_holdout_rows_do_not_leak_into_tree_training(
    spark, small_data, make_data, split, job
):
    train, test = split
    fitted = job(spark, small_data, settings=SMALL_ENSEMBLE_SETTINGS)
    assert {
        row.id
        for row in fitted.where("split = 'test' AND prediction IS NOT NULL").collect()
    } == set(test.index)
    modified_records = [
        row | {"total_students_in_school": 9999} if row["id"] in test.index else row
        for row in read_records(small_data, "terms_enrollment")
    ]
    refitted = job(
        spark,
        make_data(terms_enrollment=modified_records),
        settings=SMALL_ENSEMBLE_SETTINGS,
    ).where("split = 'train'")
    assert refitted.count() == len(train)
    assert_same_rows(refitted, fitted.where("split = 'train'"))


def test_learning_curve_final_rmse_matches_fitted_model(spark, small_data):
    curve = (
        jobs.boosting_learning_curve(
            spark, small_data, settings=SMALL_ENSEMBLE_SETTINGS
        )
        .toPandas()
        .sort_values("n_rounds")
    )
    fitted = jobs.gradient_boosting_fit(
        spark, small_data, settings=SMALL_ENSEMBLE_SETTINGS
    ).toPandas()
    rmse = ((fitted.prediction - fitted.target) ** 2).groupby(
        fitted.split
    ).mean() ** 0.5
    assert list(curve.n_rounds) == list(
        range(1, SMALL_ENSEMBLE_SETTINGS.boosting.n_trees + 1)
    )
    assert curve.train_rmse.is_monotonic_decreasing
    assert (curve.train_rmse.iloc[-1], curve.test_rmse.iloc[-1]) == pytest.approx(
        (rmse.train, rmse.test)
    )
    assert list(curve.index[curve.is_best]) == [curve.test_rmse.idxmin()]


@pytest.mark.parametrize(
    ("budget", "statuses"),
    [(0, ["finished", "out_of_time"]), (600, ["finished", "finished"])],
)
def test_tuning_respects_time_budget_and_registers_best_model(
    spark, small_data, work, budget, statuses
):
    search_space = [TreeSettings(FOREST, 5, 6), TreeSettings(BOOSTING, 2, 1, 0.3)]
    trials = sorted(
        jobs.tune_tree_models(
            spark, small_data, work, search_space=search_space, budget_seconds=budget
        ).collect()
    )
    assert [trial.status for trial in trials] == statuses
    (best,) = [trial for trial in trials if trial.is_best]
    assert best.valid_rmse == min(
        trial.valid_rmse for trial in trials if trial.status == "finished"
    )
    logged = jobs.evaluate_and_log(spark, small_data, work).first()
    assert (logged.model_type, logged.rmse) == (
        best.model_type,
        pytest.approx(best.test_rmse),
    )


def test_tuning_does_not_promote_worse_model(spark, selected):
    workspace, _ = selected
    registered = ModelStore(workspace).current()
    stump = TreeSettings(FOREST, 1, 1)
    (trial,) = jobs.tune_tree_models(
        spark, workspace.data_dir, workspace.work_dir, search_space=[stump]
    ).collect()
    assert (
        trial.is_best
        and not trial.promoted
        and ModelStore(workspace).current() == registered
    )

    refitted = jobs.random_forest_fit(
        spark, workspace.data_dir, settings=TrainingSettings(forest=stump)
    ).toPandas()
    holdout = refitted[refitted.split == "test"]
    assert trial.test_rmse == pytest.approx(
        brute_force.metrics(holdout.target, holdout.prediction)["rmse"]
    )


def test_search_space_includes_default_and_larger_candidates():
    for default in (TrainingSettings().forest, TrainingSettings().boosting):
        candidates = [
            candidate
            for candidate in SEARCH_SPACE
            if candidate.model_type == default.model_type
        ]
        assert default in candidates and default.max_bins == 256
        assert max(candidate.n_trees for candidate in candidates) > default.n_trees
        assert max(candidate.max_depth for candidate in candidates) > default.max_depth


def test_tree_task_count_scales_with_row_count_and_shuffle_partitions(spark, configure):
    assert [
        tree_task_count(spark, n_rows, 1000) for n_rows in (10, 5000, 10**6, 10**9)
    ] == [1, 5, 8, 1000]
    configure({"spark.sql.shuffle.partitions": "4000"})
    assert tree_task_count(spark, 10**9, 1000) == 4000


def test_trial_exceeding_time_budget_is_cancelled(spark, small_data):
    search_space = [TreeSettings(FOREST, 1, 2), TreeSettings(BOOSTING, 5000, 3, 0.1)]
    trials = jobs.tune_tree_models(
        spark, small_data, search_space=search_space, budget_seconds=10
    ).collect()
    assert [trial.status for trial in trials] == ["finished", "out_of_time"]


def test_forecasting_trains_missing_model_and_returns_null_for_incomplete_rows(
    spark, awkward_data
):
    forecasts = (
        jobs.predict_next_term(spark, awkward_data, settings=RIDGE_ONLY)
        .toPandas()
        .set_index("id")
    )
    latest = brute_force.get_latest_terms(awkward_data).set_index("id")
    is_complete = np.isfinite(latest[brute_force.NUMERIC]).all(axis=1)
    assert forecasts.predicted_enrollment.notna().to_dict() == is_complete.to_dict()


def test_evaluation_reproduces_training_metrics_after_upsert(spark, awkward_data, work):
    workspace = Workspace(spark, awkward_data, work)
    trained = jobs.train_select_model(
        spark, awkward_data, work, settings=RIDGE_ONLY, version="v7"
    ).first()
    jobs.upsert_terms(spark, awkward_data, work)
    logged = jobs.evaluate_and_log(spark, awkward_data, work)
    row = logged.first()
    history = workspace.source("model_history")
    assert (row.id, row.model_version, row.n_test) == (
        history.count() + 1,
        "v7",
        trained.n_test,
    )
    assert get_metrics(row) == get_metrics(trained)
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row.training_date)
    assert load_holdout(spark, row.model_path).count() == row.n_test
    assert_same_rows(workspace.history.read(), history.union(logged.drop("n_test")))


def test_challenger_is_promoted_only_if_r2_improves(spark, any_data, work):
    examples = brute_force.examples(any_data)
    latest_year = examples.academic_year.max()
    test = examples[examples.academic_year == latest_year]
    champion, challenger = sorted(
        jobs.retrain_and_promote(spark, any_data, work).collect()
    )
    last_id = max(row["id"] for row in read_records(any_data, "model_history"))
    for row, cutoff, history_id in (
        (champion, latest_year - 1, last_id + 1),
        (challenger, latest_year, last_id + 2),
    ):
        train = examples[examples.academic_year < cutoff]
        assert (row.history_id, row.n_train, row.n_test) == (
            history_id,
            len(train),
            len(test),
        )
        assert get_metrics(row) == pytest.approx(
            brute_force.metrics(test.target, Ridge.fit(train).predict(test))
        )
    assert (champion.is_current, challenger.is_current) == (
        challenger.r2 <= champion.r2,
        challenger.r2 > champion.r2,
    )
    assert ModelStore(Workspace(spark, any_data, work)).current().version == (
        "v2" if challenger.is_current else "v1"
    )
    assert sorted(path.parts[-3] for path in Path(work).rglob("model.json")) == [
        "v1",
        "v2",
    ]


def test_interrupted_promotion_keeps_previous_model(spark, awkward_data, work):
    previous = jobs.train_select_model(
        spark, awkward_data, work, settings=RIDGE_ONLY
    ).first()
    with stopped_before_finishing("registry"):
        jobs.train_select_model(
            spark,
            awkward_data,
            work,
            settings=replace(RIDGE_ONLY, seed=1),
            version="v2",
        )
    logged = jobs.evaluate_and_log(spark, awkward_data, work).first()
    assert (logged.model_version, get_metrics(logged)) == ("v1", get_metrics(previous))


def test_restarted_run_logs_its_own_model_after_another_is_promoted(
    spark, awkward_data, work
):
    with stopped_before_finishing("model_history"):
        jobs.full_run(spark, awkward_data, work, settings=RIDGE_ONLY)
    original_entry = ModelStore(Workspace(spark, awkward_data, work)).current()
    jobs.train_select_model(
        spark,
        awkward_data,
        work,
        settings=replace(RIDGE_ONLY, test_share=0.5),
        version="other",
    )
    row = jobs.full_run(spark, awkward_data, work, settings=RIDGE_ONLY).first()
    assert (
        row.n_test == math.ceil(row.n_examples / 5)
        and get_metrics(row) == original_entry.metrics.asDict()
    )


def test_second_delivery_loads_once_and_rejects_reused_run_id(
    spark, make_data, tmp_path, work
):
    data_dir, inbox = make_data(), tmp_path / "inbox"
    inbox.mkdir()

    def run_pipeline(**options):
        return jobs.full_run(
            spark, data_dir, work, folder=str(inbox), settings=RIDGE_ONLY, **options
        ).first()

    (inbox / "first file.csv").write_text(
        to_csv([make_term("A", number, number) for number in range(9)])
    )
    assert run_pipeline(run_id="july").rows_loaded == 9
    (inbox / "another.csv").write_text(
        to_csv([make_term("B", number, number) for number in range(4)])
    )
    with pytest.raises(DeliveryChangedError, match="july"):
        run_pipeline(run_id="july")
    second_run = run_pipeline()
    assert (second_run.rows_loaded, second_run.table_rows, second_run.history_id) == (
        4,
        13,
        2,
    ) and run_pipeline() == second_run
