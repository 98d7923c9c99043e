"""Test least squares, ridge regression and the jobs built on them against a NumPy fit on the full design matrix."""

import numpy as np
import pandas as pd
import pytest

from termcast import jobs
from termcast.models import offsets
from termcast.models.linear import fit_linear
from termcast.schema import FEATURES, METRICS, POPULATIONS
from termcast.sources.scratch import materialize
from tests import brute_force
from tests.brute_force import NUMERIC, Ridge
from tests.comparing import assert_same_rows
from tests.tables import LABELS, make_term


def assert_same_series(actual: pd.Series, expected: pd.Series) -> None:
    assert sorted(actual.index) == sorted(expected.index)
    np.testing.assert_allclose(
        actual.sort_index(), expected.sort_index(), rtol=0, atol=1e-7
    )


def assert_metrics(row, model: Ridge, examples: pd.DataFrame) -> None:
    assert {name: row[name] for name in METRICS} == pytest.approx(
        brute_force.metrics(examples.target, model.predict(examples))
    )


def collect_coefficients(coefficients_df) -> dict:
    return {
        (row.feature, row.level): row.coefficient for row in coefficients_df.collect()
    }


def test_fitted_values(spark, any_data):
    examples = brute_force.examples(any_data)
    fitted = jobs.linear_regression_fit(spark, any_data).toPandas().set_index("id")
    assert_same_series(fitted.target, examples.target)
    assert_same_series(fitted.prediction, Ridge.fit(examples, 0).predict(examples))


def test_ridge_coefficients(spark, any_data):
    expected = Ridge.fit(brute_force.examples(any_data)).weights
    assert collect_coefficients(
        jobs.ridge_coefficients(spark, any_data)
    ) == pytest.approx(expected, abs=1e-8)


def test_handles_perfectly_collinear_and_constant_features(spark, awkward_data):
    examples = brute_force.examples(awkward_data)[[*FEATURES, "target"]].assign(
        avg_remaining_credits=0.0
    )
    examples["school_year4_population"] = examples.school.str.len()
    examples["total_students_in_school"] = examples[list(POPULATIONS)].sum(axis=1)
    examples["recent_trend"] = (
        examples.prev_term_enrollment - examples.prev2_term_enrollment
    )
    train_df = spark.createDataFrame(examples.reset_index())
    ols, ridge = fit_linear(train_df, [0.0, 1.0])
    fitted = ols.predict(train_df).toPandas().set_index("id").prediction
    assert_same_series(fitted, Ridge.fit(examples, 0).predict(examples))
    assert collect_coefficients(ridge.coefficients()) == pytest.approx(
        Ridge.fit(examples).weights, abs=1e-7
    )


def test_large_feature_offset_changes_only_the_intercept(spark, awkward_data):
    examples = brute_force.examples(awkward_data)[[*FEATURES, "target"]]
    shifted = examples.assign(
        total_students_in_school=examples.total_students_in_school + 10**9
    )
    (model,) = fit_linear(spark.createDataFrame(shifted), [1.0])
    weights = collect_coefficients(model.coefficients())
    expected = Ridge.fit(examples).weights
    weights["intercept", ""] += 10**9 * weights["total_students_in_school", ""]
    assert weights == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    ("n_rows", "excess", "step"), [(1, 10**8, 1), (60, 10**6, 1), (60, 10**6, -1)]
)
def test_fit_is_numerically_stable_with_leading_or_trailing_outliers(
    spark, small_data, n_rows, excess, step
):
    examples = brute_force.examples(small_data)[[*FEATURES, "target"]]
    examples.loc[
        examples.index[:n_rows], [POPULATIONS[0], "total_students_in_school"]
    ] += excess
    train_df = materialize(spark.createDataFrame(examples[::step].reset_index()))
    ols, ridge = fit_linear(train_df, [0.0, 1.0])
    fitted = ols.predict(train_df).toPandas().set_index("id").prediction.sort_index()
    np.testing.assert_allclose(
        fitted, Ridge.fit(examples, 0).predict(examples), rtol=0, atol=1e-6
    )
    assert collect_coefficients(ridge.coefficients()) == pytest.approx(
        Ridge.fit(examples).weights, abs=1e-6
    )


def test_iterative_solver_for_high_cardinality_labels_matches_direct_solver(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    records = [
        make_term(
            f"school {rng.integers(6)}",
            int(rng.integers(3)),
            prev_term_enrollment=index,
        )
        | {
            "target": int(index + rng.integers(20)),
            POPULATIONS[0]: int(rng.integers(50)),
        }
        for index in range(40)
    ]
    examples = pd.DataFrame([*records, make_term("apart", 3) | {"target": 70}])[
        [*FEATURES, "target"]
    ]
    examples["total_students_in_school"] = examples[list(POPULATIONS)].sum(axis=1)
    train_df = materialize(spark.createDataFrame(examples.reset_index()))
    direct_models = fit_linear(train_df, [0.0, 1.0])
    monkeypatch.setattr(offsets, "MAX_MATRIX_ENTRIES", 12**2)
    invalid_sum_df = train_df.withColumn(
        "total_students_in_school", train_df.total_students_in_school * 10
    )
    for penalty, (model, direct_model) in enumerate(
        zip(fit_linear(train_df, [0.0, 1.0]), direct_models)
    ):
        predicted = model.predict(train_df).toPandas().set_index("index").prediction
        assert_same_series(predicted, Ridge.fit(examples, penalty).predict(examples))
        coefficient_sums = (
            model.coefficients().toPandas().groupby("feature").coefficient.sum()
        )
        assert (coefficient_sums.school, coefficient_sums.term_label) == pytest.approx(
            (0, 0), abs=1e-7
        )
        assert collect_coefficients(model.coefficients()) == pytest.approx(
            collect_coefficients(direct_model.coefficients()), abs=1e-8
        )
        assert_same_rows(
            model.predict(invalid_sum_df),
            direct_model.predict(invalid_sum_df),
            tolerance=1e-7,
        )


def test_scenario_scores(spark, any_data):
    requests = brute_force.read_requests(any_data)
    scored = jobs.score_scenarios(spark, any_data).toPandas().set_index("request_id")
    assert_same_series(
        scored.raw_prediction,
        Ridge.fit(brute_force.examples(any_data)).predict(requests),
    )
    assert_same_series(scored.predicted_enrollment, scored.raw_prediction.round(2))
    for derived_column in ("total_students_in_school", "recent_trend"):
        assert_same_series(scored[derived_column], requests[derived_column])


def test_credit_sweep(spark, awkward_data):
    latest_terms = brute_force.get_latest_terms(awkward_data).set_index(
        "school", drop=False
    )
    sweep_inputs = pd.concat(
        {
            credits: latest_terms.assign(avg_remaining_credits=credits)
            for credits in range(41)
        }
    )
    expected = (
        Ridge.fit(brute_force.examples(awkward_data)).predict(sweep_inputs).dropna()
    )
    curves = (
        jobs.credit_sweep(spark, awkward_data)
        .toPandas()
        .set_index(["credits", "school"])
    )
    assert_same_series(curves.prediction, expected)


def test_recursive_forecast(spark, awkward_data):
    examples = brute_force.examples(awkward_data)
    model = Ridge.fit(examples)
    mean_credits = examples.groupby("term_label").avg_remaining_credits.mean()
    expected = {}
    for row in brute_force.get_latest_terms(awkward_data).to_dict("records"):
        enrollment = row["enrollment_this_term"]
        if (
            row["term_label"] not in LABELS
            or not np.isfinite([enrollment, *[row[name] for name in NUMERIC]]).all()
        ):
            continue
        for step in range(1, 5):
            prediction = model.predict(pd.DataFrame([row]))[0]
            expected[
                row["school"],
                step,
                (row["term_start_date"] + pd.DateOffset(months=3 * step)).date(),
            ] = prediction
            next_label = LABELS[(LABELS.index(row["term_label"]) + 1) % 4]
            prev_enrollment = row["prev_term_enrollment"]
            row |= {
                "prev_term_enrollment": enrollment,
                "prev2_term_enrollment": prev_enrollment,
            }
            row |= {"recent_trend": enrollment - prev_enrollment}
            row |= {
                "term_label": next_label,
                "avg_remaining_credits": mean_credits[next_label],
            }
            enrollment = prediction
    forecasts = {
        row[:3]: row.prediction
        for row in jobs.recursive_forecast(spark, awkward_data).collect()
    }
    assert forecasts == pytest.approx(expected, abs=1e-7)


def test_permutation_importance_approximates_exact_expectation(spark, any_data):
    examples = brute_force.examples(any_data)
    model = Ridge.fit(examples)
    residual = examples.target - model.predict(examples)
    base_mse = (residual**2).mean()
    rows = jobs.feature_importance(spark, any_data).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    for row in rows:
        ablated_predictions = model.predict(
            examples.assign(**{row.feature: 0 if row.feature in NUMERIC else None})
        )
        contribution = model.predict(examples) - ablated_predictions
        expected_increase = (
            2 * contribution.var(ddof=0)
            + 2 * (residual * (contribution - contribution.mean())).mean()
        )
        assert row.base_mse == pytest.approx(base_mse)
        assert row.mse_increase == pytest.approx(
            expected_increase, abs=0.05 * abs(expected_increase) + 0.01 * base_mse
        )
