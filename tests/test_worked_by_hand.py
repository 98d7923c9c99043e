"""Job tests on small inputs with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from termcast import jobs
from termcast.schema import POPULATIONS
from termcast.sources.workspace import Workspace
from tests.tables import NOON, add_sequential_ids, get_term_start_date, make_term


@pytest.fixture
def result(spark, make_data):
    """Provide a helper that runs a job on the given tables and returns sorted rows, with floats rounded to six places."""

    def run_job(job, terms: list[dict], **tables) -> list[tuple]:
        rows = job(
            spark, make_data(terms_enrollment=add_sequential_ids(terms), **tables)
        ).collect()
        return sorted(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    return run_job


def make_forecast(
    school: str,
    term_index: int,
    predicted: float,
    issued_at: datetime = datetime(2018, 1, 1),
) -> dict:
    key_fields = {
        "history_id": 1,
        "model_type": "M",
        "school": school,
        "target_date": get_term_start_date(term_index),
    }
    return key_fields | {"issued_at": issued_at, "predicted_enrollment": predicted}


# School A (actual 10) has a forecast and its reissue; school B (actual 20) has one on-time and one late forecast.
FORECASTS = add_sequential_ids(
    [
        make_forecast("A", 0, 4),
        make_forecast("A", 0, 11),
        make_forecast("B", 0, 13),
        make_forecast("B", 0, 20, NOON),
    ],
    "forecast_id",
)
ACTUALS = [make_term("A", 0, 10), make_term("B", 0, 20)]
JULY = get_term_start_date(0)
OCTOBER = get_term_start_date(1)


def make_population_term(term_index: int, *populations: int) -> dict:
    return make_term("A", term_index, **dict(zip(POPULATIONS, populations)))


def test_target_alignment(result):
    terms = [
        make_term("A", 0),
        make_term("A", 0),
        make_term("A", 1),
        make_term("A", 4),
        make_term("A", 5, term_start_date=None),
        make_term("B", 0),
    ]
    assert result(jobs.target_alignment, terms) == [("A", 4, 1, 1, 1, 1, 0.25)]


def test_intake_vs_plan(result):
    terms = [
        make_population_term(0, 20),
        make_population_term(1, 99),
        make_population_term(4, 30),
        make_population_term(12, 41),
        make_term("B", 0),
    ]
    assert result(
        jobs.intake_vs_plan,
        terms,
        schools=[{"school": "A", "min_intake": 25, "max_intake": 40}],
    ) == [
        ("A", 2018, 20, 25, 40, "below", None),
        ("A", 2019, 30, 25, 40, "within", 0.5),
        ("A", 2021, 41, 25, 40, "above", None),
        ("B", 2018, 25, None, None, "unplanned", None),
    ]


def test_cohort_retention(result):
    terms = [
        make_population_term(0, 100, 50, 0, 7),
        make_population_term(4, 60, 90, 40, 3),
        make_population_term(8, 1, 30, 72, 10),
    ]
    assert result(jobs.cohort_retention, terms) == [
        ("A", 1, 2, 160, 120, 0.75),
        ("A", 2, 2, 140, 112, 0.8),
        ("A", 3, 1, 40, 10, 0.25),
    ]


def test_best_model_per_school(result):
    predictions_by_model = {
        "Random Forest": (11, 19),
        "Ridge Regression": (9, 21),
        "Linear Regression": (15, 15),
    }
    forecasts = [
        {
            "issued_at": datetime(2018, 1, 1),
            "model_type": model_type,
            "school": "A",
            "target_date": get_term_start_date(term_index),
        }
        | {"predicted_enrollment": prediction}
        for model_type, predictions in predictions_by_model.items()
        for term_index, prediction in enumerate(predictions)
    ]
    terms = [make_term("A", 0, 10), make_term("A", 1, 20)]
    best_models = result(
        jobs.best_model_per_school,
        terms,
        forecast_log=add_sequential_ids(forecasts, "forecast_id"),
    )
    assert best_models == [("A", "Ridge Regression", 2, 1.0, 0.96, 3)]


def test_feature_drift(spark, make_data):
    existing_terms = add_sequential_ids(
        [make_term("A", 0, recent_trend=value) for value in (1, 2, 3, 4)]
    )
    updates = add_sequential_ids(
        [make_term("A", 0, recent_trend=value) | {"sent_at": NOON} for value in (4, 9)],
        "update_id",
    )
    drift = jobs.feature_drift(
        spark,
        make_data(terms_enrollment=existing_terms, term_updates=updates + updates[:1]),
    ).collect()
    assert {row.feature: row.max_cdf_gap for row in drift if row.max_cdf_gap} == {
        "recent_trend": 0.75
    }


def test_growth_compares_only_terms_reported_in_both_years(result):
    terms = [
        make_term("A", 0, 10),
        make_term("A", 1, 30),
        make_term("A", 4, 15),
        make_term("A", 6, 45),
    ]
    assert result(jobs.school_year_growth, terms) == [
        ("A", 2018, 2, 40, 0.2, 0, None),
        ("A", 2019, 2, 60, 0.3, 1, 0.5),
    ]


def test_seasonal_index(result):
    assert result(
        jobs.seasonal_index,
        [
            make_term("A", 0, 99),
            make_term("A", 0, 5),
            make_term("A", 4, 15),
            make_term("A", 1, 40),
        ],
    ) == [
        ("A", "festivals", 1, 40.0, 2.0, True),
        ("A", "independence", 2, 10.0, 0.5, False),
    ]


def test_term_gaps(result):
    assert result(
        jobs.term_gaps,
        [make_term("A", term_index) for term_index in (0, 3, 3, 4, 6)]
        + [make_term("B", 1)],
    ) == [
        ("A", date(2018, 10, 1), date(2019, 1, 1), 2),
        ("A", date(2019, 10, 1), date(2019, 10, 1), 1),
    ]


def test_lag_audit(result):
    valid_term = make_term("A", 1, 12, prev_term_enrollment=7, recent_trend=7)
    invalid_term = make_term(
        "A", 2, 1, prev_term_enrollment=12, prev2_term_enrollment=8, recent_trend=4
    )
    assert result(jobs.lag_audit, [make_term("A", 0, 7), valid_term, invalid_term]) == [
        (3, "A", date(2019, 1, 1), 12, 8, 4, 12, 7, 5)
    ]


def test_missing_terms_are_linearly_interpolated(result):
    late_start_term = make_term("A", 3, 40, term_start_date=date(2019, 5, 17))
    assert result(
        jobs.fill_missing_terms,
        [
            make_term("A", 0, 99),
            make_term("A", 0, 10),
            make_term("A", 1, None),
            late_start_term,
        ],
    ) == [
        ("A", date(2018, 7, 1), "independence", 2, 10.0, False),
        ("A", date(2018, 10, 1), "festivals", None, 20.0, True),
        ("A", date(2019, 1, 1), "republic", None, 30.0, True),
        ("A", date(2019, 4, 1), "colors", 4, 40.0, False),
    ]


def test_spellings_are_normalized_to_reference_or_most_frequent_variant(
    spark, make_data, work
):
    names = [
        " CAFÉ",
        "café",
        "mill",
        "Mill ",
        "Mill ",
        "oak",
        "OAK",
        "İz",
        "STRASSE",
        "oak\t",
        None,
    ]
    terms = [make_term(name, 0) for name in names] + [
        make_term(None, 0, term_label=label) for label in (" Colors", "Summer ")
    ]
    reference_schools = [{"school": name} for name in ("café", "Café", "i̇z", "straße")]
    data = make_data(
        terms_enrollment=add_sequential_ids(terms), schools=reference_schools
    )
    assert sorted(
        (row.id, *row[3:]) for row in jobs.unify_spellings(spark, data, work).collect()
    ) == [
        (1, "Café", "independence"),
        (3, "Mill ", "independence"),
        (6, "OAK", "independence"),
        (8, "i̇z", "independence"),
        (12, None, "colors"),
    ]
    assert jobs.unify_spellings(spark, data, work).isEmpty()
    assert Workspace(spark, data, work).terms.read().count() == len(terms)


def test_dashboard_insight_series(result):
    assert result(
        jobs.dashboard_insights,
        [make_term("b", 0, 10), make_term("b", 0, 20), make_term("Z", 1, None)],
    ) == [
        ("by_date", "2018-07-01", 1, 30),
        ("by_date", "2018-10-01", 2, 0),
        ("by_school", "Z", 1, None),
        ("by_school", "b", 2, 15),
        ("by_term", "festivals", 1, None),
        ("by_term", "independence", 2, 15),
    ]


def test_sum_rule_violations_are_counted_and_repaired(result):
    terms = [
        make_term("A", 0),
        make_term("A", 1, total_students_in_school=93, num_ge=4),
        make_term("A", 2, None),
    ]
    assert result(jobs.sum_rule_check, terms) == [
        ("population_sum", 3, 1, 0, 7, False),
        ("reason_sum", 3, 2, 1, 4, False),
        ("study_year_sum", 3, 1, 1, 0, False),
    ]
    assert result(jobs.repair_totals, terms) == [
        (1, 10, 100, 0, 0, False),
        (2, 10, 100, 0, -4, True),
        (3, None, 100, 0, 0, False),
    ]


def test_duplicate_term_keys_counts_exact_and_conflicting_duplicates(result):
    terms = [
        make_term("A", 0, 5),
        make_term("B", 0),
        make_term("A", 0, 5),
        make_term("A", 0, 8),
    ]
    assert result(jobs.duplicate_term_keys, terms) == [("A", JULY, 3, 2, 1, 4, 10)]


def test_calendar_mismatches(result):
    terms = [make_term("A", 2), make_term("A", 2, term_start_date=date(2018, 5, 9))]
    assert result(jobs.calendar_mismatches, terms) == [
        (2, date(2018, 5, 9), 2018, "republic", date(2019, 1, 1), 2017, "colors")
    ]


def test_column_profile(result):
    profile = result(
        jobs.column_profile,
        [make_term("A", 0, enrollment) for enrollment in (2, 4, 6, None)],
    )
    assert {
        ("enrollment_this_term", 4, 1, 3, 2, 6, 4, 2),
        ("school", 4, 0, 1, None, None, None, None),
    } <= set(profile)


def test_scenario_coverage_check_and_one_hot_encoding(result):
    terms = [
        make_term("b", 0, prev_term_enrollment=5),
        make_term("b", 1, prev_term_enrollment=9),
        make_term("Z", 1),
    ]
    known_school_requests = [
        make_term("b", 0, prev_term_enrollment=9),
        make_term("b", 1, prev_term_enrollment=10),
    ]
    requests = add_sequential_ids(
        [*known_school_requests, make_term("new", 2, prev2_term_enrollment=None)],
        "request_id",
    )
    assert result(jobs.scenario_coverage_check, terms, scenario_requests=requests) == [
        (1, False, False, 0, 0, True),
        (2, False, False, 0, 1, False),
        (3, True, True, 1, 0, False),
    ]
    assert result(jobs.one_hot_features, terms, scenario_requests=requests[::2]) == [
        (1, 13, 1, 3, [25, 25, 25, 25, 100, 27.5, 9, 0, 9]),
        (3, 13, None, None, [25, 25, 25, 25, 100, 11.5, 0, None, None]),
    ]


def test_calendar_targets_use_calendar_offsets_when_terms_are_missing(result):
    assert result(
        jobs.calendar_targets,
        [make_term("A", 0, None), make_term("A", 1, 7), make_term("A", 5, 9)],
    ) == [
        (1, "A", JULY, 1, OCTOBER, 7),
        (2, "A", OCTOBER, 4, get_term_start_date(5), 9),
    ]


def test_enrollment_mix(result):
    mix = result(
        jobs.enrollment_mix_by_term,
        [make_term("A", 0, 10), make_term("B", 0, 5, num_ge=5)],
        schools=[],
    )
    assert len(mix) == 8 and [row[1:] for row in mix if row[-1]] == [
        ("unknown", "reason", "num_elective", 2, 15, 0.75),
        ("unknown", "reason", "num_ge", 2, 5, 0.25),
        ("unknown", "study_year", "enrolled_year1", 2, 15, 1.0),
    ]


def test_baseline_forecast_metrics(result):
    assert result(
        jobs.baseline_forecast_metrics,
        [make_term("A", 0, 9), make_term("A", 1, 10), make_term("A", 4, 3)],
    ) == [
        ("last_term", 2, 4, 5, -1.040816, 121.666667),
        ("running_mean", 2, 3.75, 4.650269, -0.765306, 113.333333),
        ("same_term_last_year", 1, 6, 6, None, 200),
    ]


def test_accuracy_uses_latest_on_time_forecasts(result):
    accuracy_by_term = result(
        jobs.forecast_accuracy_by_term, ACTUALS, forecast_log=FORECASTS
    )
    assert accuracy_by_term == [("M", JULY, 2, -3, 4, 5, 0, 22.5)]
    assert result(jobs.worst_forecast_misses, ACTUALS, forecast_log=FORECASTS) == [
        ("M", JULY, 1, 3, "B", 13, 20, 7, 35),
        ("M", JULY, 2, 2, "A", 11, 10, 1, 10),
    ]


def test_live_accuracy_includes_superseded_forecasts(result):
    history = [{"id": 1, "model_version": "v1", "mae": 2.0}]
    live_accuracy = result(
        jobs.live_vs_logged_accuracy,
        ACTUALS,
        forecast_log=FORECASTS,
        model_history=history,
    )
    assert live_accuracy == [(1, True, "v1", 3, 4.666667, 2, 2.333333)]


def test_best_run_per_version_and_metric_history_changes(result):
    r2_by_day = {3: 0.75, 1: 0.75, 2: 0.5, 4: float("nan")}
    runs = [
        {"model_version": "v1", "training_date": f"2026-01-0{day} 00:00:00", "r2": r2}
        for day, r2 in r2_by_day.items()
    ]
    best_runs = result(
        jobs.best_run_per_version, [], model_history=add_sequential_ids(runs)
    )
    assert best_runs == [("v1", 1, None, None, None, 0.75, None, 4, 2)]
    assert result(
        jobs.metric_history_changes, [], model_history=add_sequential_ids(runs)
    ) == [
        (1, "v1", datetime(2026, 1, 3), 0.75, 0.25, 0.75, False),
        (2, "v1", datetime(2026, 1, 1), 0.75, None, None, True),
        (3, "v1", datetime(2026, 1, 2), 0.5, -0.25, 0.75, False),
    ]


def test_school_trend_models_account_for_missing_terms(result):
    terms = [
        make_term("A", 0, 4),
        make_term("A", 1, 6),
        make_term("A", 3, 10),
        make_term("B", 0),
    ]
    assert result(jobs.school_trend_models, terms) == [
        ("A", 3, 4, 2, 1, 12),
        ("B", 1, None, None, None, None),
    ]
