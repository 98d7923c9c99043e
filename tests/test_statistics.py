"""Check correlations, bootstrap intervals, sketches and fixed effects against reference calculations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from termcast import jobs
from termcast.operators.bootstrap import VALUES_PER_SHARD, bootstrap_means
from termcast.operators.correlation import correlation_matrix, target_correlations
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.tables import add_sequential_ids, get_term_start_date, make_term


def test_correlations_match_pandas_across_partitions_and_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = np.random.default_rng(0)
    base_pdf = pd.DataFrame(
        rng.normal(size=(2000, 3)).cumsum(axis=1), columns=["a", "gappy", "far"]
    )
    base_pdf["gappy"] = base_pdf.gappy.where(rng.random(2000) < 0.7)
    base_pdf["constant_beside_gappy"] = np.where(
        base_pdf.gappy.isna(), base_pdf.a * 1e9, 0.1
    )
    base_pdf = base_pdf.assign(far=base_pdf.far + 1e6, constant=0.1)
    for pdf in (
        base_pdf,
        base_pdf.assign(lonely=base_pdf.a.where(base_pdf.index == 0), absent=np.nan),
    ):
        correlations = correlation_matrix(
            spark.createDataFrame(pdf).repartition(5), list(pdf)
        ).toPandas()
        matrix = correlations.pivot(index="column_a", columns="column_b")
        np.testing.assert_allclose(
            matrix["corr"].loc[list(pdf), list(pdf)], pdf.corr(), atol=1e-9
        )
        non_null = pdf.notna().astype(int)
        np.testing.assert_array_equal(
            matrix["n"].loc[list(pdf), list(pdf)], non_null.T @ non_null
        )


def test_eda_report_overwrites_charts_and_excludes_columns(spark, small_data, work):
    jobs.eda_report(spark, small_data, work)
    points_df = jobs.eda_report(spark, small_data, work, exclude=["id", "year"])
    assert points_df.where("chart = 'correlation'").count() == 18 * 18


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (jobs.school_mean_bootstrap, ["school"]),
        (jobs.season_mean_bootstrap, ["term_label"]),
        (jobs.trend_band_bootstrap, ["school", "term_start_date"]),
    ],
)
def test_confidence_intervals_match_reference_bootstrap(spark, any_data, job, keys):
    terms = pd.read_parquet(f"{any_data}/terms_enrollment.parquet").dropna(
        subset=["enrollment_this_term"]
    )
    groups = {
        key: group.enrollment_this_term.to_numpy()
        for key, group in terms.dropna(subset=keys).groupby(keys)
    }
    intervals = {row[: len(keys)]: row for row in job(spark, any_data).collect()}
    assert intervals.keys() == groups.keys()
    rng = np.random.default_rng(1)
    for key, values in groups.items():
        interval = intervals[key]
        assert (interval.n, interval.mean_enrollment) == (
            len(values),
            pytest.approx(values.mean()),
        )
        if len(values) == 1:
            assert interval.ci_low is None and interval.ci_high is None
        else:
            means = rng.choice(values, (20_000, len(values))).mean(axis=1)
            bounds = np.percentile(means, [0.5, 6, 94, 99.5])
            assert (
                bounds[0] <= interval.ci_low <= bounds[1]
                and bounds[2] <= interval.ci_high <= bounds[3]
            )


def test_sharded_bootstrap_of_large_group_is_accurate_and_deterministic(spark):
    n = 5 * VALUES_PER_SHARD
    df = spark.range(n + 30).select(
        F.when(F.col("id") < n, "wide").otherwise("narrow").alias("owner"), "id"
    )
    intervals_df = bootstrap_means(df, ["owner"], "id")
    interval = intervals_df.where("owner = 'wide'").first()
    margin_of_error = 1.96 * np.arange(n).std() / math.sqrt(n)
    assert (interval.n, interval.mean) == (n, (n - 1) / 2)
    assert (
        interval.mean - interval.ci_low,
        interval.ci_high - interval.mean,
    ) == pytest.approx((margin_of_error, margin_of_error), rel=0.15)
    assert_same_rows(
        bootstrap_means(df.repartition(3), ["owner"], "id"), intervals_df, tolerance=0
    )


def test_shards_sample_from_exact_bootstrap_distribution(spark, monkeypatch):
    monkeypatch.setattr("termcast.operators.bootstrap.VALUES_PER_SHARD", 2)
    values = [0, 0, 1, 2, 3, 5, 8, 13, 400] * 3
    df = spark.createDataFrame(
        [("only", value) for value in [*values, None]], "owner string, amount bigint"
    )
    (interval,) = bootstrap_means(df, ["owner"], "amount", keep_empty=True).collect()
    means = np.random.default_rng(1).choice(values, (50_000, len(values))).mean(axis=1)
    bounds = np.percentile(means, [0.5, 6, 94, 99.5])
    assert (
        interval.n == len(values)
        and bounds[0] <= interval.ci_low <= bounds[1]
        and bounds[2] <= interval.ci_high <= bounds[3]
    )


def test_error_quantiles_are_within_rank_error_bounds(spark, any_data):
    forecast_log = brute_force.table(any_data, "forecast_log").dropna(
        subset=["model_type", "school"]
    )
    forecast_log = forecast_log[
        np.isfinite(forecast_log.predicted_enrollment)
        & (forecast_log.issued_at < forecast_log.target_date)
    ]
    join_keys = ["school", "target_date"]
    latest_forecasts = forecast_log.sort_values(
        ["issued_at", "forecast_id"]
    ).drop_duplicates(["model_type", *join_keys], keep="last")
    actuals = brute_force.current(any_data).rename(
        columns={"term_start_date": "target_date"}
    )
    joined = latest_forecasts.merge(
        actuals.dropna(subset=["enrollment_this_term"]), on=join_keys
    )
    actual = joined.enrollment_this_term
    errors = (
        100 * (joined.predicted_enrollment - actual).abs() / actual.clip(lower=1)
    ).groupby(joined.model_type)
    results = {
        row.model_type: row
        for row in jobs.forecast_error_quantiles(spark, any_data).collect()
    }
    assert results.keys() == errors.groups.keys()
    for model_type, values in errors:
        row, sorted_errors, n = results[model_type], np.sort(values), len(values)
        assert (row.n, row.mape) == (n, pytest.approx(sorted_errors.mean()))
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank, max_rank = np.clip(
                [
                    math.floor((quantile - 0.002) * n),
                    math.ceil((quantile + 0.002) * n) + 1,
                ],
                1,
                n,
            )
            assert (
                sorted_errors[min_rank - 1] <= estimate <= sorted_errors[max_rank - 1]
            )


def test_active_schools_are_counted_per_term_year_and_overall(spark, any_data):
    active_terms = (
        brute_force.table(any_data)
        .dropna(subset=["school", "term_start_date"])
        .query("enrollment_this_term > 0")
    )
    dates = active_terms.term_start_date.dt
    periods = {
        "term": dates.strftime("%Y-%m-%d"),
        "year": (dates.year - (dates.month < 7)).astype(str),
        "all": "all",
    }
    expected = {
        (grain, period, len(group), group.school.nunique())
        for grain, labels in periods.items()
        for period, group in active_terms.assign(period=labels).groupby("period")
    }
    assert (
        set(map(tuple, jobs.active_schools_approx(spark, any_data).collect()))
        == expected
    )


def test_approx_school_count_ignores_duplicates_at_high_cardinality(spark, make_data):
    terms = [
        {
            "school": f"school {index}",
            "term_start_date": get_term_start_date(index % 2),
            "enrollment_this_term": 1,
        }
        for index in range(80_000)
    ]
    counts, counts_with_duplicates = (
        {
            row.period: row.n_schools
            for row in jobs.active_schools_approx(spark, data_dir).collect()
        }
        for data_dir in (
            make_data(terms_enrollment=add_sequential_ids(records))
            for records in (terms, terms[::-1] + terms)
        )
    )
    assert counts == counts_with_duplicates
    assert counts == pytest.approx(
        {"2018-07-01": 40_000, "2018-10-01": 40_000, "2018": 80_000, "all": 80_000},
        rel=0.05,
    )


def test_school_and_term_effects_match_dense_regression(spark, any_data):
    panel = brute_force.current(any_data).query("enrollment_this_term >= 0")
    design = pd.get_dummies(panel[["school", "term_start_date"]].astype(str)).to_numpy(
        float
    )
    log_enrollment = np.log1p(panel.enrollment_this_term.to_numpy())
    expected = np.exp(
        log_enrollment - design @ np.linalg.lstsq(design, log_enrollment)[0]
    )
    ratios = {
        row.id: row.ratio for row in jobs.school_term_effects(spark, any_data).collect()
    }
    assert ratios == pytest.approx(dict(zip(panel.id, expected)), abs=1e-9)


def test_school_and_term_effects_handle_disconnected_panel(spark, make_data):
    enrollments = {
        ("A", 0): 1,
        ("A", 1): 3,
        ("B", 0): 3,
        ("B", 1): 7,
        ("C", 5): 99,
        ("C", 6): 0,
        ("D", 9): 4,
    }
    data_dir = make_data(
        terms_enrollment=add_sequential_ids(
            [make_term(*key, enrollment) for key, enrollment in enrollments.items()]
        )
    )
    assert [
        row.ratio for row in jobs.school_term_effects(spark, data_dir).collect()
    ] == pytest.approx([1.0] * 7)


def test_pooled_target_correlations_are_numerically_stable_and_null_for_constants(
    spark,
):
    rng = np.random.default_rng(0)
    school = rng.integers(0, 7, 200)
    noise = rng.normal(size=200)
    target = school + noise + rng.normal(size=200)
    columns = {
        "far": 1e8 + school + noise,
        "constant": np.full(200, 0.1),
        "per_school": 0.1 * school,
    }
    records = np.column_stack([school, target, *columns.values()]).tolist()
    df = spark.createDataFrame(records, ["school", "target", *columns])
    correlations = {
        row.column_name: row
        for row in target_correlations(df, list(columns), "target", "school").collect()
    }
    for name in ("far", "per_school"):
        assert correlations[name].corr == pytest.approx(
            np.corrcoef(columns[name], target)[0, 1], abs=1e-7
        )
    assert (
        correlations["constant"].n,
        correlations["constant"].corr,
        correlations["per_school"].within_corr,
    ) == (200, None, None)
