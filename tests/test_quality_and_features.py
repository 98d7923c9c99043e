"""Tests for the data quality and feature jobs: output tables, error handling and worked examples."""

import logging
import math

import pytest
from pyspark.sql import functions as F

from termcast import jobs
from termcast.functions.sums import split_by_shares
from termcast.operators.features import build_modelling_table
from termcast.operators.splitting import with_folds, with_split
from termcast.operators.sum_rules import SumRuleError, repair_sums
from termcast.plans.features.targets import get_target_table
from termcast.schema import MissingColumnsError
from termcast.sources.workspace import Workspace
from tests import brute_force
from tests.comparing import assert_same_rows, run_reference_sql
from tests.tables import SCHEMAS, add_sequential_ids, make_term


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (jobs.sum_rule_check, 3),
        (jobs.column_profile, 23),
        (jobs.feature_drift, 9),
        (jobs.feature_target_correlation, 18),
        (jobs.eda_report, 400),
        (jobs.dashboard_overview, 0),
        (jobs.load_term_files, 0),
        (jobs.random_forest_fit, 0),
        (jobs.stream_upsert_terms, 0),
    ],
)
def test_empty_input_returns_only_fixed_rows(spark, make_data, job, n_rows):
    assert (
        len(job(spark, make_data(**{name: [] for name in SCHEMAS})).collect()) == n_rows
    )


def test_strict_check_reports_only_violated_rules(spark, make_data):
    valid_terms = [make_term("A", 0), make_term("A", 1)]
    assert (
        jobs.sum_rule_check(
            spark,
            make_data(terms_enrollment=add_sequential_ids(valid_terms)),
            strict=True,
        ).count()
        == 3
    )
    with pytest.raises(SumRuleError, match=r"rules: reason_sum \(1 rows\)$"):
        jobs.sum_rule_check(
            spark,
            make_data(
                terms_enrollment=add_sequential_ids(
                    [*valid_terms, make_term("A", 2, num_ge=1)]
                )
            ),
            strict=True,
        )


def test_every_row_is_either_clean_or_quarantined(spark, awkward_data, work):
    jobs.validate_and_quarantine(spark, awkward_data, work)
    workspace = Workspace(spark, awkward_data, work)
    combined_df = (
        workspace.table("clean_terms")
        .read()
        .union(workspace.table("quarantined_terms").read().drop("reasons"))
    )
    assert_same_rows(combined_df, workspace.terms.read())


def test_bigint_sum_overflow_is_reported_as_violation(spark, make_data):
    overflow_term = make_term(
        "A", 0, enrolled_year1=2**63 - 1, enrolled_year2=2**63 - 1
    )
    data_dir = make_data(
        terms_enrollment=add_sequential_ids([overflow_term]), schools=[{"school": "A"}]
    )
    assert (
        jobs.validate_and_quarantine(spark, data_dir).first().reasons
        == "study_year_sum"
    )


def test_repair_is_idempotent(spark, awkward_data, work):
    jobs.repair_totals(spark, awkward_data, work)
    workspace = Workspace(spark, awkward_data, work)
    repaired_df = workspace.table("repaired_terms").read()
    assert repaired_df.columns == [*workspace.terms.read().columns, "changed"]
    assert_same_rows(repair_sums(repaired_df), repaired_df)


def test_allocations_are_integers_that_sum_to_total(spark, make_data):
    totals = [*range(300), 2**63 - 1]
    data_dir = make_data(
        terms_enrollment=add_sequential_ids(
            [make_term("A", 0, total) for total in [*totals, -1, None]]
        )
    )
    allocations = {
        row[1]: row[2:] for row in jobs.allocate_study_years(spark, data_dir).collect()
    }
    assert allocations[10] == (5, 3, 2, 0)
    assert allocations[-1] == allocations[None] == (None,) * 4
    assert all(
        sum(allocations[total]) == total and min(allocations[total]) >= 0
        for total in totals
    )
    with pytest.raises(ValueError, match="100"):
        split_by_shares("total", [50, 40])


def test_pool_is_clamped_at_zero_without_carrying_over_deficit(spark, make_data):
    terms = [
        make_term("A", term_index, num_compulsory=n_compulsory)
        for term_index, n_compulsory in [(2, 30), (3, 90), (4, 5)]
    ]
    data_dir = make_data(
        terms_enrollment=add_sequential_ids(terms),
        schools=[{"school": "A", "compulsory": True}],
    )
    pool = [row[2:] for row in sorted(jobs.compulsory_pool(spark, data_dir).collect())]
    assert pool == [(100, 0, 30, 70, 0), (70, 0, 70, 0, 20), (0, 25, 5, 20, 0)]


@pytest.mark.parametrize("column", ["recent_trend", "num_ge", "year"])
def test_preprocessing_raises_on_missing_column(spark, small_data, column):
    with pytest.raises(MissingColumnsError, match=column):
        build_modelling_table(Workspace(spark, small_data).terms.read().drop(column))


def test_preprocessing_logs_row_and_feature_counts(spark, make_data, caplog):
    terms = [
        make_term("A", 0, None),
        make_term("A", 1, 5),
        make_term("A", 2, None),
        make_term("Alone", 0),
        make_term(None, 0),
        make_term(None, 1),
    ]
    with caplog.at_level(logging.INFO, "termcast"):
        (row,) = jobs.preprocess_features(
            spark, make_data(terms_enrollment=add_sequential_ids(terms))
        ).collect()
    assert (row.id, row.enrollment_next_term) == (1, 5)
    assert "1 rows and 11 features" in caplog.text


def test_refreshed_targets_match_full_rebuild(spark, awkward_data, work):
    jobs.refresh_targets(spark, awkward_data, work)
    refreshed_df = (
        get_target_table(Workspace(spark, awkward_data, work))
        .current()
        .drop("revision")
    )
    expected = run_reference_sql("stream_lags_and_targets", awkward_data).drop(
        ["lag1", "lag2", "trend"]
    )
    assert_same_rows(
        refreshed_df.withColumnRenamed("target", "enrollment_next_term"), expected
    )


def test_split_covers_all_examples(spark, any_data, work):
    split = (
        jobs.train_test_split(spark, any_data, work)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert split.target.to_dict() == brute_force.examples(any_data).target.to_dict()
    n_test = Workspace(spark, any_data, work).table("test_examples").read().count()
    assert n_test == (split.split == "test").sum() == math.ceil(len(split) / 5)


def collect_test_ids(df, **options):
    return {
        row.id for row in with_split(df, **options).where("split = 'test'").collect()
    }


def test_split_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(50_001)
    test_ids = collect_test_ids(df)
    assert len(test_ids) == 10_001
    assert test_ids == collect_test_ids(
        df.repartition(3).sortWithinPartitions(F.desc("id"))
    )
    assert len(test_ids & collect_test_ids(df, seed=7)) == pytest.approx(2000, abs=200)
    for decile in range(10):
        assert sum(row_id // 5000 == decile for row_id in test_ids) == pytest.approx(
            1000, abs=2 * math.sqrt(5000)
        )


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(0, 0), (1, 1), (5, 1), (6, 2), (15, 3), (35, 7)]
)
def test_test_size_is_rounded_up_exactly(spark, n_rows, n_test):
    assert len(collect_test_ids(spark.range(n_rows))) == n_test


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(3, [1, 1, 1]), (10_003, [2001, 2001, 2001, 2000, 2000])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, n_rows, sizes):
    assert dict(
        with_folds(spark.range(n_rows), 5).groupBy("fold").count().collect()
    ) == dict(enumerate(sizes, start=1))
