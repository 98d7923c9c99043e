"""Column profiling for the stored table, and drift and coverage checks for incoming data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.values import count_true, finite_or_null
from termcast.operators.keyed import filter_non_null_keys
from termcast.operators.summaries import compute_distribution_drift, profile_columns
from termcast.runtime import run_concurrently
from termcast.schema import LABEL, NUMERIC_FEATURES, SCENARIO_INPUTS, SCHOOL
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace


def column_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile each column of the stored table: missing and distinct counts, plus numeric range and spread."""
    return profile_columns(Workspace(spark, data_dir, work_dir).terms.read())


def feature_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure the drift of each numeric feature between the stored table and the update feed.

    `max_cdf_gap` ranges from 0 for identical distributions to 1 for disjoint ones; a large gap calls for retraining.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    updates = (
        workspace.source("term_updates")
        .select("update_id", *NUMERIC_FEATURES)
        .distinct()
    )
    return compute_distribution_drift(workspace.terms.read(), updates, NUMERIC_FEATURES)


def scenario_coverage_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag what-if requests that fall outside the stored data and would require a model to extrapolate.

    A request is covered if its school and term label are known and all its numeric inputs are within that school's
    historical range.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    terms = workspace.terms.read()
    inputs = {name: finite_or_null(name) for name in SCENARIO_INPUTS}
    mins = [F.min(value).alias(f"{name}_low") for name, value in inputs.items()]
    maxes = [F.max(value).alias(f"{name}_high") for name, value in inputs.items()]
    ranges = (
        filter_non_null_keys(terms, [SCHOOL])
        .groupBy(SCHOOL)
        .agg(F.count("*").alias("school_rows"), *mins, *maxes)
    )
    label_counts = (
        filter_non_null_keys(terms, [LABEL])
        .groupBy(LABEL)
        .agg(F.count("*").alias("label_rows"))
    )
    ranges, label_counts = run_concurrently(
        spark, partial(materialize, ranges), partial(materialize, label_counts)
    )

    out_of_range = (
        ~value.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
        for name, value in inputs.items()
    )
    coverage = (
        workspace.source("scenario_requests")
        .distinct()
        .join(ranges, SCHOOL, "left")
        .join(label_counts, LABEL, "left")
        .select(
            "request_id",
            F.col("school_rows").isNull().alias("unseen_school"),
            F.col("label_rows").isNull().alias("unseen_term"),
            count_true(value.isNull() for value in inputs.values()).alias("n_missing"),
            count_true(out_of_range).alias("n_out_of_range"),
        )
    )
    is_uncovered = (
        F.col("unseen_school")
        | F.col("unseen_term")
        | (F.col("n_missing") + F.col("n_out_of_range") > 0)
    )
    return coverage.withColumn("covered", ~is_uncovered)
