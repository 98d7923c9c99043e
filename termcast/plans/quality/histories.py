"""Cross-row checks on each school's history: duplicate keys, inconsistent lags and missing terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.calendar import quarter_number, quarter_start
from termcast.functions.values import any_of, differs
from termcast.operators.keyed import deduplicate_terms, filter_non_null_keys
from termcast.operators.panel import build_entity_window, with_lags
from termcast.schema import (
    DATE,
    ENROLLMENT,
    LAG1,
    LAG2,
    SCHOOL,
    TERM_COLUMNS,
    TERM_KEY,
    TREND,
)
from termcast.sources.workspace import Workspace


def duplicate_term_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List duplicate term keys with the surplus enrollment that their superseded rows add to totals.

    A single version indicates exact duplicates from reloads; multiple versions indicate revised counts.
    """
    terms = filter_non_null_keys(Workspace(spark, data_dir, work_dir).terms.read())
    versions = terms.groupBy(*TERM_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    enrollment = F.zeroifnull(ENROLLMENT)
    key_stats = versions.groupBy(*TERM_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        (F.sum(F.col("copies") * enrollment) - F.max_by(enrollment, "last_id")).alias(
            "surplus_enrollment"
        ),
    )
    return key_stats.filter(F.col("n_rows") > 1)


def lag_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List terms whose reported lags or trend differ from the values recomputed from the school's stored history."""
    reported_cols = (LAG1, LAG2, TREND)
    expected_cols = ("expected_prev", "expected_prev2", "expected_trend")
    terms = deduplicate_terms(
        Workspace(spark, data_dir, work_dir).terms.read(), ENROLLMENT, *reported_cols
    )
    comparison = with_lags(terms, expected_cols).select(
        "id", *TERM_KEY, *reported_cols, *expected_cols
    )
    return comparison.filter(any_of(map(differs, reported_cols, expected_cols)))


def term_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List each range of missing terms between a school's reports, where adjacent rows are not consecutive terms."""
    terms = filter_non_null_keys(Workspace(spark, data_dir, work_dir).terms.read())
    reported_quarters = terms.select(
        SCHOOL, quarter_number(DATE).alias("quarter")
    ).distinct()
    gap_start = F.col("quarter") + 1
    gap_end = F.col("next_reported") - 1
    return (
        reported_quarters.withColumn(
            "next_reported",
            F.lead("quarter").over(build_entity_window(period="quarter")),
        )
        .filter(gap_start <= gap_end)
        .select(
            SCHOOL,
            quarter_start(gap_start).alias("first_missing"),
            quarter_start(gap_end).alias("last_missing"),
            (gap_end - gap_start + 1).cast("bigint").alias("missing_terms"),
        )
    )
