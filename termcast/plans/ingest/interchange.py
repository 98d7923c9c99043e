"""Export of terms to the CSV interchange format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.calendar import term_start
from termcast.operators.keyed import (
    filter_non_null_keys,
    last_per_key,
    filter_null_keys,
)
from termcast.operators.panel import with_lags
from termcast.operators.sum_rules import repair_sums, require_sum_rules
from termcast.runtime import run_concurrently
from termcast.schema import (
    CATEGORICAL_FEATURES,
    CREDITS,
    DATE,
    ENROLLMENT,
    LABEL,
    POPULATIONS,
    REASON_COUNTS,
    STUDY_YEAR_COUNTS,
    TERM_COLUMNS,
    TERM_KEY,
)
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace

FIRST_PUBLISHED_YEAR = 2020


def build_term_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    first_year: int = FIRST_PUBLISHED_YEAR
) -> DataFrame:
    """Build a loadable dataset from the schools' raw returns and write it as CSV to `term_dataset`.

    Keeps the latest return per school and term. Dates and lags are computed before filtering out years earlier than
    `first_year`, so the first published terms have lag values. Sums are repaired and validated before anything
    is written. Returns missing a school, term or enrolment are quarantined in `unusable_returns`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    returns = workspace.source("term_returns").withColumn(
        DATE, term_start("year", LABEL)
    )
    required_cols = (*TERM_KEY, ENROLLMENT)

    latest_returns = last_per_key(
        filter_non_null_keys(returns, required_cols), TERM_KEY, ["return_id"]
    )
    published = with_lags(latest_returns).filter(F.col("year") >= first_year)
    repaired = repair_sums(
        published.fillna(0, [*POPULATIONS, *STUDY_YEAR_COUNTS, *REASON_COUNTS])
    )
    dataset = materialize(_replace_nan_with_null(repaired).select(*TERM_COLUMNS))
    require_sum_rules(dataset)

    run_concurrently(
        spark,
        lambda: workspace.table("unusable_returns").replace(
            filter_null_keys(returns, required_cols).drop(DATE)
        ),
        lambda: workspace.csv_table("term_dataset").replace(to_csv_rows(dataset)),
    )
    return dataset


def export_terms_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the stored terms, without ids, as CSV to `terms_export` and return the rows read back from it."""
    workspace = Workspace(spark, data_dir, work_dir)
    return workspace.csv_table("terms_export").replace(
        to_csv_rows(workspace.terms.read())
    )


def _replace_nan_with_null(terms: DataFrame) -> DataFrame:
    return terms.withColumn(CREDITS, F.when(~F.isnan(CREDITS), F.col(CREDITS)))


def to_csv_rows(terms: DataFrame) -> DataFrame:
    """Normalize NaN and empty strings to null, since the format writes every missing value as an empty field."""
    normalized = _replace_nan_with_null(terms).withColumns(
        {name: F.nullif(name, F.lit("")) for name in CATEGORICAL_FEATURES}
    )
    return normalized.select(*TERM_COLUMNS)
