"""Data and error bars for the exploratory data analysis charts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.operators.bootstrap import bootstrap_means
from termcast.operators.correlation import correlation_matrix, target_correlations
from termcast.operators.panel import with_next_row_target
from termcast.operators.summaries import compute_group_means, get_numeric_columns
from termcast.runtime import run_concurrently
from termcast.schema import LABEL, NEXT_ENROLLMENT, NUMERIC_FEATURES, SCHOOL, TERM_KEY
from termcast.sources.scratch import leaves_no_scratch
from termcast.sources.workspace import Workspace

MEAN_CHARTS = {"by_school": (SCHOOL,), "by_term": (LABEL,), "trend": TERM_KEY}
CHARTS = (*MEAN_CHARTS, "correlation")
POINT_COLUMNS = ("key_a", "key_b", "n", "value")


def chart_points(
    terms: DataFrame, chart: str, exclude: Sequence[str] = (), error_bars: bool = True
) -> DataFrame:
    """Return POINT_COLUMNS for one of CHARTS. With `error_bars`, means get a 95% interval, `ci_low` to `ci_high`."""
    if chart not in MEAN_CHARTS:
        return correlation_matrix(terms, get_numeric_columns(terms, exclude)).toDF(
            *POINT_COLUMNS
        )
    keys = MEAN_CHARTS[chart]
    ci_cols = ("ci_low", "ci_high") if error_bars else ()
    key_a, key_b, *_ = *[F.col(key).cast("string") for key in keys], F.lit("")
    means = (
        bootstrap_means(terms, keys, keep_empty=True)
        if error_bars
        else compute_group_means(terms, keys)
    )
    return means.select(key_a, key_b, "n", "mean", *ci_cols).toDF(
        *POINT_COLUMNS, *ci_cols
    )


def write_charts(
    workspace: Workspace,
    exclude: Sequence[str] = (),
    error_bars: bool = True,
    tag: str | None = None,
) -> DataFrame:
    """Write one `chart_NAME` table per chart and return the union of their points."""
    terms = workspace.terms.read()

    def write_chart(chart: str) -> DataFrame:
        table = workspace.table(f"chart_{chart}")
        compute_points = partial(chart_points, terms, chart, exclude, error_bars)
        points = (
            table.written(tag)
            if table.has(tag)
            else table.replace(compute_points(), tag)
        )
        return points.select(F.lit(chart).alias("chart"), *POINT_COLUMNS)

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            workspace.spark, *[partial(write_chart, chart) for chart in CHARTS]
        ),
    )


@leaves_no_scratch
def eda_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    exclude: Sequence[str] = (),
    error_bars: bool = False,
) -> DataFrame:
    """Write mean enrolment by school, by term label and over time, and the correlations of all numeric columns.

    `exclude` omits columns such as id and year from the correlation matrix. With `error_bars`, the written means
    include bootstrap confidence intervals, as they always do in `full_run` and `publish_dashboard_data`.
    """
    return write_charts(Workspace(spark, data_dir, work_dir), exclude, error_bars)


def feature_target_correlation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Correlate each numeric column with the next enrolment, overall and within schools.

    Nearly all columns scale with school size; the within-school correlation controls for it.
    """
    terms = Workspace(spark, data_dir, work_dir).terms.read()
    numeric_cols = get_numeric_columns(terms, exclude=["id", "year"])
    return target_correlations(
        with_next_row_target(terms), numeric_cols, NEXT_ENROLLMENT, SCHOOL
    ).select(
        "column_name",
        F.col("column_name").isin(*NUMERIC_FEATURES).alias("is_feature"),
        "n",
        "corr",
        F.col("within_corr").alias("within_school_corr"),
    )


def _compute_error_bars(workspace: Workspace, chart: str) -> DataFrame:
    return bootstrap_means(
        workspace.terms.read(), MEAN_CHARTS[chart]
    ).withColumnRenamed("mean", "mean_enrollment")


def school_mean_bootstrap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute mean enrolment per school with a 95% bootstrap confidence interval."""
    return _compute_error_bars(Workspace(spark, data_dir, work_dir), "by_school")


def season_mean_bootstrap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute mean enrolment per term label with a 95% bootstrap confidence interval."""
    return _compute_error_bars(Workspace(spark, data_dir, work_dir), "by_term")


def trend_band_bootstrap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval per trend point. Conflicting reports for a term widen it."""
    return _compute_error_bars(Workspace(spark, data_dir, work_dir), "trend")
