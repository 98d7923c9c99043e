"""Per-school growth, seasonality and trend, computed from terms deduplicated by school and date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcast.functions.calendar import academic_year, quarter_number
from termcast.functions.values import has_multiple_values
from termcast.models.least_squares import Design, solve
from termcast.models.offsets import FitSpec
from termcast.operators.keyed import deduplicate_terms, filter_non_null_keys
from termcast.operators.panel import prior_year_measure
from termcast.schema import DATE, ENROLLMENT, LABEL, SCHOOL, STUDENTS, TERM_KEY
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace


def _read_non_null_enrollments(workspace: Workspace, *columns: str) -> DataFrame:
    return deduplicate_terms(workspace.terms.read(), ENROLLMENT, *columns).filter(
        F.col(ENROLLMENT).isNotNull()
    )


def school_year_growth(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute total enrolment, participation rate and year-over-year growth per school and academic year.

    Growth compares only terms reported in both years, so a missing term is not counted as a decline.
    """
    terms = _read_non_null_enrollments(Workspace(spark, data_dir, work_dir), STUDENTS)
    terms = terms.withColumn("earlier", prior_year_measure())
    enrollment = F.col(ENROLLMENT)
    students = F.col(STUDENTS)
    participation = F.sum(F.when(students > 0, enrollment)) / F.sum(
        F.when(students > 0, students)
    )
    prior_total = F.sum("earlier")
    current_total = F.sum(F.when(F.col("earlier").isNotNull(), enrollment))
    return terms.groupBy(SCHOOL, academic_year(DATE).alias("academic_year")).agg(
        F.count("*").alias("n_terms"),
        F.sum(enrollment).alias("enrollment"),
        participation.alias("participation"),
        F.count("earlier").alias("matched_terms"),
        F.when(prior_total > 0, current_total / prior_total - 1).alias("growth"),
    )


def seasonal_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Divide each school's mean enrolment per term label by its overall mean, and flag its peak term."""
    terms = filter_non_null_keys(
        _read_non_null_enrollments(Workspace(spark, data_dir, work_dir), LABEL), [LABEL]
    )
    # Repartition by school so the aggregation and the windows share one shuffle.
    grouped = terms.repartition(SCHOOL).groupBy(SCHOOL, LABEL)
    seasonal_totals = grouped.agg(
        F.count("*").alias("n"), F.sum(ENROLLMENT).alias("total")
    )
    school_window = Window.partitionBy(SCHOOL)
    mean = F.col("total") / F.col("n")
    school_mean = F.sum("total").over(school_window) / F.sum("n").over(school_window)
    return seasonal_totals.select(
        SCHOOL,
        LABEL,
        "n",
        mean.alias("mean_enrollment"),
        F.when(school_mean > 0, mean / school_mean).alias("seasonal_index"),
        (F.row_number().over(school_window.orderBy(mean.desc(), LABEL)) == 1).alias(
            "is_peak"
        ),
    )


def school_trend_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a linear trend to each school's quarterly enrolment and forecast one term ahead."""
    terms = _read_non_null_enrollments(Workspace(spark, data_dir, work_dir)).withColumn(
        "x", quarter_number(DATE)
    )
    covariance = F.covar_pop("x", ENROLLMENT)
    slope = F.when(has_multiple_values("x"), F.try_divide(covariance, F.var_pop("x")))

    def predict_at(quarter: Column) -> Column:
        return F.avg(ENROLLMENT) + slope * (
            quarter * F.count("*") - F.sum("x")
        ) / F.count("*")

    return terms.groupBy(SCHOOL).agg(
        F.count("*").alias("n"),
        predict_at(F.min("x")).alias("intercept"),
        slope.alias("slope"),
        F.when(
            has_multiple_values(ENROLLMENT),
            F.try_divide(slope * covariance, F.var_pop(ENROLLMENT)),
        ).alias("r2"),
        predict_at(F.max("x") + 1).alias("next_forecast"),
    )


def school_term_effects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each enrolment with the value predicted by school and term fixed effects.

    The effects are fitted jointly on a log scale, since schools cover different terms and simple means would confound
    them. A `ratio` of 1 means the enrolment matches the prediction.
    """
    terms = _read_non_null_enrollments(Workspace(spark, data_dir, work_dir)).filter(
        F.col(ENROLLMENT) >= 0
    )
    panel = materialize(
        terms.select("id", *TERM_KEY, F.log1p(ENROLLMENT).alias("level"))
    )
    model = solve(
        panel,
        Design(target="level", numeric=(), entity=SCHOOL, period=DATE),
        [FitSpec(penalty=0.0)],
    )
    ratio = F.exp(F.col("level") - F.col("prediction"))
    return model.predict(panel, F.lit(0)).select("id", *TERM_KEY, ratio.alias("ratio"))
