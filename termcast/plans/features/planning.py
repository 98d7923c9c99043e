"""Capacity planning metrics derived from the stored terms without a model."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.calendar import TERM_LABELS, academic_year
from termcast.functions.sums import split_by_shares
from termcast.functions.values import clip_lower
from termcast.operators.keyed import (
    deduplicate_terms,
    first_per_key,
    filter_non_null_keys,
)
from termcast.operators.panel import build_entity_window, with_running_stock
from termcast.schema import (
    DATE,
    ENROLLMENT,
    LABEL,
    POPULATIONS,
    SCHOOL,
    STUDENTS,
    TERM_KEY,
)
from termcast.sources.workspace import Workspace

# Planned percentage of a course's students in each of study years 1 to 4.
STUDY_YEAR_SHARES = (45, 35, 15, 5)


def allocate_study_years(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    shares: Sequence[int] = STUDY_YEAR_SHARES,
) -> DataFrame:
    """Allocate each stored enrolment across study years in proportion to `shares`, as integer counts."""
    terms = Workspace(spark, data_dir, work_dir).terms.read()
    allocations = enumerate(split_by_shares(ENROLLMENT, shares), start=1)
    return terms.select(
        "id",
        ENROLLMENT,
        *[count.alias(f"planned_year{year}") for year, count in allocations],
    )


def compulsory_pool(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the running balance of students yet to take the course, per compulsory school and term.

    The balance starts at the school's total student count. First-year intake is added at the start of each academic
    year and course takers are subtracted. `overdraw` counts reported takers in excess of the available balance.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    flows = workspace.terms.read().select(
        "id",
        *TERM_KEY,
        clip_lower(STUDENTS, 0).alias("students"),
        clip_lower(
            F.when(F.col(LABEL) == TERM_LABELS[0], F.col(POPULATIONS[0])), 0
        ).alias("inflow"),
        clip_lower("num_compulsory", 0).alias("takers"),
    )
    compulsory = deduplicate_terms(
        flows.join(
            workspace.source("schools").filter("compulsory"), SCHOOL, "left_semi"
        )
    )
    balances = with_running_stock(
        compulsory, initial="students", inflow="inflow", demand="takers"
    )
    overdraw = F.col("takers") - F.col("outflow")
    return balances.select(
        *TERM_KEY, "opening", "inflow", "outflow", "closing", overdraw.alias("overdraw")
    )


def _get_yearly_populations(workspace: Workspace) -> DataFrame:
    """Return the first complete population counts per school and academic year, with the prior year's in `before`."""
    complete_terms = filter_non_null_keys(
        deduplicate_terms(workspace.terms.read(), *POPULATIONS), POPULATIONS
    )
    terms_with_year = complete_terms.withColumn(
        "academic_year", academic_year(DATE)
    ).repartition(SCHOOL)
    yearly = first_per_key(terms_with_year, [SCHOOL, "academic_year"], [DATE])
    year_window = build_entity_window(period="academic_year")
    is_consecutive_year = (
        F.lag("academic_year").over(year_window) == F.col("academic_year") - 1
    )
    return yearly.withColumn(
        "before",
        F.when(is_consecutive_year, F.lag(F.struct(*POPULATIONS)).over(year_window)),
    )


def intake_vs_plan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each school's first-year intake per academic year with its planned range and compute annual growth.

    `status` is 'below', 'within' or 'above', or 'unplanned' if the school has no range.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    intake = F.col(POPULATIONS[0])
    prior_intake = F.col("before")[POPULATIONS[0]]
    status = (
        F.when(F.coalesce("min_intake", "max_intake").isNull(), "unplanned")
        .when(intake < F.col("min_intake"), "below")
        .when(intake > F.col("max_intake"), "above")
        .otherwise("within")
    )
    populations_with_plan = _get_yearly_populations(workspace).join(
        workspace.source("schools"), SCHOOL, "left"
    )
    return populations_with_plan.select(
        SCHOOL,
        "academic_year",
        intake.alias("intake"),
        "min_intake",
        "max_intake",
        status.alias("status"),
        F.when(prior_intake > 0, intake / prior_intake - 1).alias("growth"),
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the year-over-year cohort retention rate per school and study year.

    Apply the rates to this year's populations to get the inputs for a what-if request for next year.
    """
    transitions = [
        F.struct(
            F.lit(year).alias("study_year"),
            F.col("before")[from_col].alias("was"),
            F.col(to_col).alias("is"),
        )
        for year, (from_col, to_col) in enumerate(pairwise(POPULATIONS), start=1)
    ]
    cohorts = _get_yearly_populations(Workspace(spark, data_dir, work_dir)).select(
        SCHOOL, F.inline(F.array(*transitions))
    )
    return (
        cohorts.filter((F.col("was") > 0) & (F.col("is") >= 0))
        .groupBy(SCHOOL, "study_year")
        .agg(
            F.count("*").alias("n_cohorts"),
            F.sum("was").alias("students_before"),
            F.sum("is").alias("students_after"),
            (F.sum("is") / F.sum("was")).alias("retention"),
        )
    )
