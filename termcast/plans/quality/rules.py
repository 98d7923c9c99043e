"""Row-level validation rules for the stored table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.calendar import academic_year, term_label_from_date, term_start
from termcast.functions.sums import SUM_RULES
from termcast.functions.values import all_present, any_of, differs
from termcast.operators.sum_rules import check_sum_rules, repair_sums, require_sum_rules
from termcast.schema import (
    DATE,
    ENROLLMENT,
    LABEL,
    POPULATIONS,
    REASON_COUNTS,
    SCHOOL,
    STUDENTS,
    STUDY_YEAR_COUNTS,
    TERM_KEY,
)
from termcast.sources.workspace import Workspace


def sum_rule_check(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """For each of the three totals, count the rows where it does not equal the sum of its components.

    With `strict`, any violation raises a `SumRuleError` listing the violated rules.
    """
    terms = Workspace(spark, data_dir, work_dir).terms.read()
    if strict:
        require_sum_rules(terms)
    return check_sum_rules(terms)


def _build_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition, evaluated on term rows joined to `schools`."""
    count_cols = (
        *POPULATIONS,
        STUDENTS,
        *STUDY_YEAR_COUNTS,
        ENROLLMENT,
        *REASON_COUNTS,
    )
    compulsory = F.col("compulsory")
    return {
        "missing_key": ~all_present(TERM_KEY),
        "unknown_school": F.col(SCHOOL).isNotNull() & F.col("listed").isNull(),
        "negative_count": F.least(*count_cols) < 0,
        **{rule.name: rule.is_broken() for rule in SUM_RULES},
        "reason_not_allowed": (compulsory & (F.col("num_ge") > 0))
        | (~compulsory & (F.col("num_compulsory") > 0)),
    }


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the stored rows into `clean_terms` and `quarantined_terms`, and return the latter with their violations."""
    workspace = Workspace(spark, data_dir, work_dir)
    terms = workspace.terms.read()
    schools = workspace.source("schools").select(
        SCHOOL, "compulsory", F.lit(True).alias("listed")
    )
    reasons = F.concat_ws(
        ",",
        *[
            F.when(condition, name)
            for name, condition in _build_violation_conditions().items()
        ]
    )
    is_invalid = any_of(_build_violation_conditions().values()).eqNullSafe(True)
    validated = terms.join(schools, SCHOOL, "left").select(
        *terms.columns, F.when(is_invalid, reasons).alias("reasons")
    )
    clean_table = workspace.table("clean_terms")
    quarantine_table = workspace.table("quarantined_terms")
    quarantined = clean_table.replace_setting_aside(
        validated, "reasons", quarantine_table
    )
    return quarantined.select("id", *TERM_KEY, "reasons")


def repair_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write `repaired_terms` with all sum rules satisfied, and return each row's repaired values.

    The student total is recomputed from the populations. Enrollment is the source of truth: any shortfall in its
    components is assigned to the last study year and to the reason 'other'.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    repair_cols = (STUDENTS, STUDY_YEAR_COUNTS[-1], REASON_COUNTS[-1])
    original = workspace.terms.read().withColumn("before", F.struct(*repair_cols))
    repaired = (
        repair_sums(original)
        .withColumn("changed", differs("before", F.struct(*repair_cols)))
        .drop("before")
    )
    written = workspace.table("repaired_terms").replace(repaired)
    require_sum_rules(written, allow_null_totals=True)
    return written.select("id", ENROLLMENT, *repair_cols, "changed")


def calendar_mismatches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List rows whose date is not their term's start, with the expected date and the date-derived year and label."""
    terms = Workspace(spark, data_dir, work_dir).terms.read()
    derived_cols = {
        "expected_date": term_start("year", LABEL),
        "date_year": academic_year(DATE),
        "date_label": term_label_from_date(DATE),
    }
    comparison = terms.select("id", DATE, "year", LABEL).withColumns(derived_cols)
    return comparison.filter(F.col(DATE).isNull() | differs(DATE, "expected_date"))
