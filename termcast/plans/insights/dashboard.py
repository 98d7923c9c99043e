"""Tables for dashboard pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.calendar import academic_year
from termcast.functions.values import explode_labels, row_total
from termcast.operators.keyed import deduplicate_terms, filter_non_null_keys
from termcast.operators.ordered import with_row_number
from termcast.schema import (
    DATE,
    ENROLLMENT,
    LABEL,
    REASON_COUNTS,
    SCHOOL,
    STUDY_YEAR_COUNTS,
)
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace

BREAKDOWNS = {"study_year": STUDY_YEAR_COUNTS, "reason": REASON_COUNTS}

# Theta sketches are exact up to 2 ** 14 distinct schools and typically within 0.8% beyond that.
SKETCH_SIZE_BITS = 14


def dashboard_overview(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, shown: int = 20
) -> DataFrame:
    """Return the first `shown` rows of the terms table in load order, each with the table's row and column counts."""
    terms = Workspace(spark, data_dir, work_dir).terms.read()
    # Find the cutoff from the id column alone, so Parquet predicate pushdown skips nearly all of the other 22 columns.
    (cutoff_id,) = (
        terms.select("id").orderBy("id").limit(shown).agg(F.max("id")).first()
    )
    first_rows = terms.filter(F.col("id") <= cutoff_id).select(
        F.struct("id", F.struct("*").alias("row")).alias("entry")
    )
    page = first_rows.agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return page.select(F.posexplode("entries").alias("index", "entry")).select(
        (F.col("index") + 1).alias("position"),
        "entry.row.*",
        F.lit(terms.count()).cast("bigint").alias("total_rows"),
        F.lit(len(terms.columns)).alias("total_columns"),
    )


def dashboard_insights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute three series in one pass: mean enrolment by school and by term label, and total enrolment by date.

    `position` is the row number within each series, ordered by label.
    """
    terms = Workspace(spark, data_dir, work_dir).terms.read()
    labels = explode_labels(
        "series",
        "label",
        by_school=F.col(SCHOOL),
        by_term=F.col(LABEL),
        by_date=F.col(DATE),
    )
    value = F.when(
        F.col("series") == "by_date", F.zeroifnull(F.sum("enrollment"))
    ).otherwise(F.avg("enrollment"))
    exploded = filter_non_null_keys(
        terms.select(labels, F.col(ENROLLMENT).cast("double").alias("enrollment")),
        ["label"],
    )
    points = materialize(exploded.groupBy("series", "label").agg(value.alias("value")))
    numbered = with_row_number(points, ["series"], ["label"], "position")
    return numbered.select("series", "label", "position", "value").orderBy(
        "series", "position"
    )


def enrollment_mix_by_term(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Break down each term's enrolment by study year and by reason, for compulsory and other schools."""
    workspace = Workspace(spark, data_dir, work_dir)
    terms = deduplicate_terms(
        workspace.terms.read(), *STUDY_YEAR_COUNTS, *REASON_COUNTS
    )
    terms = terms.join(workspace.source("schools"), SCHOOL, "left")
    school_kind = (
        F.when(F.col("compulsory"), "compulsory")
        .when(~F.col("compulsory"), "voluntary")
        .otherwise("unknown")
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for columns in BREAKDOWNS.values()
        for name in columns
    ]
    totals = terms.groupBy(DATE, school_kind.alias("school_kind")).agg(
        F.count("*").alias("n_schools"), *sums
    )
    components = [
        F.struct(
            F.lit(breakdown).alias("breakdown"),
            F.lit(name).alias("component"),
            "n_schools",
            F.col(name).alias("students"),
            F.try_divide(name, row_total(columns)).alias("share"),
        )
        for breakdown, columns in BREAKDOWNS.items()
        for name in columns
    ]
    return totals.select(DATE, "school_kind", F.inline(F.array(*components)))


def active_schools_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of schools with positive enrolment per term, per academic year and overall.

    Only the per-term sketches are built from the rows; yearly and overall counts merge those sketches.
    """
    terms = filter_non_null_keys(
        Workspace(spark, data_dir, work_dir).terms.read()
    ).filter(F.col(ENROLLMENT) > 0)
    # Hash the school name because sketches ignore empty strings, which are valid names here.
    sketch = F.theta_sketch_agg(F.xxhash64(SCHOOL), SKETCH_SIZE_BITS)
    term_sketches = terms.groupBy(DATE).agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )
    periods = explode_labels(
        "grain", "period", term=F.col(DATE), year=academic_year(DATE), all=F.lit("all")
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE_BITS))
    return (
        term_sketches.select(periods, "n_rows", "sketch")
        .groupBy("grain", "period")
        .agg(F.sum("n_rows").alias("n_rows"), estimate.alias("n_schools"))
    )
