"""Panel data repairs: standardize school names and term labels, and interpolate missing terms."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcast.functions.calendar import (
    TERM_LABELS,
    quarter_number,
    quarter_start,
    term_label_from_date,
)
from termcast.functions.values import differs
from termcast.operators.keyed import filter_non_null_keys, last_per_key
from termcast.runtime import register_pickle_by_value
from termcast.schema import DATE, ENROLLMENT, LABEL, SCHOOL, TERM_KEY
from termcast.sources.scratch import leaves_no_scratch, materialize
from termcast.sources.workspace import Workspace

register_pickle_by_value(__name__)


@leaves_no_scratch
def unify_spellings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored table with canonical school names and term labels, and return the changed rows.

    Spellings match if they differ only in case, leading or trailing spaces, or Unicode composition. Names in the
    `schools` table are unchanged. Any other name maps to its first match in that table, falling back to its most
    frequent spelling. Labels are normalized only if they match one of the four known labels. No rows are dropped,
    so this may introduce duplicate keys.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    terms = workspace.terms.read()
    name_mapping = materialize(
        _build_school_name_mapping(terms, workspace.source("schools"))
    )
    normalized_label = F.lower(F.trim(LABEL))
    corrections = {
        "stored_school": F.col(SCHOOL),
        "stored_label": F.col(LABEL),
        SCHOOL: F.coalesce("chosen", SCHOOL),
        LABEL: F.when(normalized_label.isin(*TERM_LABELS), normalized_label).otherwise(
            F.col(LABEL)
        ),
    }
    written = workspace.terms.replace(
        terms.join(name_mapping, SCHOOL, "left").withColumns(corrections).drop("chosen")
    )
    changed = written.filter(
        differs("stored_school", SCHOOL) | differs("stored_label", LABEL)
    )
    report = changed.select("id", "stored_school", "stored_label", SCHOOL, LABEL)
    return report.toDF("id", SCHOOL, LABEL, "new_school", "new_term_label")


def fill_missing_terms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one enrollment value per school and term, from the school's first report to its last.

    Rows are deduplicated by school and calendar quarter, keeping the last one loaded. Missing terms are linearly
    interpolated between the adjacent reports and flagged with `is_filled`.
    """
    reports = filter_non_null_keys(
        Workspace(spark, data_dir, work_dir).terms.read(), [*TERM_KEY, ENROLLMENT]
    )
    reports = reports.select(
        SCHOOL,
        quarter_number(DATE).alias("quarter"),
        "id",
        F.col(ENROLLMENT).cast("double"),
    )
    school_window = Window.partitionBy(SCHOOL).orderBy("quarter")
    enrollment = F.col(ENROLLMENT)
    gap, delta = (
        F.lead(value).over(school_window) - value
        for value in (F.col("quarter"), enrollment)
    )
    intervals = last_per_key(reports, [SCHOOL, "quarter"], ["id"]).withColumns(
        {"gap": gap, "rise": delta}
    )

    step = F.col("step")
    start_date = quarter_start(F.col("quarter") + step)
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.coalesce("gap", F.lit(1)) - 1))
    ).select(
        SCHOOL,
        start_date.alias(DATE),
        term_label_from_date(start_date).alias(LABEL),
        F.when(step == 0, F.col("id")).alias("id"),
        F.when(step == 0, enrollment)
        .otherwise(enrollment + F.col("rise") * step / F.col("gap"))
        .alias("enrollment"),
        (step > 0).alias("is_filled"),
    )


def _normalize_names(names: pa.Array) -> pa.Array:
    """Trim, lowercase and NFC-normalize the distinct names in Python, since Spark lacks Unicode normalization."""
    return pa.array(
        [
            unicodedata.normalize("NFC", name.strip(" ").lower())
            for name in names.to_pylist()
        ],
        pa.string(),
    )


def _build_school_name_mapping(terms: DataFrame, schools: DataFrame) -> DataFrame:
    """Return (school, chosen) rows mapping each non-canonical stored spelling to its canonical name."""
    names = terms.select(SCHOOL, F.lit(False).alias("listed")).union(
        schools.select(SCHOOL, F.lit(True))
    )
    spellings = (
        filter_non_null_keys(names, [SCHOOL])
        .groupBy(SCHOOL)
        .agg(F.max("listed").alias("listed"), F.count("*").alias("n"))
    )
    spellings = materialize(
        spellings.withColumn("plain", F.arrow_udf(_normalize_names, "string")(SCHOOL))
    )
    sort_key = F.struct(
        ~F.col("listed"), F.when(F.col("listed"), 0).otherwise(-F.col("n")), SCHOOL
    )
    canonical = spellings.groupBy("plain").agg(
        F.min_by(SCHOOL, sort_key).alias("chosen")
    )
    return (
        spellings.filter(~F.col("listed"))
        .join(canonical, "plain")
        .filter(f"{SCHOOL} != chosen")
        .select(SCHOOL, "chosen")
    )
