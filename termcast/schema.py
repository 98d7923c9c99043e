"""Column names, column groups and table schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SCHOOL = "school"
DATE = "term_start_date"
LABEL = "term_label"
ENROLLMENT = "enrollment_this_term"
STUDENTS = "total_students_in_school"
CREDITS = "avg_remaining_credits"
LAG1 = "prev_term_enrollment"
LAG2 = "prev2_term_enrollment"
TREND = "recent_trend"
NEXT_ENROLLMENT = "enrollment_next_term"

# The business key of a term. It is not enforced, so keys may be null or duplicated.
TERM_KEY = (SCHOOL, DATE)

POPULATIONS = tuple(f"school_year{year}_population" for year in range(1, 5))
STUDY_YEAR_COUNTS = tuple(f"enrolled_year{year}" for year in range(1, 5))
REASON_COUNTS = ("num_compulsory", "num_ge", "num_elective", "num_other")

# Columns a school reports for each term, in the order used by the table and the CSV interchange format.
TERM_COLUMNS = (
    DATE,
    "year",
    LABEL,
    SCHOOL,
    *POPULATIONS,
    STUDENTS,
    *STUDY_YEAR_COUNTS,
    ENROLLMENT,
    *REASON_COUNTS,
    CREDITS,
    LAG1,
    LAG2,
    TREND,
)

CATEGORICAL_FEATURES = (SCHOOL, LABEL)
NUMERIC_FEATURES = (*POPULATIONS, STUDENTS, CREDITS, LAG1, LAG2, TREND)
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)

# User-supplied inputs for a what-if scenario; the student total and the trend are derived.
SCENARIO_INPUTS = (*POPULATIONS, CREDITS, LAG1, LAG2)

METRICS = ("mae", "rmse", "r2", "mape")

_NON_INTEGER_TYPES = {
    DATE: DateType(),
    LABEL: StringType(),
    SCHOOL: StringType(),
    CREDITS: DoubleType(),
}
_METRIC_FIELDS = [StructField(name, DoubleType()) for name in METRICS]

TERM_SCHEMA = StructType(
    [
        StructField(name, _NON_INTEGER_TYPES.get(name, LongType()))
        for name in TERM_COLUMNS
    ]
)

STORED_TERM_SCHEMA = StructType([StructField("id", LongType()), *TERM_SCHEMA])

HISTORY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("model_version", StringType()),
        StructField("model_type", StringType()),
        StructField("training_date", StringType()),
        *_METRIC_FIELDS,
        StructField("model_path", StringType()),
    ]
)

FORECAST_SCHEMA = StructType(
    [
        StructField("forecast_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        StructField("history_id", LongType()),
        StructField("model_type", StringType()),
        StructField(SCHOOL, StringType()),
        StructField("target_date", DateType()),
        StructField("predicted_enrollment", DoubleType()),
    ]
)

REGISTRY_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", StringType()),
        StructField("description", StringType()),
        StructField("algorithms", ArrayType(StringType())),
        StructField("best_model", StringType()),
        StructField("metrics", StructType(_METRIC_FIELDS)),
        StructField("note", StringType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], purpose: str
) -> None:
    """Raise an error listing any missing columns, which Spark's `drop` and explicit-schema reads silently ignore."""
    existing_columns = set(df.columns)
    missing = [name for name in required_columns if name not in existing_columns]
    if missing:
        raise MissingColumnsError(
            f"Missing columns for {purpose}: {', '.join(missing)}"
        )
