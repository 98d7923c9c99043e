"""Feature preparation for model training and inference."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.functions.values import sum_columns, all_of, all_present, is_finite
from termcast.operators.keyed import filter_non_null_keys, last_per_key
from termcast.operators.panel import with_next_row_target
from termcast.schema import (
    CATEGORICAL_FEATURES,
    DATE,
    ENROLLMENT,
    FEATURES,
    LAG1,
    LAG2,
    NEXT_ENROLLMENT,
    POPULATIONS,
    REASON_COUNTS,
    SCENARIO_INPUTS,
    SCHOOL,
    STUDENTS,
    STUDY_YEAR_COUNTS,
    TREND,
    require_columns,
)

# A term's enrolment breakdowns are not available at prediction time.
LEAKAGE_COLUMNS = (*STUDY_YEAR_COUNTS, *REASON_COUNTS)
UNUSED_COLUMNS = ("year", DATE)


def feature_list(names: Iterable[str]) -> tuple[str, ...]:
    """Return the deduplicated feature names in canonical order.

    Raises `ValueError` if `names` is empty, or includes the date column or a column that leaks the target.
    """
    names = set(names)
    if leakage_columns := names & {*LEAKAGE_COLUMNS, NEXT_ENROLLMENT, "target"}:
        raise ValueError(
            f"These columns leak the outcome and cannot be features: {', '.join(sorted(leakage_columns))}"
        )
    if not names or DATE in names:
        raise ValueError(
            f"A model needs at least one feature, and only numbers besides {' and '.join(CATEGORICAL_FEATURES)}"
        )
    return (
        *[name for name in FEATURES if name in names],
        *sorted(names.difference(FEATURES)),
    )


def get_categorical_features(features: Sequence[str]) -> tuple[str, ...]:
    return tuple(name for name in CATEGORICAL_FEATURES if name in features)


def get_numeric_features(features: Sequence[str]) -> tuple[str, ...]:
    return tuple(name for name in features if name not in CATEGORICAL_FEATURES)


def build_modelling_table(
    terms_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the id, the features as stored and the next row's enrolment, excluding leakage and unused columns."""
    require_columns(
        terms_df,
        ["id", *features, ENROLLMENT, *LEAKAGE_COLUMNS, *UNUSED_COLUMNS],
        "preprocessing",
    )
    return with_next_row_target(terms_df).select("id", *features, NEXT_ENROLLMENT)


def has_finite_numeric_features(features: Sequence[str] = FEATURES) -> Column:
    return all_of(is_finite(name) for name in get_numeric_features(features))


def build_training_examples(
    terms_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows that have a `target` and whose `features` are all non-null and finite.

    The id, date and default features are also retained as dimensions for error analysis.
    """
    columns = list(
        dict.fromkeys(
            [
                "id",
                DATE,
                *[name for name in FEATURES if name in terms_df.columns],
                *features,
            ]
        )
    )
    require_columns(terms_df, [*columns, SCHOOL, ENROLLMENT], "training")
    has_valid_features = all_present(
        get_categorical_features(features)
    ) & has_finite_numeric_features(features)
    return (
        with_next_row_target(terms_df, "target")
        .filter(has_valid_features)
        .select(*columns, "target")
    )


def get_latest_terms(
    terms_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each school's latest dated row, which serves as its forecast origin."""
    columns = list(dict.fromkeys(["id", DATE, ENROLLMENT, *FEATURES, *features]))
    require_columns(terms_df, columns, "forecasting")
    return last_per_key(
        filter_non_null_keys(terms_df.select(*columns)), [SCHOOL], [DATE, "id"]
    )


def with_derived_features(requests_df: DataFrame) -> DataFrame:
    """Add the student total and trend to what-if requests, since planners do not enter these two features."""
    require_columns(
        requests_df, [*CATEGORICAL_FEATURES, *SCENARIO_INPUTS], "what-if requests"
    )
    return requests_df.withColumns(
        {STUDENTS: sum_columns(POPULATIONS), TREND: F.try_subtract(LAG1, LAG2)}
    )
