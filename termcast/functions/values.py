"""Null- and NaN-aware column helpers."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that `value` is neither infinite nor NaN (which Spark orders above infinity). Null input returns null."""
    column = as_column(value)
    return (column > -math.inf) & (column < math.inf)


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def differs(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality: null equals null and NaN equals NaN."""
    return ~as_column(left).eqNullSafe(as_column(right))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_present(column_names: Iterable[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in column_names)


def sum_columns(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum, or null if any operand is null or the sum overflows 64 bits."""
    return reduce(F.try_add, map(as_column, columns))


def row_total(column_names: Iterable[str]) -> Column:
    """Return the row-wise sum, treating nulls as 0."""
    return sum_columns(F.zeroifnull(name) for name in column_names)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def clip_lower(value: Column | str, lower_bound: float) -> Column:
    """Clip `value` to at least `lower_bound`. Nulls are also replaced with `lower_bound`."""
    return F.greatest(as_column(value), F.lit(lower_bound))


def map_values(value: Column | str, mapping: Mapping) -> Column:
    """Look up `value` in a small constant mapping, returning null if there is no match."""
    return F.coalesce(
        *[F.when(as_column(value) == key, mapped) for key, mapped in mapping.items()],
        F.lit(None)
    )


def explode_labels(name_col: str, value_col: str, **labels: Column) -> Column:
    """Unpivot `labels` into one row per entry, with its name in `name_col` and its string value in `value_col`."""
    entries = [
        F.struct(F.lit(k).alias(name_col), v.cast("string").alias(value_col))
        for k, v in labels.items()
    ]
    return F.inline(F.array(*entries))


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` in a generator so Spark does not inline the expression into downstream filters and joins."""
    return F.explode(F.array(value))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value. This aggregate is exact, unlike a zero-variance test."""
    return F.min(value) < F.max(value)
