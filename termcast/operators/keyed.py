"""Deduplication by key and surrogate id generation.

Deduplication uses aggregation rather than window ranking: partial aggregation reduces each task's input to
one row per key, so a key with millions of duplicates shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from termcast.functions.values import all_present
from termcast.operators.ordered import with_global_row_number
from termcast.schema import TERM_KEY

# The most recently sent update to a term takes precedence; arrival order only breaks ties.
UPDATE_ORDER = ("sent_at", "update_id")


def filter_non_null_keys(rows: DataFrame, keys: Sequence[str] = TERM_KEY) -> DataFrame:
    """Return the rows where every key column is non-null."""
    return rows.filter(all_present(keys))


def filter_null_keys(rows: DataFrame, keys: Sequence[str] = TERM_KEY) -> DataFrame:
    """Return the rows where any key column is null (the complement of `filter_non_null_keys`)."""
    return rows.filter(~all_present(keys))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order` per key (nulls sort first), plus any named per-key aggregates."""
    return _deduplicate_by_key(rows, keys, order, F.max_by, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest `order` per key (nulls sort first), plus any named per-key aggregates."""
    return _deduplicate_by_key(rows, keys, order, F.min_by, aggregates)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func,
    aggregates: dict,
) -> DataFrame:
    retained_columns = [name for name in rows.columns if name not in aggregates]
    value_columns = [name for name in retained_columns if name not in keys]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if len(order) == 1 and all(
        isinstance(rows.schema[name].dataType, NumericType) for name in value_columns
    ):
        # Aggregating numeric columns individually lets Spark use hash aggregation. Anything else falls back to
        # sort aggregation, which performs best on a single struct.
        deduplicated_df = rows.groupBy(*keys).agg(
            *[agg_func(name, order[0]).alias(name) for name in value_columns],
            *extra_aggs
        )
    else:
        deduplicated_df = rows.groupBy(*keys).agg(
            agg_func(F.struct(*value_columns), F.struct(*order)).alias("_row"),
            *extra_aggs
        )
        deduplicated_df = deduplicated_df.select("*", "_row.*")
    return deduplicated_df.select(*retained_columns, *aggregates)


def deduplicate_terms(terms_df: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently loaded row for each school and date.

    If `columns` are given, only the id, the key and those columns are selected.
    """
    return last_per_key(
        filter_non_null_keys(
            terms_df.select("id", *TERM_KEY, *columns) if columns else terms_df
        ),
        TERM_KEY,
        ["id"],
    )


def winning_updates(updates: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest update for each school and date, according to `UPDATE_ORDER`."""
    return last_per_key(
        filter_non_null_keys(updates), TERM_KEY, UPDATE_ORDER, **aggregates
    )


def get_max_id(rows: DataFrame) -> int:
    return rows.agg(F.max("id")).first()[0] or 0


def with_sequential_ids(rows: DataFrame, order: Sequence[str], after: int) -> DataFrame:
    """Prepend an `id` column of consecutive values starting at `after` + 1, assigned in the given order."""
    return with_global_row_number(rows, order, "id", start=after + 1).select(
        "id", *rows.columns
    )
