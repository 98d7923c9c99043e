"""Order-dependent window operations that scale to large or skewed groups.

A window sends a whole group to one task, which fails when one school holds a third of the table or when the
whole table is one sequence. This module samples the rows to detect large groups and range-partitions each into
slices of similar size. Windows run within (group, slice), and the few values needed across slice boundaries are
propagated separately. Sampling affects only the partitioning, never the result.

`order` is ascending with nulls first and must be unique within a group. The input is read several times,
so it should be a stored or materialized table.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from termcast.functions.values import all_of, as_column, prevent_inlining

MIN_SLICES = 64
MAX_ROWS_PER_SLICE = 4_000_000
SAMPLES_PER_SLICE = 16

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Slices:
    """Range-partition large groups into slices, exposing the input with a `_slice` index as `rows`.

    Cut point k is the first row of slice k + 1; groups without cut points are in slice 0. Each cut point holds
    that row's `key` and any `extra_cols`. The cut points are embedded in the plan as a literal, so a retried task
    assigns every row to the same slice.
    """

    def __init__(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order: Sequence[Column | str],
        min_slices: int = 1,
        **extra_cols: str,
    ):
        self._group = group_cols
        key = F.struct(
            *group_cols,
            *[
                as_column(column).alias(f"_order{index}")
                for index, column in enumerate(order)
            ],
        )
        key = key.cast(df.select(key).schema[0].dataType.toNullable())
        group_hash = F.xxhash64(F.lit(0), *group_cols)
        cut = F.struct(
            key.alias("key"),
            *[F.col(column).alias(name) for name, column in extra_cols.items()],
        )
        cuts, self.n_cuts, hashes = _sample_slice_boundaries(
            df, group_hash, cut, min_slices
        )

        is_large_group = (
            F.expr(f"_hash IN ({', '.join(map(str, hashes))})")
            if hashes
            else F.lit(False)
        )
        keyed_df = df.withColumn("_hash", group_hash).withColumn(
            "_key", prevent_inlining(F.when(is_large_group, key))
        )
        self.rows = _with_slice_index(keyed_df, cuts, self.n_cuts).drop("_hash", "_key")
        self.window = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
        self.opening_cut = F.get(cuts, F.col("_slice") - 1)
        self.closing_cut = F.get(cuts, F.col("_slice"))

    def divides_group(self, cut: Column) -> Column:
        return all_of(
            [
                cut.isNotNull(),
                *[cut["key"][name].eqNullSafe(F.col(name)) for name in self._group],
            ]
        )


def compute_slice_count(n_rows: int, min_slices: int = 1) -> int:
    """Return the slice count. Count and size both grow with `n_rows`, with size capped near MAX_ROWS_PER_SLICE."""
    return max(
        min_slices, MIN_SLICES, math.isqrt(n_rows) // 8, n_rows // MAX_ROWS_PER_SLICE
    )


def _sample_slice_boundaries(
    df: DataFrame, group_hash: Column, cut: Column, min_slices: int
) -> tuple[Column, int, list[int]]:
    """Sample SAMPLES_PER_SLICE rows per slice and pick quantile cut points for groups that span multiple slices.

    Returns the cut points as a sorted array, its length and the hashes of those groups.
    """
    n_rows = max(df.count(), 1)
    n_slices = compute_slice_count(n_rows, min_slices)
    step = max(min(SAMPLES_PER_SLICE, n_rows // n_slices), 2)
    sample_df = df.select(group_hash.alias("hash"), cut.alias("cut")).sample(
        min(step * n_slices / n_rows, 1.0), seed=0
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list("cut")),
        lambda _, index: (index > 0) & (index % step == 0),
    )
    large_groups_df = (
        sample_df.groupBy("hash")
        .agg(quantiles.alias("cuts"))
        .filter(F.size("cuts") > 0)
    )
    all_cuts = F.flatten(F.collect_list("cuts"))
    summary_df = large_groups_df.agg(
        F.to_json(all_cuts, _LOSSLESS_JSON_OPTIONS),
        F.size(all_cuts),
        F.collect_list("hash"),
    )
    cuts_json, n_cuts, hashes = summary_df.first()
    return (
        F.sort_array(
            F.from_json(
                F.lit(cuts_json),
                ArrayType(sample_df.schema["cut"].dataType),
                _LOSSLESS_JSON_OPTIONS,
            )
        ),
        n_cuts,
        hashes,
    )


def _with_slice_index(df: DataFrame, cuts: Column, n_cuts: int) -> DataFrame:
    """Add `_slice`, the number of cut points less than or equal to `_key`, using binary search.

    The search is unrolled into one column per step because Spark compiles those but would interpret a lambda.
    """
    slice_index = F.col("_slice")
    df = df.withColumn("_slice", F.lit(0))
    for stride in (1 << power for power in reversed(range(n_cuts.bit_length()))):
        at_or_after_cut = (
            F.col("_key") >= F.get(cuts, slice_index + (stride - 1))["key"]
        )
        df = df.withColumn(
            "_slice",
            F.when(at_or_after_cut, slice_index + stride).otherwise(slice_index),
        )
    return df.withColumn("_slice", prevent_inlining(slice_index))


def with_next_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Add column `name` with the `value` of the group's next row, or null for its last row. Requires one shuffle."""
    slices = Slices(df, group_cols, order, value=value)
    has_next_row = F.lead(F.lit(True), 1, False).over(slices.window)
    next_value = F.when(has_next_row, F.lead(value).over(slices.window)).when(
        slices.divides_group(slices.closing_cut), slices.closing_cut["value"]
    )
    return slices.rows.withColumn(name, next_value).drop("_slice")


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named aggregates over all preceding rows in the group. `sums` start at 0 and `maxima` at null.

    The group columns must not be null.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = [(name, F.sum, value) for name, value in sums.items()]
    aggregates += [(name, F.max, value) for name, value in maxima.items()]
    slices = Slices(df, group_cols, order)

    # Only a slice's first and last groups can cross its boundaries, which limits the broadcast to two rows per slice.
    split_groups_df = slices.rows.filter(
        slices.divides_group(slices.opening_cut)
        | slices.divides_group(slices.closing_cut)
    )
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs_df = (
        split_groups_df.groupBy(*group_cols, "_slice")
        .agg(*[agg_fn(value).alias(name) for name, agg_fn, value in aggregates])
        .select(
            *group_cols,
            "_slice",
            *[
                agg_fn(name).over(preceding_slices).alias(f"_{name}")
                for name, agg_fn, _ in aggregates
            ],
        )
    )

    preceding_rows = slices.window.rowsBetween(Window.unboundedPreceding, -1)
    local_aggs_df = slices.rows.withColumns(
        {name: agg_fn(value).over(preceding_rows) for name, agg_fn, value in aggregates}
    )
    return local_aggs_df.join(
        F.broadcast(prefix_aggs_df), [*group_cols, "_slice"], "left"
    ).select(
        *df.columns,
        *[(F.zeroifnull(name) + F.zeroifnull(f"_{name}")).alias(name) for name in sums],
        *[F.greatest(name, f"_{name}").alias(name) for name in maxima],
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group."""
    return with_preceding_aggregates(
        df, group_cols, order, sums={name: F.lit(1)}
    ).withColumn(name, F.col(name) + 1)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add column `name` with consecutive global row numbers from `start`. Only slice sizes are collected."""
    slices = Slices(df, [], order)
    slice_sizes = dict(slices.rows.groupBy("_slice").count().collect())
    offsets = np.cumsum(
        [
            start - 1,
            *[
                slice_sizes.get(index, 0)
                for index in range(max(slice_sizes, default=0))
            ],
        ]
    )
    row_number = F.lit(offsets)[F.col("_slice")] + F.row_number().over(slices.window)
    return slices.rows.withColumn(name, row_number).drop("_slice")
