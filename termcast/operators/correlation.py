"""Pairwise Pearson correlations, each computed over the rows where both columns are finite."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termcast.functions.values import is_finite, has_multiple_values
from termcast.operators.summaries import unpivot_finite_values, map_indices_to_names
from termcast.runtime import register_pickle_by_value
from termcast.sources.scratch import materialize

register_pickle_by_value(__name__)

_MOMENT_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, aa double, bb double, ab double"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_a, column_b, n and corr for every ordered pair of `columns`; corr is null if either is constant.

    Hundreds of aggregates in one query exceed Spark's codegen limits, so each task reduces its partition to
    central moments using matrix products. Spark then merges one row of moments per partition and column pair.
    """
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    moments_df = numeric_df.mapInArrow(_compute_partition_moments, _MOMENT_SCHEMA)

    # Shift partition means by their minimum so that a constant column's sum of squares stays exactly zero.
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    shifted_df = moments_df.withColumns(
        {
            mean: F.col(mean) - F.min(mean).over(pair_window)
            for mean in ("mean_a", "mean_b")
        }
    )

    def pool_moment(first: str, second: str) -> Column:
        left = F.col(f"mean_{first}")
        right = F.col(f"mean_{second}")
        return (
            F.sum(first + second)
            + F.sum(n * left * right)
            - F.sum(n * left) * F.sum(n * right) / F.sum(n)
        )

    n_columns = len(columns)
    upper_triangle_df = shifted_df.groupBy("a", "b").agg(
        F.sum(n).cast("bigint").alias("n"),
        _pearson(
            pool_moment("a", "b"), pool_moment("a", "a"), pool_moment("b", "b")
        ).alias("corr"),
    )
    # Both sides of this join have at most one row per pair of columns.
    row_index = F.floor(F.col("id") / n_columns).cast("int")
    column_index = (F.col("id") % n_columns).cast("int")
    pairs_df = df.sparkSession.range(n_columns * n_columns, numPartitions=1).select(
        F.lit(list(columns))[row_index].alias("column_a"),
        F.lit(list(columns))[column_index].alias("column_b"),
        F.least(row_index, column_index).alias("a"),
        F.greatest(row_index, column_index).alias("b"),
    )
    return (
        pairs_df.join(F.broadcast(upper_triangle_df), ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["n"])
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str, entity: str
) -> DataFrame:
    """Return each column's n, its correlation `corr` with `target`, and `within_corr` after removing entity means.

    The input is aggregated once, by entity. Each total sum of squares is the within-entity sum plus the
    between-entity sum, which requires broadcasting one row per column.
    """
    values_df = unpivot_finite_values(
        df.filter(is_finite(target)), columns, keep=[entity, target]
    )
    sides = {"a": F.col("value"), "b": F.col(target)}
    count = F.count("*")
    n = F.col("n")
    both_vary = has_multiple_values("value") & has_multiple_values(target)
    entity_stats_df = values_df.groupBy("place", F.col(entity).alias("entity")).agg(
        count.alias("n"),
        *[
            _exact_if_constant(column, F.avg(column)).alias(f"mean_{side}")
            for side, column in sides.items()
        ],
        F.when(has_multiple_values("value"), count * F.var_pop("value"))
        .otherwise(0.0)
        .alias("aa"),
        F.when(has_multiple_values(target), count * F.var_pop(target))
        .otherwise(0.0)
        .alias("bb"),
        F.when(both_vary, count * F.covar_pop("value", target))
        .otherwise(0.0)
        .alias("ab"),
    )
    entity_stats_df = materialize(entity_stats_df.drop("entity"))
    means = {side: F.col(f"mean_{side}") for side in sides}
    grand_means_df = entity_stats_df.groupBy("place").agg(
        *[
            _exact_if_constant(mean, F.sum(n * mean) / F.sum(n)).alias(f"centre_{side}")
            for side, mean in means.items()
        ]
    )

    def compute_total_moment(moment: str) -> Column:
        left_deviation, right_deviation = (
            means[side] - F.col(f"centre_{side}") for side in moment
        )
        return F.sum(F.col(moment) + n * left_deviation * right_deviation)

    moments = ("ab", "aa", "bb")
    grouped_by_column = entity_stats_df.join(
        F.broadcast(grand_means_df), "place"
    ).groupBy("place")
    correlations_df = grouped_by_column.agg(
        F.sum(n).alias("n"),
        _pearson(*map(compute_total_moment, moments)).alias("corr"),
        _pearson(*map(F.sum, moments)).alias("within_corr"),
    )
    return map_indices_to_names(correlations_df, columns, "column_name").fillna(
        0, ["n"]
    )


def _exact_if_constant(column: Column, mean: Column) -> Column:
    """Return the value of `column` if it is constant, else `mean`, so rounding cannot give a constant any variance."""
    return F.when(F.min(column) < F.max(column), mean).otherwise(F.min(column))


def _pearson(
    sum_products: Column, sum_squares_a: Column, sum_squares_b: Column
) -> Column:
    corr = sum_products / (F.sqrt(sum_squares_a) * F.sqrt(sum_squares_b))
    return F.when(
        (sum_squares_a > 0) & (sum_squares_b > 0),
        F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0)),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row of moments per column pair (a <= b) that has any jointly finite values in this partition."""
    total = None
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_complete = np.isfinite(values).all(axis=1)
        for compute_moments, subset in (
            (_compute_dense_moments, values[is_complete]),
            (_compute_pairwise_moments, values[~is_complete]),
        ):
            if len(subset):
                total = (
                    compute_moments(subset)
                    if total is None
                    else _merge_moments(total, compute_moments(subset))
                )
    if total is not None:
        n, mean, sum_squares, sum_products = total
        a, b = (index.astype(np.int32) for index in np.nonzero(np.triu(n)))
        columns = [
            a,
            b,
            n[a, b],
            mean[a, b],
            mean[b, a],
            sum_squares[a, b],
            sum_squares[b, a],
            sum_products[a, b],
        ]
        yield pa.record_batch(
            columns, names=[field.split()[0] for field in _MOMENT_SCHEMA.split(",")]
        )


def _compute_dense_moments(values: np.ndarray) -> np.ndarray:
    """Return the count, mean, and centred sums of squares and cross-products as square matrices.

    Entry [a, b] describes column a over the rows where column b is also finite.
    """
    mean = values[0] + (values - values[0]).mean(axis=0)
    deviations = values - mean
    sum_products = deviations.T @ deviations
    return np.stack(
        np.broadcast_arrays(
            len(values), mean[:, None], np.diag(sum_products)[:, None], sum_products
        )
    )


def _compute_pairwise_moments(values: np.ndarray) -> np.ndarray:
    """Compute the same moments as `_compute_dense_moments`, using pairwise deletion for missing values."""
    n_columns = values.shape[1]
    finite_mask = np.isfinite(values)
    values = np.where(finite_mask, values, 0.0)
    moments = np.empty((4, n_columns, n_columns))
    for b in range(n_columns):
        pair_mask = finite_mask & finite_mask[:, [b]]
        n = pair_mask.sum(axis=0)
        first_valid_rows = pair_mask.argmax(axis=0)
        shift = values[first_valid_rows, np.arange(n_columns)]
        mean = shift + ((values - shift) * pair_mask).sum(axis=0) / np.maximum(n, 1)
        deviations = (values - mean) * pair_mask
        shifted_b = values[:, [b]] - values[first_valid_rows, b]
        moments[:, :, b] = (
            n,
            mean,
            (deviations**2).sum(axis=0),
            (deviations * shifted_b).sum(axis=0),
        )
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    delta = right[1] - left[1]
    mean = np.where(left[0] > 0, left[1] + delta * right_weight, right[1])
    weighted_delta = delta * left[0] * right_weight
    return np.stack(
        [
            n,
            mean,
            left[2] + right[2] + weighted_delta * delta,
            left[3] + right[3] + weighted_delta * delta.T,
        ]
    )
