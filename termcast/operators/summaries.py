"""Grouped means, column profiling and distribution drift between two tables.

Every DataFrame broadcast in this module has one row per input column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from termcast.functions.values import finite_or_null, is_finite
from termcast.operators.keyed import filter_non_null_keys
from termcast.operators.ordered import with_preceding_aggregates
from termcast.schema import ENROLLMENT
from termcast.sources.scratch import materialize


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_columns if name not in exclude]


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value: the `keep` columns, `place` (the index in `columns`) and `value`."""
    exploded = F.posexplode(F.array(*[F.col(name).cast("double") for name in columns]))
    return df.select(*keep, exploded.alias("place", "value")).filter(is_finite("value"))


def map_indices_to_names(
    indexed_df: DataFrame, names: Sequence[str], output_column: str
) -> DataFrame:
    """Replace the `place` index with its entry in `names`, adding a row of nulls for each name without a result."""
    names_df = indexed_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(names))).alias("place", output_column)
    )
    return names_df.join(F.broadcast(indexed_df), "place", "left").drop("place")


def compute_group_means(
    df: DataFrame, keys: Sequence[str], measure: str = ENROLLMENT
) -> DataFrame:
    """Return the count `n` and `mean` of non-null measure values for each non-null key."""
    return (
        filter_non_null_keys(df, keys)
        .groupBy(*keys)
        .agg(F.count(measure).alias("n"), F.avg(measure).alias("mean"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, missing count (null, NaN, infinite), exact distinct count and numeric stats.

    All columns are profiled in one pass. Each task pre-aggregates equal values before the shuffle, which is keyed
    by (column, value) and so distributes even a column of unique ids across the cluster.
    """

    def build_value_struct(name: str):
        data_type = df.schema[name].dataType
        is_integral = isinstance(data_type, IntegralType)
        is_numeric = isinstance(data_type, NumericType)
        return F.struct(
            F.lit(df.columns.index(name)).alias("place"),
            (F.col(name) if is_integral else F.lit(None)).cast("bigint").alias("whole"),
            (finite_or_null(name) if is_numeric else F.lit(None))
            .cast("double")
            .alias("number"),
            (F.lit(None) if is_numeric else F.col(name)).cast("string").alias("text"),
        )

    is_missing = F.col("number").isNull() & F.col("text").isNull()
    values_df = df.select(F.inline(F.array(*map(build_value_struct, df.columns))))
    counts_df = materialize(
        values_df.groupBy(*values_df.columns).agg(F.count("*").alias("n"))
    )
    n_numeric = F.sum(F.when(F.col("number").isNotNull(), F.col("n")))
    summary_df = counts_df.groupBy("place").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_missing, F.col("n"))).alias("n_missing"),
        F.count_if(~is_missing).alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (F.sum(F.col("number") * F.col("n")) / n_numeric).alias("mean_value"),
    )
    sum_squares = F.sum(F.col("n") * (F.col("number") - F.col("mean_value")) ** 2)
    profile_df = (
        counts_df.join(F.broadcast(summary_df), "place")
        .groupBy(*summary_df.columns)
        .agg(F.sqrt(F.try_divide(sum_squares, n_numeric - 1)).alias("stddev_value"))
    )
    return map_indices_to_names(profile_df, df.columns, "column_name").fillna(
        0, ["n_rows", "n_missing", "n_distinct"]
    )


def compute_distribution_drift(
    stored_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return, per column, each table's count and mean of finite values and the exact Kolmogorov-Smirnov distance."""
    sides = ("stored", "incoming")
    values_df = unpivot_finite_values(stored_df, columns).withColumn(
        "is_stored", F.lit(True)
    )
    values_df = values_df.unionByName(
        unpivot_finite_values(incoming_df, columns).withColumn(
            "is_stored", F.lit(False)
        )
    )
    counts_df = materialize(
        values_df.groupBy("place", "value").agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("incoming"),
        )
    )
    totals_df = counts_df.groupBy("place").agg(
        *[F.sum(side).alias(f"n_{side}") for side in sides],
        *[
            F.try_divide(F.sum(F.col(side) * F.col("value")), F.sum(side)).alias(
                f"mean_{side}"
            )
            for side in sides
        ],
    )
    cumulative_df = with_preceding_aggregates(
        counts_df,
        ["place"],
        ["value"],
        sums={f"{side}_below": F.col(side) for side in sides},
    )
    stored_cdf, incoming_cdf = (
        F.try_divide(F.col(f"{side}_below") + F.col(side), f"n_{side}")
        for side in sides
    )
    drift_df = (
        cumulative_df.join(F.broadcast(totals_df), "place")
        .groupBy(*totals_df.columns)
        .agg(F.max(F.abs(stored_cdf - incoming_cdf)).alias("max_cdf_gap"))
    )
    return map_indices_to_names(drift_df, columns, "feature").fillna(
        0, ["n_stored", "n_incoming"]
    )
