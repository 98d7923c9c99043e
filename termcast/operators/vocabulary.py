"""One-hot encoding backed by a vocabulary table, since `StringIndexer` would collect every school to the driver."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.operators.ordered import with_global_row_number
from termcast.sources.scratch import materialize


def fit_vocabulary(df: DataFrame, categorical_columns: Sequence[str]) -> DataFrame:
    """Return (category, level, slot) for every non-null level.

    `slot` is the 0-based vector index, ordered by category and then by level in code point order.
    """
    values_df = df.select(
        F.posexplode(F.array(*categorical_columns)).alias("place", "level")
    )
    levels_df = materialize(values_df.filter(F.col("level").isNotNull()).distinct())
    indexed_df = with_global_row_number(levels_df, ["place", "level"], "slot", start=0)
    return indexed_df.select(
        F.lit(list(categorical_columns))[F.col("place")].alias("category"),
        "level",
        "slot",
    )


def with_category_indices(
    df: DataFrame, vocabulary_df: DataFrame, output_columns: Mapping[str, str]
) -> DataFrame:
    """Add each category's vector index under its name in `output_columns`. Null and unseen levels map to null."""
    for category, name in output_columns.items():
        lookup_df = vocabulary_df.filter(F.col("category") == category)
        df = df.join(
            lookup_df.select(F.col("level").alias(category), F.col("slot").alias(name)),
            category,
            "left",
        )
    return df
