"""Base class and categorical encoding helpers shared by all fitted models."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.operators.features import (
    get_categorical_features,
    has_finite_numeric_features,
)
from termcast.runtime import run_concurrently
from termcast.schema import CATEGORICAL_FEATURES, require_columns
from termcast.sources import files

DESCRIPTION_FILE = "model.json"


class NoExamplesError(ValueError):
    """Raised when there are no training examples."""


@dataclass
class Model(ABC):
    """A fitted regressor with its feature list and categorical encodings.

    `encodings` holds one (category, code) lookup table per categorical feature. The number of schools is unbounded,
    so the encodings are kept as DataFrames and joined to the input. Unseen or null categories get code 0. `path` is
    the directory the model was loaded from.
    """

    spark: SparkSession
    model_type: str
    features: tuple[str, ...]
    encodings: dict[str, DataFrame]
    path: str | None = field(default=None, kw_only=True)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null where any numeric feature is null or non-finite."""
        require_columns(df, self.features, "scoring")
        # Pack the input columns into a struct to avoid name collisions with the model's intermediate columns.
        scored_df = self.predict_encoded(
            self.encode(df.select(F.struct("*").alias("_row"), *self.features))
        )
        prediction = F.when(
            has_finite_numeric_features(self.features), F.col("prediction")
        )
        return scored_df.select(
            F.col("_row").withField(output_col, prediction).alias("_row")
        ).select("_row.*")

    def encode(
        self, df: DataFrame, categories: Sequence[str] = CATEGORICAL_FEATURES
    ) -> DataFrame:
        """Add code columns for `categories`. Callers varying other features can encode once and predict many times."""
        return encode_categories(
            df,
            {
                name: codes
                for name, codes in self.encodings.items()
                if name in categories
            },
        )

    @abstractmethod
    def predict_encoded(
        self, encoded_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add raw predictions to encoded rows. The result is undefined for rows with a missing numeric feature."""

    def save(self, path: str) -> None:
        """Save the model to a new directory. Metadata is written last so a partial write cannot be loaded."""
        writes = [
            partial(codes.write.parquet, f"{path}/{category}")
            for category, codes in self.encodings.items()
        ]
        run_concurrently(self.spark, *writes, *self._extra_writes(path))
        metadata = {
            "model_type": self.model_type,
            "features": self.features,
            **self._parameters(),
        }
        files.write_text(
            self.spark, f"{path}/{DESCRIPTION_FILE}", json.dumps(metadata, indent=2)
        )

    def _parameters(self) -> dict:
        return {}

    def _extra_writes(self, path: str) -> list[Callable[[], None]]:
        return []


def code_of(category: str) -> str:
    """Return the name of the code column for a categorical feature."""
    return f"{category}_code"


def encode_categories(
    df: DataFrame, encodings: dict[str, DataFrame], also_on: Sequence[str] = ()
) -> DataFrame:
    """Left join each category's codes. Spark broadcasts small lookup tables and otherwise splits skewed partitions."""
    for category, codes in encodings.items():
        code_col = code_of(category)
        df = df.drop(code_col).join(
            codes.withColumnRenamed("code", code_col), [*also_on, category], "left"
        )
        df = df.withColumn(code_col, F.zeroifnull(code_col))
    return df


def read_encodings(
    spark: SparkSession, path: str, features: Sequence[str]
) -> dict[str, DataFrame]:
    categories = get_categorical_features(features)
    return {
        name: spark.read.schema(f"{name} string, code double").parquet(f"{path}/{name}")
        for name in categories
    }
