"""Linear and ridge regression on numeric features, with fixed effects for school and term label."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.models.base import Model, code_of
from termcast.models.least_squares import Design, Solutions, solve
from termcast.models.offsets import FitSpec
from termcast.models.settings import LINEAR, RIDGE
from termcast.operators.features import get_numeric_features
from termcast.schema import CATEGORICAL_FEATURES, FEATURES


@dataclass
class LinearModel(Model):
    """A linear model that encodes each categorical level as the coefficient of its indicator variable."""

    intercept: float
    weights: dict[str, float]

    def coefficients(self) -> DataFrame:
        """Return all coefficients as (feature, level, coefficient). `level` is empty for non-categorical features."""
        weights = {"intercept": self.intercept, **self.weights}
        rows = F.array(
            *[
                F.struct(F.lit(name), F.lit(""), F.lit(value))
                for name, value in weights.items()
            ]
        )
        df = self.spark.range(1, numPartitions=1).select(F.inline(rows))
        for category, codes in self.encodings.items():
            df = df.union(codes.select(F.lit(category), category, "code"))
        return df.toDF("feature", "level", "coefficient")

    def predict_encoded(
        self, encoded_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        terms = [F.col(feature) * weight for feature, weight in self.weights.items()]
        terms += [F.col(code_of(category)) for category in self.encodings]
        return encoded_df.withColumn(output_col, sum(terms, F.lit(self.intercept)))

    def _parameters(self) -> dict:
        return {"intercept": self.intercept, "weights": self.weights}


def fit_segments(
    examples: DataFrame,
    fits: Sequence[FitSpec],
    segment: Column | None = None,
    features: Sequence[str] = FEATURES,
) -> Solutions:
    """Fit multiple models at once, each on the examples whose `segment` is listed in its `FitSpec`."""
    entity_col, period_col = (
        name if name in features else None for name in CATEGORICAL_FEATURES
    )
    return solve(
        examples,
        Design("target", get_numeric_features(features), entity_col, period_col),
        fits,
        segment,
    )


def fit_linear(
    examples: DataFrame, penalties: Sequence[float], features: Sequence[str] = FEATURES
) -> list[LinearModel]:
    """Fit one model per penalty on all `examples`. A penalty of 0 gives ordinary least squares."""
    solutions = fit_segments(
        examples, [FitSpec(penalty) for penalty in penalties], features=features
    )
    models = []
    for fit_id, penalty in enumerate(penalties):
        intercept, *coefficients = solutions.weights[fit_id].tolist()
        fit_filter = F.col("fit") == fit_id
        encodings = {
            name: effects.filter(fit_filter).drop("fit")
            for name, effects in solutions.effects.items()
        }
        model_type = RIDGE if penalty else LINEAR
        weights = dict(zip(get_numeric_features(features), coefficients))
        models.append(
            LinearModel(
                examples.sparkSession,
                model_type,
                tuple(features),
                encodings,
                intercept,
                weights,
            )
        )
    return models
