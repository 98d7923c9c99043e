"""Exact least squares and ridge regression with fixed effects for any number of entities.

The model is `target = intercept + weights . numeric + entity effect + period effect`. Spark's exact solver is limited
to 4,096 features, and its iterative solver holds all weights in one vector, so neither scales to one weight for each
of millions of schools. By the Frisch-Waugh-Lovell theorem, the fixed effects can be partialled out first:

1. regress every numeric column and the target on the entity and period indicators (`offsets`);
2. reduce the residuals to a small R factor with QR decompositions, and solve it for the weights;
3. combine the offsets using those weights to get the fixed effects, which remain DataFrames.

The normal equations are never formed, so one extreme outlier does not wipe out the precision of the other rows, and
the result does not depend on row order. Multiple fits, such as folds, years or penalties, share the same passes.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.models.base import code_of, encode_categories
from termcast.models.offsets import FitSpec, find_offsets, explode_segment_fits, per_fit
from termcast.runtime import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

# In unpenalised fits, singular values below this threshold (after scaling by column norms) count as rounding noise.
RANK_TOLERANCE = 1e-12
# Above this ratio between two column norms, double precision no longer gives six significant digits.
MAX_SAFE_RATIO = 1e9


@dataclass(frozen=True)
class Design:
    """The columns of a regression, which must not contain nulls. The entity and period effects are optional."""

    target: str
    numeric: tuple[str, ...]
    entity: str | None
    period: str | None

    def regressors(self) -> list[Column]:
        return [F.lit(1.0), *[F.col(name).cast("double") for name in self.numeric]]


@dataclass
class Solutions:
    """Fitted models, indexed from 0 in the order they were requested.

    Row k of `weights` is fit k's intercept followed by its numeric weights. `effects` holds one
    (fit, level, code) DataFrame for the entity column and one for the period column.
    """

    design: Design
    weights: np.ndarray
    effects: dict[str, DataFrame]

    def predict(self, df: DataFrame, fit_id: Column) -> DataFrame:
        """Add `fit` and `prediction` columns. `fit_id` selects each row's fit and may be an `explode` of several."""
        encoded_df = encode_categories(
            df.withColumn("fit", fit_id), self.effects, also_on=["fit"]
        )
        prediction = sum(
            map(F.col, map(code_of, self.effects)),
            _weighted_sum(self.weights, self.design.regressors()),
        )
        return encoded_df.select(*df.columns, "fit", prediction.alias("prediction"))


def solve(
    df: DataFrame,
    design: Design,
    fits: Sequence[FitSpec],
    segment: Column | None = None,
) -> Solutions:
    """Fit all of `fits` on `df`, which should be materialized. `segment` assigns each row an integer segment ID."""
    df = df.withColumn("segment", F.lit(0) if segment is None else segment.cast("int"))
    df = df.filter(
        F.col("segment").isin(
            sorted({segment_id for fit in fits for segment_id in fit.segments})
        )
    )
    numeric_cols = [
        F.col(name).cast("double") for name in (*design.numeric, design.target)
    ]
    # Centring does not change the model. Using the rounded mean keeps counts exact and minimizes precision loss.
    origin = np.array(
        df.agg(
            *[F.zeroifnull(F.rint(F.avg(column))) for column in numeric_cols]
        ).first()
    )
    centred_cols = [
        F.lit(1.0),
        *[column - float(mean) for column, mean in zip(numeric_cols, origin)],
    ]
    variables = [f"v{index}" for index in range(len(centred_cols))]
    # An omitted fixed effect is treated as a single level and absorbed into the intercept.
    effect_cols = {"entity": design.entity, "period": design.period}
    key_cols = [
        (F.col(name) if name else F.lit(0)).alias(role)
        for role, name in effect_cols.items()
    ]
    df = df.select(
        *key_cols,
        "segment",
        *[column.alias(name) for column, name in zip(centred_cols, variables)],
    )

    offsets = find_offsets(df, variables, fits)
    weights = np.zeros((len(fits), len(variables) - 1))
    for fit_id, (r_factor, norms) in _compute_r_factors(
        _compute_residuals(df, offsets, variables, fits)
    ).items():
        weights[fit_id] = _solve_weights(r_factor, norms, fits[fit_id].penalty)

    *regressors, target = map(F.col, variables)
    effect = (target - _weighted_sum(weights, regressors)).alias("code")
    effects, means = _centre_effects(
        {role: table.select("fit", role, effect) for role, table in offsets.items()},
        fits,
    )
    weights[:, 0] += means + origin[-1] - weights[:, 1:] @ origin[:-1]
    effects_by_col = {
        name: effects[role].withColumnRenamed(role, name)
        for role, name in effect_cols.items()
        if name
    }
    return Solutions(design, weights, effects_by_col)


def _weighted_sum(weights: np.ndarray, columns: Sequence[Column]) -> Column:
    return sum(per_fit(weight) * column for weight, column in zip(weights.T, columns))


def _compute_residuals(
    df: DataFrame,
    offsets: dict[str, DataFrame],
    variables: list[str],
    fits: Sequence[FitSpec],
) -> DataFrame:
    """Return each row's input values (`given`) and residuals (`left`) per fit, plus one penalty row per offset."""
    joined_df = df.withColumn("fit", explode_segment_fits(fits))
    for role, table in offsets.items():
        joined_df = joined_df.join(
            table.toDF("fit", role, *[f"{role}_{name}" for name in variables]),
            ["fit", role],
        )
    residuals = ", ".join(
        f"{name} - entity_{name} - period_{name}" for name in variables
    )
    residuals_df = joined_df.selectExpr(
        "fit", f"array({residuals}) AS left", f"array({', '.join(variables)}) AS given"
    )

    scaled = f"array({', '.join(f'root * {name}' for name in variables)})"
    sqrt_penalty = per_fit([math.sqrt(fit.penalty) for fit in fits])
    zeros = f"array_repeat(0D, {len(variables)})"
    penalty_dfs = [
        table.withColumn("root", sqrt_penalty).selectExpr("fit", scaled, zeros)
        for table in offsets.values()
    ]
    return reduce(DataFrame.union, penalty_dfs, residuals_df)


def _compute_r_factors(df: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the QR decomposition's R for each fit's residuals, and the input column norms, via a two-level reduce."""
    n_reducers = math.isqrt(int(get_shuffle_partitions(df.sparkSession)))
    schema = "fit int, left array<double>, given array<double>"
    # Send each task's whole R factor to one reducer, since rows from different task attempts may be inconsistent.
    partial_df = df.mapInArrow(_merge_r_factor_batches, schema).repartition(
        n_reducers, F.spark_partition_id()
    )
    return _merge_r_factors(
        partial_df.mapInArrow(_merge_r_factor_batches, schema).toArrow().to_batches()
    )


def _merge_r_factors(
    batches: Iterator[pa.RecordBatch],
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    factors = {}
    for batch in filter(len, batches):
        fit_ids = batch["fit"].to_numpy()
        residuals, inputs = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("left", "given")
        )
        for fit_id in np.unique(fit_ids).tolist():
            r_factor, norms = factors.get(
                fit_id, (np.zeros((residuals.shape[1],) * 2), 0.0)
            )
            mask = fit_ids == fit_id
            stacked = np.vstack([r_factor, residuals[mask]])
            factors[fit_id] = np.linalg.qr(stacked, mode="r"), np.hypot(
                norms, np.linalg.norm(inputs[mask], axis=0)
            )
    return factors


def _merge_r_factor_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for fit_id, (r_factor, norms) in _merge_r_factors(batches).items():
        fit_ids = np.full(len(r_factor), fit_id, np.int32)
        yield pa.record_batch(
            {"fit": fit_ids, "left": list(r_factor), "given": list(np.diag(norms))}
        )


def _solve_weights(
    r_factor: np.ndarray, norms: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve for the constant term and numeric weights, taking the minimum-norm solution if rank deficient."""
    if not np.isfinite(r_factor).all() or not np.isfinite(norms).all():
        raise ArithmeticError(
            "The examples hold values too large to fit a linear model to"
        )
    system = r_factor[:-1, :-1]
    target = r_factor[:-1, -1]
    norms = norms[1:-1]
    if norms.any() and norms.max() > MAX_SAFE_RATIO * norms[norms > 0].min():
        log.warning(
            "The features differ in size by over %g, so the weights may be inexact",
            MAX_SAFE_RATIO,
        )
    if penalty:
        q, r = np.linalg.qr(
            np.vstack([system, math.sqrt(penalty) * np.eye(len(system))[1:]])
        )
        return np.linalg.solve(r, q[: len(system)].T @ target)

    scale = 1 / np.where(norms > 0, norms, 1)
    u, s, vt = np.linalg.svd(system[:, 1:] * scale, full_matrices=False)
    nonzero = s > RANK_TOLERANCE
    pseudoinverse = (vt[nonzero] * scale).T / s[nonzero] @ u[:, nonzero].T
    null_space = (vt[~nonzero] * scale).T
    weights = np.zeros(len(scale))
    for _ in range(2):
        weights += pseudoinverse @ (target - system[:, 1:] @ weights)
        weights -= null_space @ np.linalg.lstsq(null_space, weights)[0]
    return np.append(0.0, weights)


def _centre_effects(
    effects: dict[str, DataFrame], fits: Sequence[FitSpec]
) -> tuple[dict[str, DataFrame], np.ndarray]:
    """Centre both sets of effects on zero so unseen levels get the average effect. Ridge effects are already centred.

    Also returns the adjustment to add to each fit's intercept.
    """
    means = {role: np.zeros(len(fits)) for role in effects}
    if not all(fit.penalty for fit in fits):
        tagged_dfs = [
            table.select(F.lit(role).alias("role"), "fit", "code")
            for role, table in effects.items()
        ]
        for role, fit_id, mean in (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("role", "fit")
            .avg("code")
            .collect()
        ):
            means[role][fit_id] = mean
    centred = {
        role: table.withColumn("code", F.col("code") - per_fit(means[role]))
        for role, table in effects.items()
    }
    return centred, sum(means.values())
