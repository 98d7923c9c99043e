"""Iterative solver for the period offsets in `offsets`, used when neither periods nor entities fit in one matrix.

The conjugate gradient method (Hestenes and Stiefel, 1952) solves one system per fit and variable, all in the same
passes. Initialized at zero and preconditioned by period size, it converges to the same solution as the direct solver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.sources.scratch import materialize

TOLERANCE = 1e-14
MAX_ITERATIONS = 1000


def solve_iteratively(
    cells: DataFrame, variables: Sequence[str], n_fits: int
) -> DataFrame:
    """Return (fit, period, *variables) offsets from `cells`, the variables' sums by fit, penalty, entity and period."""
    n_variables = len(variables)
    sums = cells.select(
        "*",
        F.col(variables[0]).alias("n"),
        F.posexplode(F.array(*variables)).alias("place", "total"),
    )
    system_id = (F.col("fit") * n_variables + F.col("place")).alias("system")
    sums = materialize(
        sums.select(system_id, "penalty", "entity", "period", "n", "total")
    )

    def sum_by_system(df: DataFrame, value: Column) -> np.ndarray:
        totals = dict(df.groupBy("system").agg(F.sum(value)).collect())
        return np.array(
            [totals.get(index, 0.0) for index in range(n_fits * n_variables)]
        )

    def safe_divide(numer: np.ndarray, denom: np.ndarray) -> Column:
        return F.lit(
            np.divide(
                numer, denom, out=np.zeros_like(numer), where=is_active & (denom > 0)
            )
        )[F.col("system")]

    threshold = TOLERANCE**2 * sum_by_system(sums, F.col("total") ** 2 / F.col("n"))
    initial_cols = {
        "residual": F.col("product"),
        "offset": F.lit(0.0),
        "direction": F.lit(0.0),
    }
    state = materialize(_remove_entity_means(sums).withColumns(initial_cols))
    prev_rho = np.zeros_like(threshold)
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("product") + F.col("penalty") * direction
    for _ in range(MAX_ITERATIONS):
        rho = sum_by_system(state, residual**2 / F.col("weight"))
        if not (is_active := rho > threshold).any():
            return materialize(_pivot_by_variable(state, variables))
        state = state.withColumn(
            "direction",
            residual / F.col("weight") + safe_divide(rho, prev_rho) * direction,
        )
        state = state.select("system", "period", "residual", "offset", "direction")
        prev_rho = rho
        direction_sums = sums.join(state, ["system", "period"]).withColumn(
            "total", F.col("n") * direction
        )
        state = materialize(
            state.join(_remove_entity_means(direction_sums), ["system", "period"])
        )
        step = safe_divide(rho, sum_by_system(state, direction * matvec))
        state = state.withColumns(
            {
                "offset": F.col("offset") + step * direction,
                "residual": residual - step * matvec,
            }
        )
    raise ArithmeticError(
        f"The regression did not converge in {MAX_ITERATIONS} iterations"
    )


def _remove_entity_means(sums: DataFrame) -> DataFrame:
    """Return each period's `weight` and, as `product`, its `total` after subtracting the regularized entity means."""
    weight = F.sum("n") + F.col("penalty")
    means = (
        sums.groupBy("system", "entity", "penalty")
        .agg((F.sum("total") / weight).alias("mean"))
        .drop("penalty")
    )
    return (
        sums.join(means, ["system", "entity"])
        .groupBy("system", "period", "penalty")
        .agg(
            weight.alias("weight"),
            F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("product"),
        )
    )


def _pivot_by_variable(state: DataFrame, variables: Sequence[str]) -> DataFrame:
    fit_id = F.floor(F.col("system") / len(variables)).cast("int")
    var_index = F.col("system") % len(variables)
    offsets = [
        F.max(F.when(var_index == index, F.col("offset"))).alias(name)
        for index, name in enumerate(variables)
    ]
    return state.groupBy(fit_id.alias("fit"), "period").agg(*offsets)
