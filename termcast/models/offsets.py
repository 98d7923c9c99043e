"""Two-way (entity and period) fixed effects for a set of columns, with optional L2 regularisation.

Given the period offsets, an entity's offset is its regularised mean residual. Substituting that leaves one equation per
period, whose coefficients are built from row counts only and so are unaffected by outliers. The system is solved
directly if it fits in one matrix, and otherwise iteratively over DataFrames. Both solvers give the same offsets.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.models.many_periods import solve_iteratively
from termcast.runtime import register_pickle_by_value
from termcast.sources.scratch import materialize

register_pickle_by_value(__name__)

# Caps the combined size of the matrices for all fits at 32 MB.
MAX_MATRIX_ENTRIES = 2**22

_ENTITIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class FitSpec:
    """The L2 penalty (not applied to the intercept) and training segments for one model fit."""

    penalty: float
    segments: tuple[int, ...] = (0,)


def per_fit(values: Sequence[float]) -> Column:
    """Return a column that indexes `values` by the row's `fit`."""
    return (
        F.lit(float(values[0]))
        if len(values) == 1
        else F.lit([float(value) for value in values])[F.col("fit")]
    )


def explode_segment_fits(fits: Sequence[FitSpec]) -> Column:
    """Explode to one row per fit, holding the fit index if it trains on the row's `segment` and null otherwise."""
    return F.explode(
        F.array(
            *[
                F.when(F.col("segment").isin(*fit.segments), i)
                for i, fit in enumerate(fits)
            ]
        )
    )


def find_offsets(
    df: DataFrame, variables: Sequence[str], fits: Sequence[FitSpec]
) -> dict[str, DataFrame]:
    """Compute the offset tables (fit, entity, *variables) and (fit, period, *variables).

    The first variable must be the constant 1.
    """
    sum_exprs = [f"sum({name}) AS {name}" for name in variables]
    cells_df = df.groupBy("entity", "period", "segment").agg(*map(F.expr, sum_exprs))
    fit_cells_df = cells_df.withColumn("fit", explode_segment_fits(fits)).withColumn(
        "penalty", per_fit([f.penalty for f in fits])
    )

    max_periods = max(math.isqrt(MAX_MATRIX_ENTRIES // len(fits)) - len(variables), 0)
    periods = (
        df.select("period")
        .distinct()
        .orderBy("period")
        .limit(max_periods + 1)
        .toArrow()["period"]
    )
    if len(periods) <= max_periods:
        period_offsets_df = _solve_directly(
            cells_df, periods.combine_chunks(), variables, fits
        )
    else:
        period_offsets_df = solve_iteratively(
            fit_cells_df.filter("fit IS NOT NULL"), variables, len(fits)
        )

    joined_df = fit_cells_df.join(
        period_offsets_df.toDF(
            "fit", "period", *[f"period_{name}" for name in variables]
        ),
        ["fit", "period"],
    )
    count_col = variables[0]
    mean_exprs = [
        f"sum({name} - {count_col} * period_{name}) / (sum({count_col}) + max(penalty)) AS {name}"
        for name in variables
    ]
    return {
        "entity": materialize(
            joined_df.groupBy("fit", "entity").agg(*map(F.expr, mean_exprs))
        ),
        "period": period_offsets_df,
    }


def _solve_directly(
    cells_df: DataFrame,
    periods: pa.Array,
    variables: Sequence[str],
    fits: Sequence[FitSpec],
) -> DataFrame:
    """Solve the normal equations for the period offsets on the driver.

    The collected lists are bounded: an entity has at most one cell per period and segment, and the caller has
    checked the period count.
    """
    cell = F.struct("period", "segment", F.array(*variables).alias("sums"))
    entity_cells_df = (
        cells_df.groupBy("entity")
        .agg(F.collect_list(cell).alias("cells"))
        .select("cells")
    )
    fit_tuples = [(fit.penalty, fit.segments) for fit in fits]
    build_equations = partial(
        _build_normal_equations, fits=fit_tuples, periods=periods, size=len(variables)
    )
    flat_indices, values = (
        entity_cells_df.mapInArrow(build_equations, "entry long, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    equations = np.zeros((len(fits), len(periods), len(periods) + len(variables) + 1))
    equations.flat[flat_indices.to_numpy()] = values.to_numpy()

    tables = []
    for fit_index, (fit, matrix) in enumerate(zip(fits, equations)):
        observed = np.flatnonzero(matrix[:, -1])
        weight = matrix[observed, -1:] + fit.penalty
        rhs = matrix[observed, len(periods) : -1]
        system = np.eye(len(observed)) - matrix[np.ix_(observed, observed)] / np.sqrt(
            weight * weight.T
        )
        eigenvalues, eigenvectors = np.linalg.eigh(system)
        # Without a penalty, connected period and entity offsets are identified only up to a constant.
        # Drop that null space.
        nonzero = eigenvalues > (0 if fit.penalty else 1e-13)
        pseudoinverse = (
            eigenvectors[:, nonzero] / eigenvalues[nonzero] @ eigenvectors[:, nonzero].T
        )
        offsets = pseudoinverse @ (rhs / np.sqrt(weight)) / np.sqrt(weight)
        columns = [
            np.full(len(observed), fit_index, np.int32),
            periods.take(observed),
            *offsets.T,
        ]
        tables.append(pa.table(columns, ["fit", "period", *variables]))
    return cells_df.sparkSession.createDataFrame(pa.concat_tables(tables))


def _build_normal_equations(
    batches: Iterator[pa.RecordBatch], fits: list, periods: pa.Array, size: int
) -> Iterator[pa.RecordBatch]:
    """Accumulate a partition's normal equations and yield the nonzero entries.

    Each (fit, period) row holds its weighted co-occurrence with every period, its entity-demeaned sums and its
    row count.
    """
    equations = np.zeros((len(fits), len(periods), len(periods) + size + 1))
    for batch in batches:
        for start in range(0, batch.num_rows, _ENTITIES_PER_BLOCK):
            block = batch["cells"].slice(start, _ENTITIES_PER_BLOCK)
            entity_indices = np.repeat(np.arange(len(block)), block.value_lengths())
            period, segment, all_sums = block.flatten().flatten()
            block_periods, period_indices = np.unique(
                pc.index_in(period, periods), return_inverse=True
            )
            for matrix, (penalty, segments) in zip(equations, fits):
                sums = (
                    all_sums.flatten().to_numpy().reshape(-1, size)
                    * np.isin(segment, segments)[:, None]
                )
                totals = np.zeros((len(block), size))
                counts = np.zeros((len(block), len(block_periods)))
                np.add.at(totals, entity_indices, sums)
                np.add.at(counts, (entity_indices, period_indices), sums[:, 0])
                regularized_counts = np.maximum(totals[:, :1], 1) + penalty
                matrix[np.ix_(block_periods, block_periods)] += counts.T @ (
                    counts / regularized_counts
                )
                deviations = (
                    sums - sums[:, :1] * (totals / regularized_counts)[entity_indices]
                )
                np.add.at(
                    matrix[:, len(periods) :],
                    block_periods[period_indices],
                    np.hstack([deviations, sums[:, :1]]),
                )
    flat_indices = np.flatnonzero(equations)
    yield pa.record_batch(
        {"entry": flat_indices, "value": equations.flat[flat_indices]}
    )
