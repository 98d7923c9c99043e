"""Model-agnostic permutation feature importance (Breiman, 2001)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.functions.metrics import forecast_error
from termcast.models.base import Model, code_of
from termcast.runtime import compute_scan_task_count

SHUFFLES = 16
ROWS_PER_RING = 1000

_UNSHUFFLED = -1


def permutation_importance(
    model: Model, examples: DataFrame, seed: int, n_repeats: int = SHUFFLES
) -> DataFrame:
    """Return `base_mse` on `examples` and each feature's mean `mse_increase` over `n_repeats` permutations."""
    n_examples = max(examples.count(), 1)
    input_cols = [
        code_of(name) if name in model.encodings else name for name in model.features
    ]
    rings_df = _assign_rings(
        model.encode(examples),
        input_cols,
        n_examples,
        compute_scan_task_count(examples),
        seed,
    )
    feature_idx = F.col("shuffled")
    permuted = {
        name: F.when(feature_idx == index, F.col("neighbour")[name]).otherwise(
            F.col(name)
        )
        for index, name in enumerate(input_cols)
    }
    indices = F.explode(F.lit([_UNSHUFFLED, *range(len(input_cols))]))
    mse_df = (
        model.predict_encoded(
            _with_neighbours(rings_df, n_repeats)
            .withColumn("shuffled", indices)
            .withColumns(permuted)
        )
        .groupBy(feature_idx)
        .agg(F.avg(forecast_error("target", "prediction") ** 2).alias("mse"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct(feature_idx, "mse"))).alias(
                "mse"
            )
        )
    )

    # Correct for fixed points: a random permutation leaves one row in n unchanged on average, a cyclic shift none.
    base_mse = F.col("mse")[_UNSHUFFLED]
    correction = 1 - 1 / n_examples
    return mse_df.select(
        "mse", F.posexplode(F.lit(list(model.features))).alias("shuffled", "feature")
    ).select(
        "feature",
        base_mse.alias("base_mse"),
        ((F.col("mse")[feature_idx] - base_mse) * correction).alias("mse_increase"),
    )


def _assign_rings(
    df: DataFrame, input_cols: Sequence[str], n_examples: int, n_tasks: int, seed: int
) -> DataFrame:
    """Hash rows into random buckets (rings) of about ROWS_PER_RING, using one shuffle and no global sort."""
    hashed_df = df.select(
        F.xxhash64(F.lit(seed), "id").alias("draw"), "target", *input_cols
    )
    ring_id = F.pmod("draw", F.lit(math.ceil(n_examples / ROWS_PER_RING))).alias(
        "number"
    )
    bucketed_df = hashed_df.select(ring_id, F.struct("*").alias("member")).repartition(
        n_tasks, "number"
    )
    return bucketed_df.groupBy("number").agg(
        F.sort_array(F.collect_list("member")).alias("ring")
    )


def _with_neighbours(rings_df: DataFrame, n_repeats: int) -> DataFrame:
    """Pair each row with its `neighbour` at cyclic shifts 1 to `n_repeats`. Smaller rings yield all their pairs."""
    shift, ring_size = F.col("turn"), F.size("ring")
    shifts = F.sequence(
        F.lit(1), F.greatest(F.least(ring_size - 1, F.lit(n_repeats)), F.lit(1))
    )
    rotated = F.concat(
        F.slice("ring", shift + 1, ring_size), F.slice("ring", F.lit(1), shift)
    ).alias("neighbour")
    pairs_df = rings_df.withColumn("turn", F.explode(shifts)).select(
        F.inline(F.arrays_zip("ring", rotated))
    )
    return pairs_df.select("ring.*", "neighbour")
