"""Bootstrap confidence intervals for group means, scaling to many small groups and to groups as large as the table.

Each group is first aggregated to value counts, so resampling costs the same for a thousand rows as for a billion.
A resample is one multinomial draw over the distinct values. If there are too many for one task, they are
hash-partitioned into shards and the same draw is made in two stages: first allocate the n samples across the shards,
then sample values within each shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.operators.keyed import filter_non_null_keys
from termcast.operators.splitting import SEED
from termcast.runtime import register_pickle_by_value, compute_scan_task_count
from termcast.schema import ENROLLMENT
from termcast.sources.scratch import materialize

register_pickle_by_value(__name__)

VALUES_PER_SHARD = 4096
SMALL_GROUP_ROWS = 128


def bootstrap_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = ENROLLMENT,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
    keep_empty: bool = False,
) -> DataFrame:
    """Compute n, mean and the percentile interval (ci_low, ci_high) per non-null key, ignoring null values.

    Groups with one observation get a null interval. Sampling depends only on the seed and the group's values, so
    results are reproducible. With `keep_empty`, keys whose values are all null are also returned, with n = 0.
    """
    resampler = _Resampler(
        n_resamples, [(1 - confidence) / 2, (1 + confidence) / 2], seed
    )
    valid_df = filter_non_null_keys(df, keys if keep_empty else [*keys, value_col])
    valid_df = valid_df.select(*keys, F.col(value_col).cast("double").alias("value"))
    counts_df = materialize(
        valid_df.groupBy(*keys, "value").agg(F.count("*").alias("times"))
    )
    n_shards = F.ceil(F.count("*") / VALUES_PER_SHARD).alias("n_shards")
    high_cardinality_df = (
        counts_df.groupBy(*keys).agg(n_shards).filter(F.col("n_shards") > 1)
    )

    if high_cardinality_df.isEmpty():
        intervals_df = _resample_unsharded(
            counts_df, keys, resampler, compute_scan_task_count(counts_df)
        )
    else:
        high_cardinality_df = materialize(high_cardinality_df)
        unsharded_df, sharded_df = (
            counts_df.join(high_cardinality_df, list(keys), how)
            for how in ("left_anti", "inner")
        )
        intervals_df = _resample_unsharded(
            unsharded_df, keys, resampler, compute_scan_task_count(counts_df)
        )
        intervals_df = intervals_df.unionByName(
            _resample_sharded(sharded_df, keys, resampler)
        )
    bounds = F.when(F.col("n") > 1, F.col("bounds"))
    return intervals_df.select(
        *keys, "n", "mean", bounds[0].alias("ci_low"), bounds[1].alias("ci_high")
    )


@dataclass(frozen=True)
class _Resampler:
    """Executor-side resampling over batches of histograms."""

    resamples: int
    tails: list[float]
    seed: int

    def bounds(self, histograms: pa.Array) -> pa.Array:
        """Compute the confidence interval for each histogram.

        Small groups of equal size share their resampling weights, so they need only one matrix product.
        """
        non_empty = histograms.value_lengths().to_numpy() > 0
        values, counts, offsets = _unpack_histograms(histograms.filter(non_empty))
        sizes = np.add.reduceat(counts, offsets[:-1])
        ranges = np.column_stack([values[offsets[:-1]], values[offsets[1:] - 1]])
        has_variance = ranges[:, 0] < ranges[:, 1]
        bounds = ranges.copy()
        for size in np.unique(sizes[has_variance & (sizes <= SMALL_GROUP_ROWS)]):
            group_mask = has_variance & (sizes == size)
            entries = np.repeat(group_mask, np.diff(offsets))
            observations = np.repeat(values[entries], counts[entries]).reshape(-1, size)
            bounds[group_mask] = self._percentiles(observations, np.ones(size, int))
        for group in np.flatnonzero(has_variance & (sizes > SMALL_GROUP_ROWS)):
            entries = slice(offsets[group], offsets[group + 1])
            bounds[group] = self._percentiles(values[entries], counts[entries])
        all_bounds = np.zeros((len(non_empty), 2))
        all_bounds[non_empty] = bounds.clip(ranges[:, :1], ranges[:, 1:])
        return _to_list_array(all_bounds.ravel(), 2)

    def deal(self, shard_sizes: pa.Array, resample_ids: pa.Array) -> pa.Array:
        """Return the number of samples allocated to each shard, per group and resample."""
        allocations = []
        for sizes, resample_id in zip(
            shard_sizes.to_numpy(zero_copy_only=False), resample_ids.to_numpy()
        ):
            rng = np.random.default_rng([self.seed, sizes.sum(), 0, resample_id])
            allocations.append(rng.multinomial(sizes.sum(), sizes / sizes.sum()))
        return pa.array(allocations, pa.list_(pa.int64()))

    def shard_sums(
        self, histograms: pa.Array, shard_ids: pa.Array, allocations: pa.Array
    ) -> pa.Array:
        """Sample the allocated number of values and return their sum, per shard and resample."""
        values, counts, offsets = _unpack_histograms(histograms)
        sums = []
        for shard_id, sample_sizes, (start, end) in zip(
            shard_ids.to_numpy(), allocations.to_pylist(), pairwise(offsets)
        ):
            rng = np.random.default_rng([self.seed, 1, shard_id])
            shard_counts = counts[start:end]
            sums.append(
                rng.multinomial(sample_sizes, shard_counts / shard_counts.sum())
                @ values[start:end]
            )
        return _to_list_array(np.ravel(sums), self.resamples)

    def _percentiles(self, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        n = counts.sum()
        weights = np.random.default_rng([self.seed, n]).multinomial(
            n, counts / n, self.resamples
        )
        return np.quantile(values @ weights.T.astype(float) / n, self.tails, axis=-1).T


def _unpack_histograms(
    histograms: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values and counts, and the offsets that delimit each histogram."""
    values, counts = (field.to_numpy() for field in histograms.flatten().flatten())
    return values, counts, np.append(0, np.cumsum(histograms.value_lengths()))


def _to_list_array(items: np.ndarray | pa.Array, list_size: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, len(items) + 1, list_size), items)


def _build_histograms(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the sorted (value, times) pairs into one row per key. Callers limit each key to about VALUES_PER_SHARD."""
    has_value = F.col("value").isNotNull()
    return counts_df.groupBy(*keys).agg(
        F.sum(F.when(has_value, F.col("times")).otherwise(0)).alias("n"),
        F.sum(F.col("value") * F.col("times")).alias("total"),
        F.sort_array(
            F.collect_list(F.when(has_value, F.struct("value", "times")))
        ).alias("histogram"),
    )


def _resample_unsharded(
    counts_df: DataFrame, keys: Sequence[str], resampler: _Resampler, n_tasks: int
) -> DataFrame:
    bounds = F.arrow_udf(resampler.bounds, "array<double>")("histogram")
    histograms_df = _build_histograms(counts_df.repartition(n_tasks, *keys), keys)
    return histograms_df.select(
        *keys, "n", (F.col("total") / F.col("n")).alias("mean"), bounds.alias("bounds")
    )


def _resample_sharded(
    counts_df: DataFrame, keys: Sequence[str], resampler: _Resampler
) -> DataFrame:
    shard_key = [*keys, "shard"]
    shards_df = _build_histograms(
        counts_df.withColumn("shard", F.pmod(F.xxhash64("value"), "n_shards")),
        shard_key,
    ).filter("n > 0")
    groups_df = shards_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("shards")
    )
    allocations_df = (
        groups_df.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(resampler.resamples)))
        )
        .withColumn(
            "picks",
            F.arrow_udf(resampler.deal, "array<bigint>")("shards.n", "resample"),
        )
        .select(*keys, "resample", F.inline(F.arrays_zip("shards.shard", "picks")))
        .groupBy(shard_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("resample", "picks")))["picks"].alias(
                "picks"
            )
        )
    )
    sums = F.arrow_udf(resampler.shard_sums, "array<double>")(
        "histogram", "shard", "picks"
    )
    n = F.sum("n")
    means_df = (
        shards_df.join(allocations_df, shard_key)
        .select(*keys, "n", "total", F.posexplode(sums).alias("resample", "drawn"))
        .groupBy(*keys, "resample")
        .agg(
            n.alias("n"),
            (F.sum("total") / n).alias("mean"),
            (F.sum("drawn") / n).alias("resampled"),
        )
    )
    return means_df.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        F.percentile("resampled", resampler.tails).alias("bounds"),
    )
