"""Exact-size random splits that do not depend on storage order or cluster size.

Rows are ranked by a seeded hash of their id, and each split is a range of ranks. Only the boundary hashes
need to be found, which takes a few small histograms; assigning a split is then a per-row comparison,
with no sort or shuffle. The id must be a unique bigint, for which the hash is collision-free.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.functions.values import any_of, count_true

SEED = 42
TEST_FRACTION = 0.2

_BITS_PER_PASS = 11


def with_split(
    df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Add `split`: 'test' for exactly ceil(test_share * n) of the n rows, 'train' for the rest."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, got {test_share}")
    n_test = math.ceil(df.count() * Fraction(str(test_share)))
    split_number = _assign_split_number(df, [n_test], seed, key)
    return df.withColumn("split", F.when(split_number == 1, "test").otherwise("train"))


def with_folds(
    df: DataFrame, n_folds: int, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Add a 1-based `fold` column. Folds are equal in size, with any remainder spread across the first folds."""
    base_size, remainder = divmod(df.count(), n_folds)
    sizes = [base_size + (fold < remainder) for fold in range(n_folds - 1)]
    return df.withColumn("fold", _assign_split_number(df, sizes, seed, key))


def _assign_split_number(
    df: DataFrame, sizes: Sequence[int], seed: int, key: str
) -> Column:
    """Assign 1-based split numbers in hash order using the given `sizes`; the remaining rows form a final split."""
    key_hash = F.xxhash64(F.lit(seed), F.col(key).cast("bigint"))
    boundaries = _find_values_at_ranks(
        df.select(key_hash.alias("draw")), [rank for rank in accumulate(sizes) if rank]
    )
    return 1 + count_true(key_hash > boundary for boundary in boundaries)


def _find_values_at_ranks(hashes_df: DataFrame, ranks: Sequence[int]) -> list[int]:
    """Return the exact k-th smallest hash for every k in `ranks`.

    Each pass builds a 2,048-bucket histogram per unresolved range and keeps the bucket containing the rank, so a
    trillion rows take four or five passes over one column.
    """
    searches = [(-(2**63), 2**63 - 1, rank) for rank in ranks]
    shift = 64
    while unresolved_ranges := {(low, high) for low, high, _ in searches if low < high}:
        shift = max(shift - _BITS_PER_PASS, 0)
        buckets = sorted(
            hashes_df.filter(
                any_of(
                    F.col("draw").between(low, high) for low, high in unresolved_ranges
                )
            )
            .groupBy(F.shiftright("draw", shift))
            .agg(F.min("draw"), F.max("draw"), F.count("*"))
            .collect()
        )
        searches = [_narrow_rank_range(buckets, *search) for search in searches]
    return [low for low, _, _ in searches]


def _narrow_rank_range(
    buckets: Sequence[tuple], low: int, high: int, rank: int
) -> tuple[int, int, int]:
    if low == high:
        return low, high, rank
    for _, bucket_min, bucket_max, count in buckets:
        if low <= bucket_min <= high:
            if rank <= count:
                return bucket_min, bucket_max, rank
            rank -= count
    raise RuntimeError("The rows changed while they were being split")
