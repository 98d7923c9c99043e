"""Skew-resistant ranking, aggregation and joins for data where one group holds a large share of the rows.

These helpers use only the DataFrame API. Inputs are read twice, so they should be materialized or cheap to recompute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termcast.llm.batches import get_shuffle_partitions, unused_name

BUCKETS_PER_PARTITION = 4
MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000


def seeded_fraction(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the seed and keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def with_rank(
    df: DataFrame,
    group_key: Column,
    sort_key: Column,
    tiebreakers: Sequence[Column | str],
    rank_col: str,
    count_col: str,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Add `rank_col` (0-based rank within the group by `sort_key`, then `tiebreakers`) and `count_col` (group size).

    `sort_key` must be uniformly distributed over [0, 1). It range-partitions each group into buckets that are sorted
    independently, so only a group's bucket counts go through a single task. A null group key forms its own group.

    `groups_df` must have one row per group, keyed by its first column. Its other columns are added to the result.
    They are joined to the bucket counts, avoiding a second join on `df` that would send a large group to one task.
    """
    bucket_col = unused_name(df, "cell")
    offset_col = unused_name(df, "before")
    bucket_id = F.floor(sort_key * (BUCKETS_PER_PARTITION * get_shuffle_partitions(df)))
    bucketed_df = df.withColumn(
        bucket_col, F.struct(group_key.alias("group"), bucket_id.alias("number"))
    )
    running_window = Window.partitionBy(F.col(bucket_col)["group"]).orderBy(
        F.col(bucket_col)["number"]
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_stats = bucketed_df.groupBy(bucket_col).count()
    bucket_stats = bucket_stats.select(
        bucket_col,
        (F.sum("count").over(running_window) - F.col("count")).alias(offset_col),
        F.sum("count").over(group_window).alias(count_col),
    )
    if groups_df is not None:
        join_key = groups_df.columns[0]
        bucket_stats = bucket_stats.join(
            groups_df, F.col(bucket_col)["group"].eqNullSafe(F.col(join_key))
        ).drop(join_key)
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(sort_key, *tiebreakers)
    )
    return (
        bucketed_df.join(bucket_stats, bucket_col)
        .withColumn(rank_col, F.col(offset_col) + rank_in_bucket - 1)
        .drop(bucket_col, offset_col)
    )


def with_group_representative(
    df: DataFrame,
    group_col: str,
    member_col: str,
    agg_func: Callable[[str], Column] = F.min,
) -> DataFrame:
    """Add `leader` (the group's `member_col` selected by `agg_func`, the minimum by default) and `n_members`.

    Intended for narrow intermediate tables. Both the aggregation and the join back are salted by `member_col`.
    """
    salted_df = _with_salt(df, member_col)
    partial_aggs = salted_df.groupBy(group_col, "salt").agg(
        agg_func(member_col).alias("leader"), F.count("*").alias("n_members")
    )
    group_window = Window.partitionBy(group_col)
    group_aggs = partial_aggs.withColumns(
        {
            "leader": agg_func("leader").over(group_window),
            "n_members": F.sum("n_members").over(group_window),
        }
    )
    return salted_df.join(group_aggs, [group_col, "salt"]).drop("salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join a narrow intermediate table to a lookup table with one row per `join_key`, salting on `salt_by`.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted_df = _with_salt(df, salt_by)
    return salted_df.join(
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key),
        [join_key, "salt"],
        "left",
    ).drop("salt")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized numeric table so that joining it to text data never sorts the text.

    Triggers a count. Uses a broadcast join for up to MAX_BROADCAST_ROWS rows and a shuffle hash join otherwise.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash")


def join_groups(
    df: DataFrame, groups_df: DataFrame, join_key: str, size: str
) -> DataFrame:
    """Inner join to a narrow, materialized numeric table whose `size` column holds the row count per `join_key`.

    `groups_df` is broadcast if it has at most MAX_BROADCAST_ROWS rows. Otherwise only the hot keys are broadcast:
    those with more than 1 / MAX_HOT_KEYS of all rows, so there are always fewer than MAX_HOT_KEYS of them. Rows with
    hot keys are never shuffled.
    """
    n_groups, n_rows = groups_df.agg(F.count("*"), F.sum(size)).first()
    if n_groups <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(groups_df), join_key)
    is_hot = F.col(size) > n_rows // MAX_HOT_KEYS
    hot_keys_df = F.broadcast(groups_df.filter(is_hot))
    cold_joined_df = df.join(hot_keys_df, join_key, "left_anti").join(
        groups_df.filter(~is_hot).hint("shuffle_hash"), join_key
    )
    return df.join(hot_keys_df, join_key).unionByName(cold_joined_df)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
