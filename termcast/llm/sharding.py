"""Shard a corpus by proportional stratified interleaving, so each shard preserves the source distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.llm.batches import unused_name
from termcast.llm.skew import seeded_fraction, with_rank


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 42,
) -> DataFrame:
    """Add or replace `shard` (0-based) and `slot` (the row's 0-based, contiguous index within its shard).

    Each source is randomly ordered using `seed`, and its row of rank r out of n gets the sort key (r + phase) / n.
    This spreads every source evenly across the corpus, which is then split into contiguous shards whose sizes differ
    by at most one row. The phase is drawn per source so that small sources do not all cluster in the middle.
    No Python code runs on the executors.

    A null source is treated as a separate source. Assignment depends on the `key` columns, not on storage order.
    Keys may be null, and rows with equal keys get consecutive ranks. With fewer rows than shards, some shards are
    empty. Other columns pass through.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, got {n_shards}")
    rank_col, source_count_col, position_col, total_col = (
        unused_name(docs, name) for name in ("rank", "of_source", "position", "total")
    )
    ranked_df = with_rank(
        docs,
        F.col(source),
        seeded_fraction(seed, *key),
        key,
        rank_col,
        source_count_col,
    )
    sort_key = (F.col(rank_col) + seeded_fraction(seed, source)) / F.col(
        source_count_col
    )
    interleaved_df = with_rank(
        ranked_df, F.lit(0), sort_key, [source, rank_col], position_col, total_col
    )

    shard = _integer_divide(F.col(position_col) * n_shards, F.col(total_col))
    shard_start = _integer_divide(
        shard * F.col(total_col) + (n_shards - 1), F.lit(n_shards)
    )
    sharded_df = interleaved_df.withColumns(
        {"shard": shard.cast("int"), "slot": F.col(position_col) - shard_start}
    )
    return sharded_df.drop(rank_col, source_count_col, position_col, total_col)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 50_000
) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned as `shard=S/block=B/` in slot order."""
    block_col = (
        unused_name(sharded_df, "block")
        if "block" in map(str.lower, sharded_df.columns)
        else "block"
    )
    partitioned_df = sharded_df.withColumn(
        block_col, _integer_divide(F.col("slot"), F.lit(rows_per_file))
    ).repartition("shard", block_col)
    partitioned_df.sortWithinPartitions("shard", block_col, "slot").write.partitionBy(
        "shard", block_col
    ).parquet(output_dir)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
