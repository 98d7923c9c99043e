"""Keyed merge-on-read tables whose write cost scales with the size of the changes."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.runtime import get_shuffle_partitions
from termcast.sources.table import Table

NUM_KEY_GROUPS = 4096

_BUCKET_PREFIX = "_bucket_of_"


def hash_key_group(columns: Sequence[str]) -> Column:
    """Hash `columns` into one of NUM_KEY_GROUPS key groups. Each group maps to a single bucket for any bucket count."""
    return F.pmod(F.xxhash64(F.lit(0), *columns), F.lit(NUM_KEY_GROUPS))


@dataclass
class BucketedMergeTable:
    """A merge-on-read table, hash-bucketed by `bucket_by`, a subset of the key. Lookups use bucket pruning.

    Changes are appended to their buckets as new parts, and `combine` merges each key's rows into one on read. A bucket
    that has reached `max_parts` is compacted during the next merge, so `combine` must accept its own output.
    As with Spark's streaming state, the bucket count is fixed at creation from the session's shuffle partition count.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    bucket_by: Sequence[str] = ()
    max_parts: int = 16

    def pile(self, around: DataFrame | None = None) -> DataFrame:
        """Return the unmerged rows. If `around` is given, read only the buckets that its rows hash to."""
        if around is None:
            return self.table.read()
        bucket_by_partition, n_buckets = self._layout()
        target_buckets = {
            bucket
            for (bucket,) in around.select(hash_key_group(self.bucket_by) % n_buckets)
            .distinct()
            .collect()
        }
        return self.table.read(
            skip=[
                name
                for name, bucket in bucket_by_partition.items()
                if bucket not in target_buckets
            ]
        )

    def current(self, matching: DataFrame | None = None) -> DataFrame:
        """Return one merged row per key, optionally filtered by a semi join on all columns of `matching`."""
        df = self.pile(matching)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        return self.combine(df)

    def merge(self, changes_df: DataFrame, tag: str | None = None) -> None:
        bucket_by_partition, n_buckets = self._layout()
        part_counts = Counter(bucket_by_partition.values())
        retained_partitions = [
            name
            for name, bucket in bucket_by_partition.items()
            if part_counts[bucket] < self.max_parts
        ]
        if len(retained_partitions) < len(bucket_by_partition):
            changes_df = self.combine(
                self.table.read(skip=retained_partitions).unionByName(changes_df)
            )
        self._write(changes_df, n_buckets, retained_partitions, tag)

    def reset(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._write(df, self._layout()[1], [], None)

    def _write(
        self,
        df: DataFrame,
        n_buckets: int,
        retained_partitions: Sequence[str],
        tag: str | None,
    ) -> None:
        bucket_column = f"{_BUCKET_PREFIX}{n_buckets}"
        bucketed_df = df.withColumn(
            bucket_column, hash_key_group(self.bucket_by) % n_buckets
        ).hint("rebalance", bucket_column)
        self.table.replace_partitions(
            bucketed_df, bucket_column, retained_partitions, tag
        )

    def _layout(self) -> tuple[dict[str, int], int]:
        """Return a mapping from each active partition folder to its bucket, and the bucket count."""
        bucket_specs = {
            name: name.rpartition(_BUCKET_PREFIX)[2].split("=")
            for name in self.table.partitions()
        }
        default_n_buckets = min(
            int(get_shuffle_partitions(self.table.spark)), NUM_KEY_GROUPS
        )
        n_buckets = next(
            (int(total) for total, _ in bucket_specs.values()), default_n_buckets
        )
        return {
            name: int(bucket) for name, (_, bucket) in bucket_specs.items()
        }, n_buckets
