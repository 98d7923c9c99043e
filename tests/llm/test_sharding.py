from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termcast.llm import queries
from termcast.llm.sharding import assign_shards, write_shards
from termcast.llm.skew import seeded_fraction
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    collect_records,
    table,
)

SOURCES = ["hot"] * 700 + ["middle"] * 250 + [None] * 50 + ["rare"] * 3


@pytest.fixture(scope="module")
def docs(spark):
    return table(
        spark, [(index, "text", source) for index, source in enumerate(SOURCES)]
    )


def test_shard_order_matches_global_sort_by_fractional_rank(docs):
    source_window = Window.partitionBy("source")
    rank = F.row_number().over(source_window.orderBy(seeded_fraction(42, "doc_id"))) - 1
    fraction = (rank + seeded_fraction(42, "source")) / F.count("*").over(source_window)
    expected = [
        row["doc_id"]
        for row in collect_records(docs.withColumn("fraction", fraction), "fraction")
    ]
    rows = collect_records(assign_shards(docs.repartition(5), 16), "shard", "slot")
    assert [row["doc_id"] for row in rows] == expected

    for shard in range(16):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert len(shard_rows) in (62, 63) and [
            row["slot"] for row in shard_rows
        ] == list(range(len(shard_rows)))
        source_counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(source_counts[name] - total / 16) < 2
            for name, total in Counter(SOURCES).items()
        )


def test_skewed_source_is_spread_across_partitions_without_python_udfs(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded_df = assign_shards(
        spark.range(8000).select(
            F.col("id").alias("doc_id"), F.lit("hot").alias("source")
        ),
        2,
    )
    partition_counts = (
        sharded_df.groupBy(F.spark_partition_id())
        .agg(F.count("slot").alias("n"))
        .collect()
    )
    assert max(row.n for row in partition_counts) < 8000 / 3
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_handles_null_and_duplicate_ids_small_inputs_and_column_collisions(spark):
    docs = table(
        spark, [(None, None, None), (None, None, None), (1, "a", "s"), (1, "a", "s")]
    )
    docs = docs.withColumns(
        {"shard": F.lit("mine"), "_rank": F.lit("kept"), "count": F.lit(1)}
    )
    rows = collect_records(assign_shards(docs, 16))
    assert len({row["shard"] for row in rows}) == 4
    assert {(row["slot"], row["_rank"], row["count"]) for row in rows} == {
        (0, "kept", 1)
    }
    assert assign_shards(docs.limit(0), 16).collect() == []


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"), rows_per_file=200)
    files = sorted(tmp_path.glob("shards/shard=1/block=*/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(501))


def test_size_is_byte_length_plus_separator(spark, tmp_path):
    make_documents(spark, EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_records(queries.interleaved_shards(spark, str(tmp_path)))
    assert [row["size"] for row in rows] == [
        len((text or "").encode()) + 1 for text in EDGE_CASE_TEXTS
    ]
