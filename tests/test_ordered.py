"""Sliced window operators match a standard window over the whole group."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termcast.operators import ordered
from termcast.operators.ordered import (
    with_preceding_aggregates,
    with_next_value,
    with_row_number,
    with_global_row_number,
)
from termcast.runtime import create_small_dataframe
from tests.comparing import assert_same_rows

ORDER = ["moment", "id"]


def build_reference_window():
    return Window.partitionBy("owner").orderBy(*ORDER)


@pytest.fixture(scope="module", params=[0, 1, 900])
def rows(spark, request):
    rng = random.Random(1)
    timestamps = [
        None,
        *[
            datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=offset)
            for offset in range(5)
        ],
    ]
    records = [
        {
            "id": row_id,
            "owner": rng.choice(
                ["hot", "hot", "", '"\u00e9\\', f"rare {rng.randint(0, 60)}"]
            ),
            "moment": rng.choice(timestamps),
            "amount": rng.choice([None, rng.randint(-50, 50)]),
        }
        for row_id in rng.sample(range(10**15, 10**15 + 5000), request.param)
    ]
    return create_small_dataframe(
        spark, records, "id bigint, owner string, moment timestamp_ntz, amount bigint"
    )


def test_next_value_matches_lead(rows):
    expected = rows.withColumn("next", F.lead("amount").over(build_reference_window()))
    assert_same_rows(
        with_next_value(rows, ["owner"], ORDER, "amount", "next"), expected
    )


def test_preceding_aggregates_match_window_sum_and_max(rows):
    preceding_window = build_reference_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_sum = F.zeroifnull(F.sum("amount").over(preceding_window))
    preceding_max = F.max("amount").over(preceding_window)
    expected = rows.withColumns({"sum": preceding_sum, "top": preceding_max})
    assert_same_rows(
        with_preceding_aggregates(
            rows, ["owner"], ORDER, {"sum": F.col("amount")}, {"top": F.col("amount")}
        ),
        expected,
    )


def test_global_row_number_matches_unpartitioned_window(rows):
    expected = rows.withColumn(
        "place", F.row_number().over(Window.orderBy(*ORDER)).cast("bigint") + 2**40 - 1
    )
    assert_same_rows(
        with_global_row_number(rows, ORDER, "place", start=2**40), expected
    )


def test_row_number_is_independent_of_slice_count(rows, monkeypatch):
    expected = with_row_number(rows, ["owner"], ORDER, "place")
    monkeypatch.setattr(ordered, "MIN_SLICES", 2)
    assert_same_rows(with_row_number(rows, ["owner"], ORDER, "place"), expected)


def test_query_planning_handles_large_slice_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_ROWS_PER_SLICE", 3)
    numbered_df = with_global_row_number(spark.range(2**16), ["id"], "place", start=0)
    assert numbered_df.filter("place = id").count() == 2**16


def test_slices_are_balanced_and_slice_count_is_unbounded(spark):
    slices = ordered.Slices(spark.range(100_000), [], ["id"])
    sizes = [row[1] for row in slices.rows.groupBy("_slice").count().collect()]
    assert max(sizes) < 2.5 * 100_000 / len(sizes)
    assert 10**13 / ordered.compute_slice_count(10**13) <= ordered.MAX_ROWS_PER_SLICE


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40_000, numPartitions=8).withColumn("owner", F.lit("hot"))
    result_df = with_next_value(df, ["owner"], ["id"], "id", "next")
    partition_counts = [
        row[1]
        for row in result_df.groupBy(F.spark_partition_id())
        .agg(F.count("next"))
        .collect()
    ]
    assert sum(partition_counts) == 39_999
    assert max(partition_counts) < 40_000 / 3
