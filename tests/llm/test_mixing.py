import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termcast.llm import queries
from termcast.llm.mixing import sample_to_budget, mix_sources, explode_copies
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_records, table, split_words

SIZES_SCHEMA = "doc_id long, size long, source string"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), min_size=1, max_size=5),
    st.floats(0, 1),
)
def test_sample_minimizes_distance_to_budget(histogram, budget_share):
    sizes = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = int(budget_share * (sizes @ counts))
    sampled_counts = sample_to_budget(sizes, counts, budget, np.random.default_rng(0))
    min_error = min(
        abs(sizes @ choice - budget)
        for choice in itertools.product(*[range(n + 1) for n in counts])
    )
    assert (
        abs(sizes @ sampled_counts - budget) == min_error
        and ((0 <= sampled_counts) & (sampled_counts <= counts)).all()
    )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(1, 3001)
    counts = 10**9 // sizes**2 + 1
    budget = int(0.37 * (sizes @ counts))
    sampled_counts = sample_to_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ sampled_counts == budget
    sampling_rates = [
        sampled_counts[bucket].sum() / counts[bucket].sum()
        for bucket in np.split(sizes - 1, 3)
    ]
    assert sampling_rates == pytest.approx([0.37] * 3, 0.01)


def test_redistributes_excess_budget_and_meets_all_targets(spark):
    rng = random.Random(1)
    source_sizes = {"Z": 1000, "a": 4000, "b": 15_000, "é": 0, None: 20_000}
    rows = [
        (size, source)
        for source, total in source_sizes.items()
        for size in _generate_sizes_with_total(total, rng)
    ]
    docs_df = table(
        spark, [(index, *row) for index, row in enumerate(rows)], SIZES_SCHEMA
    )
    mixed_rows = collect_records(mix_sources(docs_df, (5, 2, 1), budget_share=1.5))

    # Weights are 5, 2, 1, 5, 2. Z, a and é reach their caps, which leaves 50,000 words for b and null.
    targets = {"Z": 2000, "a": 8000, "b": 50_000 / 3, "é": 0, None: 100_000 / 3}
    assert {row["source"]: row["target"] for row in mixed_rows} == pytest.approx(
        targets
    )
    assert {row["source"]: row["source_size"] for row in mixed_rows} == source_sizes
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row["source"] == source]
        assert sum(row["size"] * row["copies"] for row in source_rows) == round(target)
        assert max(row["copies"] for row in source_rows) <= min(
            min(row["copies"] for row in source_rows) + 1, 2
        )
    assert (
        collect_records(
            mix_sources(docs_df.repartition(4), (5, 2, 1), budget_share=1.5)
        )
        == mixed_rows
    )


def test_handles_named_weights_duplicates_nulls_and_conflicting_columns(spark):
    rows = [(7, 10, "kept")] * 6 + [(None, None, "kept"), (8, 20, "unlisted")]
    docs_df = table(spark, rows, SIZES_SCHEMA).withColumns(
        {"copies": F.lit("mine"), "_plan": F.lit(1), "count": F.lit(2)}
    )
    mixed_rows = explode_copies(mix_sources(docs_df, {"kept": 1.0})).collect()
    assert Counter((row.doc_id, row.epoch) for row in mixed_rows) == {
        (7, 0): 6,
        (7, 1): 2,
        (None, 0): 1,
    }
    assert {(row["_plan"], row["count"]) for row in mixed_rows} == {(1, 2)}
    assert mix_sources(docs_df.limit(0), (1,)).collect() == []


def test_size_is_word_count_for_edge_case_texts(spark, tmp_path):
    docs_df = table(
        spark, [(index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_records(queries.source_mixture(spark, str(tmp_path)))
    assert [row["size"] for row in rows] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]
    assert all(row["taken"] in (row["size"], 2 * row["size"]) for row in rows)


def _generate_sizes_with_total(total: int, rng: random.Random) -> list[int]:
    split_points = sorted(rng.choices(range(total + 1), k=total // 50))
    return np.diff([0, *split_points, total]).tolist()


def test_skewed_source_and_size_key_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    select_exprs = (
        "id AS doc_id",
        "IF(id % 3 = 0, 7, id % 101) AS size",
        "IF(id % 3 = 0, NULL, string(id % 5)) AS source",
    )
    mixed_df = mix_sources(
        spark.range(6000).selectExpr(*select_exprs), [1], budget_share=0.5
    )
    mixed_pdf = mixed_df.withColumn("task", F.spark_partition_id()).toPandas()
    hot_key_pdf = mixed_pdf[mixed_pdf.source.isna()]
    assert sorted(mixed_pdf.doc_id) == list(range(6000))
    assert abs(7 * hot_key_pdf.copies.sum() - hot_key_pdf.target.iloc[0]) <= 4
    assert hot_key_pdf.task.value_counts().max() < len(hot_key_pdf) / 3
