import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termcast.llm import queries
from termcast.llm.top_k import BlockedVectors, scores_above, top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_records, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def collect_neighbours(df) -> list[tuple]:
    return [tuple(row.values()) for row in collect_records(df, "query_id", "rank")]


def run_reference_sql(data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM read_parquet('{data_dir}/embeddings.parquet')"
        )
        return pa.table(connection.sql(queries.NEAREST_EMBEDDINGS_SQL))


@pytest.mark.parametrize(
    "scale", [2, 200, 10**8], ids=["many ties", "usual", "beyond doubles"]
)
def test_multi_block_search_matches_brute_force(spark, scale):
    matrix = np.random.default_rng(0).integers(-scale, scale, (900, 21))
    matrix[::3] = matrix[0]
    vectors_df = table(
        spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA
    ).withColumn("score", F.lit("mine"))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        query_block=70,
        candidate_block=400,
    )
    expected = []
    for query_id in range(0, 900, 10):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert collect_neighbours(result_df) == expected


def test_pruning_keeps_all_pairs_above_threshold():
    matrix = (
        np.random.default_rng(1).normal(0, 100, (500, 64)) / np.arange(1, 65)
    ).astype(np.int64)
    blocked_vectors = BlockedVectors(matrix, np.float64)
    scores = matrix[:20] @ matrix.T
    thresholds = np.sort(scores, axis=1)[:, -6]
    query_indices, candidate_indices, pair_scores = scores_above(
        blocked_vectors, slice(20), blocked_vectors, slice(500), thresholds
    )
    assert sorted(zip(query_indices, candidate_indices)) == sorted(
        zip(*np.nonzero(scores > thresholds[:, None]))
    )
    assert (pair_scores == scores[query_indices, candidate_indices]).all()


def test_handles_nulls_duplicate_ids_mismatched_dimensions_and_empty_tables(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [9]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [5, 5]),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert collect_neighbours(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    ) == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert (
        collect_neighbours(top_inner_products(vectors_df, vectors_df.limit(0), 5)) == []
    )


def test_invalid_embeddings_are_excluded(spark, tmp_path):
    embeddings = [
        [0.5, -0.001],
        [0.25, 0.1],
        [float("nan"), 1.0],
        None,
        [None, 1.0],
        [float("inf"), 0.0],
        [-0.3, 0.7],
    ]
    input_table = pa.table(
        {
            "vec_id": [0, 1, 50, 100, 2, 3, 150],
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
    )
    duckdb.from_arrow(input_table).write_parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.nearest_embeddings(spark, str(tmp_path))
    assert collect_neighbours(result_df)[:2] == [
        (0, 1, 1, 128 * 64 - 25),
        (0, 2, 150, -128 * 77 - 179),
    ]
    assert_same_rows(result_df, run_reference_sql(tmp_path))


def test_sample_embeddings_match_reference_sql(spark, small_data):
    assert_same_rows(
        queries.nearest_embeddings(spark, small_data), run_reference_sql(small_data)
    )
