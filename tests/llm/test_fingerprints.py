import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termcast.llm.__main__ import main
from termcast.llm.fingerprints import (
    estimate_jaccard,
    parse_lz78_phrases,
    compute_signatures,
    with_fingerprints,
    with_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    collect_records,
    vocabulary,
)


def jaccard(first: str, second: str) -> float:
    first = set(parse_lz78_phrases(first))
    second = set(parse_lz78_phrases(second))
    return len(first & second) / len(first | second)


def test_lz78_phrases_match_hand_computed_example():
    assert parse_lz78_phrases("abababbbaa") == ["a", "b", "ab", "abb", "ba"]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé", max_size=30)))
def test_signature_is_independent_of_other_texts_in_batch(texts):
    for text, signature in compute_signatures(texts).items():
        assert signature.tolist() == compute_signatures([text])[text].tolist()
        assert len(signature) == len(parse_lz78_phrases(text))


@pytest.mark.parametrize("kept", [0.0, 0.3, 0.75, 0.95])
def test_jaccard_estimate_approximates_phrase_set_similarity(kept):
    first, unrelated = (
        generate_text(random.Random(seed), vocabulary(2000, seed), 3000)
        for seed in (1, 2)
    )
    second = first[: int(kept * len(first))] + unrelated[int(kept * len(first)) :]
    signatures = compute_signatures([first, second], 1024)
    assert estimate_jaccard(
        signatures[first], signatures[second], 1024
    ) == pytest.approx(jaccard(first, second), abs=0.05)


def test_jaccard_estimate_is_exact_for_short_texts():
    signatures = compute_signatures(["the cat sat", "the hat"])
    assert estimate_jaccard(
        signatures["the cat sat"], signatures["the hat"]
    ) == jaccard("the cat sat", "the hat")


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"fingerprint": F.lit(0), "other": F.lit("one")}
    )
    fingerprinted_df = with_fingerprints(docs_df, compare_to=["other"])
    rows = collect_records(
        with_similarity(fingerprinted_df, "fingerprint", "other_fingerprint")
    )
    fingerprints = [row["fingerprint"] for row in rows]
    assert (
        fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )
    assert (
        fingerprints[0],
        rows[0]["other_likeness"],
        rows[EDGE_CASE_TEXTS.index("one")]["other_likeness"],
    ) == ("", 0, 1)
    assert all(row["likeness"] == row["other_likeness"] for row in rows)
    assert "Exchange" not in get_physical_plan(fingerprinted_df)
    assert with_fingerprints(docs_df.limit(0)).collect() == []


def test_cli_writes_one_fingerprint_per_document(spark, small_data, work):
    main(["document_fingerprints", "--data", small_data, "--output", work])
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    fingerprinted_df = docs_df.join(spark.read.parquet(work), "doc_id")
    assert fingerprinted_df.count() == docs_df.count()
    assert (
        fingerprinted_df.select("text", "fingerprint").distinct().count()
        == docs_df.select("text").distinct().count()
    )
