import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termcast.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_records, table, split_words

TOKEN_ASSIGNMENT_PATTERN = re.compile(r'token = "[0-9a-f]{40}"', re.IGNORECASE)
CONFLICTING_COLUMNS = ("toxicity", "row", "size", "copies", "secrets", "class_id")


@pytest.fixture(scope="module")
def stages(spark, medium_data, tmp_path_factory) -> dict:
    """Run the pipeline on sample documents with edge cases and conflicting columns; return stage inputs and the result."""
    data_dir = tmp_path_factory.mktemp("corpus")
    duplicate_rows = [
        (10**6 + index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    edge_case_df = table(spark, [*duplicate_rows, (None, "no id", None)])
    docs_df = queries.read_table(spark, medium_data, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))).coalesce(
        2
    ).write.parquet(f"{data_dir}/documents.parquet")
    queries.read_table(spark, medium_data, "labels").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    stage_inputs = {}

    def with_input_capture(name, stage):
        return name, lambda spark, docs_df, sf_dir: stage(
            spark, stage_inputs.setdefault(name, docs_df), sf_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [with_input_capture(*stage) for stage in corpus_pipeline.STAGES],
        )
        result_df = corpus_pipeline.run(spark, str(data_dir))
    assert {tuple(df.dtypes) for df in stage_inputs.values()} == {
        tuple(stage_inputs["toxicity"].dtypes)
    }
    return {
        name: collect_records(df)
        for name, df in {**stage_inputs, "result": result_df}.items()
    }


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(stages, medium_data):
    retained_ids = {row["doc_id"] for row in stages["jaccard_join"]}
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    outcome_counts = Counter(
        (row["toxic"], row["doc_id"] in retained_ids) for row in labels
    )
    assert (
        outcome_counts[1, False] >= 5 * outcome_counts[1, True]
        and outcome_counts[0, True] >= 50 * outcome_counts[0, False]
    )


def test_removes_duplicate_texts(stages):
    before, after = (
        [row["text"] or "" for row in stages[name]]
        for name in ("jaccard_join", "secret_scan")
    )
    assert 0.85 * len(set(before)) < len(after) == len(set(after)) < len(set(before))


def test_redaction_only_changes_texts_with_secrets(stages):
    assert any(
        TOKEN_ASSIGNMENT_PATTERN.search(row["text"] or "")
        for row in stages["secret_scan"]
    )
    for before, after in zip(
        stages["secret_scan"], stages["source_mixing"], strict=True
    ):
        if TOKEN_ASSIGNMENT_PATTERN.search(before["text"] or ""):
            assert not TOKEN_ASSIGNMENT_PATTERN.search(after["text"]) and after[
                "n_chars"
            ] == len(after["text"])
        else:
            assert after == before


def test_source_mixing_increases_word_count_by_50_percent(stages):
    input_and_output = stages["source_mixing"], stages["sentencepiece"]
    before, after = (
        sum(len(split_words(row["text"])) for row in rows) for rows in input_and_output
    )
    assert after == pytest.approx(1.5 * before, rel=0.01)
    assert set(Counter(row["doc_id"] for row in stages["sentencepiece"]).values()) == {
        1,
        2,
    }


def test_tokenizes_every_mixed_row(stages):
    assert [row["doc_id"] for row in stages["result"]] == [
        row["doc_id"] for row in stages["sentencepiece"]
    ]
    assert all(
        row["n_tokens"] == len(row["ids"]) and row["ids"][-1] == 2
        for row in stages["result"]
    )
    assert {row[name] for row in stages["result"] for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
