import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termcast.llm import pieces, queries
from termcast.llm.piece_model import load_piece_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    collect_records,
)

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "a",
    "th",
    "e",
    "ing",
    "\n",
    "\r",
    "\t",
    "é",
    "漢",
    "😀",
    "\0",
    "<s>",
    "=",
    "-",
    "1",
    "�",
]


@pytest.fixture(scope="module")
def model():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_MODEL_FILE}"
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = pieces.encode(model, pa.array(texts), add_begin=True)
    assert ids.to_pylist() == [[1, *library.encode(text), 2] for text in texts]
    assert pieces.decode(model, ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.integers(0, 3) | st.integers(130, 260) | st.integers(0, 31_999), max_size=8
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, ids):
    assert pieces.decode(model, pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) or ""
    ]


def test_eos_inside_multibyte_character_decodes_to_replacement_characters(
    model, library
):
    ids = [3 + 0xC3, 2, 3 + 0xA9]
    assert (
        pieces.decode(model, pa.array([ids], pa.list_(pa.int32()))).to_pylist()
        == [library.decode(ids)]
        == ["��"]
    )


@pytest.mark.parametrize("unit", [" ", "a", "ab", "=-", "漢字", "thering", "a1"])
def test_encoding_very_long_words_matches_sentencepiece(model, library, unit):
    text = f"start {unit * 3001} end"
    assert pieces.encode(model, pa.array([text]), add_end=False).to_pylist() == [
        library.encode(text)
    ]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model, library):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"ids": F.lit("mine"), "_computed": F.lit(7)}
    )
    encoded_df = pieces.encode_pieces(docs_df, model)
    rows = collect_records(pieces.decode_pieces(encoded_df, model))
    assert [row["ids"] for row in rows] == [
        [*library.encode(text or ""), 2] for text in EDGE_CASE_TEXTS * 2
    ]
    assert [row["decoded"] for row in rows] == [
        (text or "").replace("▁", " ") for text in EDGE_CASE_TEXTS * 2
    ]
    assert {row["_computed"] for row in rows} == {7}
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert pieces.encode_pieces(docs_df.limit(0), model).collect() == []


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark, model):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (0, NULL), (1, array(NULL, 272)) AS t(doc_id, ids)"
    )
    assert [
        row["decoded"] for row in collect_records(pieces.decode_pieces(ids_df, model))
    ] == ["", "the"]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        pieces.decode(model, pa.array([[32_000]]))


def test_rejects_model_with_unsupported_normalization(tmp_path, library):
    remove_extra_whitespaces_proto = b"\x1a\x02\x20\x01"
    (tmp_path / "other.model").write_bytes(
        library.serialized_model_proto() + remove_extra_whitespaces_proto
    )
    with pytest.raises(ValueError, match="white space"):
        load_piece_model(tmp_path / "other.model")


def test_sample_document_digests_match_sentencepiece(spark, small_data, library):
    texts = (
        pq.read_table(f"{small_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(
        collect_records(queries.piece_round_trip(spark, small_data)), texts, strict=True
    ):
        ids = [*library.encode(text), 2]
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        )
