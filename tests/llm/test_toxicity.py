import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termcast.llm import gru
from termcast.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from termcast.llm.toxicity_model import Windows, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    collect_records,
    table,
    vocabulary,
)

# Synthetic placeholder words for insults.
INSULTS = ["zxqwump", "zxqwarg", "zxqwilt", "grzzlok"]
WORDS = vocabulary(3000)


def make_text_with_insults(n_insults: int, length: int, rng: random.Random) -> str:
    words = generate_text(rng, WORDS, length).split()
    for index in rng.sample(range(length), n_insults):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        make_text_with_insults(
            rng.randint(1, 3) * (index % 5 == 0), rng.randint(20, 300), rng
        )
        for index in range(400)
    ]
    labels = [(index, int(index % 5 == 0)) for index in range(400)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (400, 0),
    ]
    return train_toxicity(
        make_documents(spark, [*texts, None]),
        table(spark, labels, "doc_id long, toxic int"),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *[rng.normal(0, 0.7, param.shape) for param in gru.init_network(3, 2, rng)]
    )
    vectors = rng.normal(size=(5, 3))
    labels = np.array([1.0, 0.0])
    windows = np.array([[0, 1], [2, 3], [0, 4], [1, 4]])

    def compute_loss() -> float:
        logits = gru.logits(network, vectors, windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    network_grads, vector_grads = gru.compute_gradients(
        network, vectors, windows, labels
    )
    for param, gradient in zip([*network, vectors], [*network_grads, vector_grads]):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7


def test_windows_overlap_and_cover_every_word():
    tokens = tokenize(
        pa.array([" ".join(f"w{index}" for index in range(300)), "", "x, y"])
    )
    windows = Windows(tokens)
    token_ids = windows.words(slice(None))
    assert windows.texts.tolist() == [0, 0, 0, 0, 2]
    assert tokens.vocabulary.take(token_ids[0]).to_pylist() == [
        "w0",
        "w64",
        "w128",
        "w172",
        "x",
    ]
    assert set(token_ids.ravel()) == {*tokens.codes, windows.padding}


def test_classifies_held_out_texts(model):
    rng = random.Random(1)
    toxic, clean = (
        [make_text_with_insults(n, rng.randint(20, 400), rng) for _ in range(100)]
        for n in (2, 0)
    )
    assert (model.score(pa.array(toxic)) >= THRESHOLD).mean() >= 0.97
    assert (model.score(pa.array(clean)) >= THRESHOLD).mean() <= 0.02


def test_detects_insults_at_end_of_long_text_and_with_unseen_spellings(model):
    long_text = "baba dede " * 10_000
    scores = model.score(
        pa.array(
            [
                long_text,
                long_text + "ZXQWUMP! grzzlok",
                "baba zxqwumpy dede «zxqwargs» grzzloks",
            ]
        )
    )
    assert scores[0] < THRESHOLD <= min(scores[1:])


def test_handles_edge_case_texts_duplicates_and_column_collision(spark, model):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "toxicity", F.lit("mine")
    )
    scored_df = score_toxicity(docs, model)
    scores = [row["toxicity"] for row in collect_records(scored_df)]
    assert scores[:4] == [0] * 4 and all(0 <= score < THRESHOLD for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-5
    )
    assert (
        get_physical_plan(scored_df.filter("toxicity < 0.5")).count("ArrowEvalPython")
        == 1
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_model_trained_without_labels_rejects_nothing(spark):
    docs = make_documents(spark, ["some text", "!!!"])
    untrained_model = train_toxicity(docs, table(spark, [], "doc_id long, toxic int"))
    assert [
        row["toxicity"]
        for row in collect_records(score_toxicity(docs, untrained_model))
    ] == [0.5, 0]
