import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termcast.llm import hmm
from termcast.llm.arrays import lengths_to_offsets
from termcast.llm.language_model import (
    END,
    FIRST_WORD,
    RARE,
    aggregate_expected_counts,
    fit_and_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_records,
    table,
    vocabulary,
    split_words,
)

SEQUENCES = [[0, 2, 1, 1], [3], [], [1, 0, 3, 3, 2]]
SYMBOLS = np.concatenate(SEQUENCES).astype(int)
OFFSETS = lengths_to_offsets(list(map(len, SEQUENCES)))


@pytest.fixture(scope="module")
def chain() -> hmm.Hmm:
    rng = np.random.default_rng(0)
    return hmm.Hmm(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3),
    )


def compute_path_probabilities(
    chain: hmm.Hmm, sequence: list[int]
) -> dict[tuple, float]:
    start, transition, emission = chain
    return {
        path: start[path[0]]
        * transition[path[:-1], path[1:]].prod()
        * emission[path, sequence].prod()
        for path in itertools.product(range(3), repeat=len(sequence))
    }


def tokens_of(text: str | None) -> list[str | None]:
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        None,
    ]


def test_forward_algorithm_sums_over_all_paths(chain):
    expected = [
        (
            math.log10(sum(compute_path_probabilities(chain, sequence).values()))
            if sequence
            else 0
        )
        for sequence in SEQUENCES
    ]
    assert hmm.log_likelihoods(chain, SYMBOLS, OFFSETS) == pytest.approx(
        expected, abs=1e-12
    )


def test_expected_counts_across_partitions_match_brute_force(spark, chain):
    expected = hmm.Hmm(*map(np.zeros_like, chain))
    for sequence in filter(None, SEQUENCES):
        path_probabilities = compute_path_probabilities(chain, sequence)
        for path, probability in path_probabilities.items():
            for counts, indices in zip(
                expected, (path[0], (path[:-1], path[1:]), (path, sequence))
            ):
                np.add.at(
                    counts, indices, probability / sum(path_probabilities.values())
                )
    sequences_df = table(
        spark,
        [(np.array(sequence, "<u2").tobytes(),) for sequence in SEQUENCES],
        "symbols binary",
    )
    assert aggregate_expected_counts(sequences_df, chain).stacked() == pytest.approx(
        expected.stacked(), abs=1e-5
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    vocabularies = [
        vocabulary(1500),
        vocabulary(1500, syllables="al ex in or um ys".split()),
    ]
    return [
        generate_text(rng, vocabularies[index % 2], 80) for index in range(300)
    ] + EDGE_CASE_TEXTS * 2


@pytest.fixture(scope="module")
def fitted(spark, texts):
    docs_df = make_documents(spark, texts).withColumns(
        {"score": F.lit("mine"), "row": F.lit(1), "kept": F.lit(2)}
    )
    model, scores_df = fit_and_score(docs_df, F.col("doc_id") % 7 != 2)
    return model, collect_records(scores_df)


def test_counts_and_unigram_scores_match_brute_force(texts, fitted):
    counts = Counter(
        token
        for index, text in enumerate(texts)
        if index % 7 != 2
        for token in tokens_of(text)
    )
    for row, tokens in zip(fitted[1], map(tokens_of, texts), strict=True):
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (row["train_tokens"], row["row"], row["kept"]) == (counts.total(), 1, 2)
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-10)


def test_scores_match_exact_log_likelihood_of_full_text(texts, fitted):
    model, rows = fitted
    symbol_ids = {
        word: FIRST_WORD + index
        for index, word in enumerate(model.vocabulary.words.to_pylist())
    } | {None: END}
    rare_counts = {
        word: count
        for word, count in model.vocabulary.counts.collect()
        if word not in symbol_ids
    }
    for row, text in list(zip(rows, texts))[290:309]:
        state_probs = model.chain.start
        log_likelihood = 0.0
        for token in tokens_of(text):
            state_probs = (
                state_probs * model.chain.emission[:, symbol_ids.get(token, RARE)]
            )
            if token not in symbol_ids:
                state_probs = (
                    state_probs
                    * (rare_counts.get(token, 0) + 1)
                    / (sum(rare_counts.values()) + len(rare_counts) + 1)
                )
            (
                state_probs,
                log_likelihood,
            ) = state_probs / state_probs.sum() @ model.chain.transition, log_likelihood + math.log10(
                state_probs.sum()
            )
        assert row["score"] == pytest.approx(log_likelihood, rel=1e-9)


def test_hmm_outperforms_unigram_model_on_held_out_texts(fitted):
    held_out_rows = fitted[1][2:300:7]
    gain_per_token = sum(
        row["score"] - row["base_score"] for row in held_out_rows
    ) / sum(row["n_tokens"] for row in held_out_rows)
    assert gain_per_token > 0.1


def test_scores_new_rows_consistently_without_ids(spark, texts, fitted):
    model, rows = fitted
    scored_rows = model.score(
        table(spark, [(texts[0],), (texts[0],)], "text string")
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx([rows[0]["score"]] * 2)


def test_handles_empty_training_set_and_empty_input(spark):
    model, scores_df = fit_and_score(
        make_documents(spark, ["some words"]), F.lit(None).cast("boolean"), iterations=1
    )
    (row,) = scores_df.collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(3 * math.log10(0.5))
    assert model.score(make_documents(spark, [])).collect() == []
