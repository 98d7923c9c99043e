"""Detect and redact credentials: high-recall regexes find candidates and a random forest drops false positives."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.llm.arrays import list_array
from termcast.llm.batches import text_or_empty, unused_name, with_arrow_columns
from termcast.llm.forest import Forest, train_forest
from termcast.llm.secret_candidates import (
    FEATURES,
    LONGEST_WORD,
    SHORTEST_WORD,
    find_candidates,
    extract_features,
)
from termcast.llm.starter_findings import CODE_WORDS
from termcast.llm.words import frequent_words, word_counts
from termcast.sources.scratch import materialize

REDACTED = "[REDACTED]"


class SecretModel(NamedTuple):
    dictionary: frozenset[str]
    forest: Forest


def build_corpus_dictionary(
    docs: DataFrame, text_col: str = "text", *, size: int = 20_000
) -> frozenset[str]:
    """Return up to `size` of the most frequent short words in the corpus, regardless of language, plus CODE_WORDS."""
    counts = materialize(
        word_counts(docs, text_col, f"^[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}$")
    )
    return CODE_WORDS.union(
        frequent_words(counts, size, min_count=2)["word"].to_pylist()
    )


def list_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one row per candidate for triage.

    The text column is replaced by `start`, `end`, `value`, `before` and `after`; other columns pass through.
    """

    def find_batch_candidates(texts: pa.Array) -> list:
        candidates_by_row = [[] for _ in range(len(texts))]
        for candidate in find_candidates(texts):
            candidates_by_row[candidate.row].append(candidate[1:])
        return [candidates_by_row]

    temp_col = unused_name(docs, "found")
    fields = {
        "start": "int",
        "end": "int",
        "value": "string",
        "before": "string",
        "after": "string",
    }
    schema = f"{temp_col} array<struct<{', '.join(f'{field} {dtype}' for field, dtype in fields.items())}>>"
    exploded_df = (
        with_arrow_columns(
            docs, [text_or_empty(text_col)], find_batch_candidates, schema
        )
        .drop(text_col)
        .withColumn(temp_col, F.explode(temp_col))
    )
    return exploded_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def train_secret_model(
    findings: DataFrame,
    dictionary: frozenset[str],
    *,
    n_trees: int = 40,
    max_depth: int = 10,
    seed: int = 42,
) -> SecretModel:
    """Train a classifier on findings with columns `value`, its `before` and `after` context, `path` and `is_secret`.

    Null strings are treated as empty and unlabelled findings are skipped. Raise `ValueError` if none are labelled.
    """

    def featurize_batch(*columns: pa.Array) -> list:
        features = _to_feature_matrix(
            [
                extract_features(*finding, dictionary)
                for finding in zip(*[c.to_pylist() for c in columns])
            ]
        )
        return [
            list_array(features.ravel(), len(FEATURES) * np.arange(len(features) + 1))
        ]

    inputs = [text_or_empty(name) for name in ("value", "before", "after", "path")]
    features_df = with_arrow_columns(
        findings.filter("is_secret IS NOT NULL"),
        inputs,
        featurize_batch,
        "features array<double>",
    )
    train_df = materialize(
        features_df.select("features", F.col("is_secret").cast("double").alias("label"))
    )
    if train_df.isEmpty():
        raise ValueError("There are no labelled findings to learn from")
    return SecretModel(dictionary, train_forest(train_df, n_trees, max_depth, seed))


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    path: str | None = None,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace `n_candidates`, `secrets` and `redacted` (the full text with each secret replaced by REDACTED).

    A secret is a candidate whose `score` is at least `threshold`. It is reported as 0-based code point offsets
    `start` and `end` (exclusive), never by value. Null text has no candidates and stays null; a null path is treated
    as empty. Rows are processed independently with no shuffle; other columns pass through.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> list:
        candidates = list(find_candidates(texts))
        features = [
            extract_features(
                c.value, c.before, c.after, paths[c.row].as_py(), model.dictionary
            )
            for c in candidates
        ]
        secrets = [[] for _ in range(len(texts))]
        for candidate, score in zip(
            candidates, model.forest.probability(_to_feature_matrix(features)).tolist()
        ):
            if score >= threshold:
                secrets[candidate.row].append((candidate.start, candidate.end, score))
        redacted_texts = [
            _redact(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(secrets)
        ]
        return [
            np.bincount(
                np.array([c.row for c in candidates], np.int64), minlength=len(texts)
            ),
            secrets,
            redacted_texts,
        ]

    temp_col = unused_name(docs, "changed")
    path_expr: Column = text_or_empty(path) if path else F.lit("")
    schema = f"n_candidates long, secrets array<struct<start int, end int, score double>>, {temp_col} string"
    scanned_df = with_arrow_columns(
        docs, [text_or_empty(text_col), path_expr], scan_batch, schema
    )
    return scanned_df.withColumn("redacted", F.coalesce(temp_col, text_col)).drop(
        temp_col
    )


def _to_feature_matrix(features: list[list[float]]) -> np.ndarray:
    return np.array(features, np.float64).reshape(-1, len(FEATURES))


def _redact(text: str, spans: list[tuple[int, int, float]]) -> str:
    starts, ends, _ = zip(*spans)
    return REDACTED.join(
        text[prev_end:next_start]
        for prev_end, next_start in zip((0, *ends), (*starts, len(text)))
    )
