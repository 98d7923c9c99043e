"""Score texts with a hidden Markov language model trained on the corpus itself.

The vocabulary size is unbounded. The most frequent words each get their own symbol and are shipped in the task
closure. All other words map to the RARE symbol, whose probability is split among them by their exact counts. Those
counts stay in a DataFrame and are joined in. The join is not skewed because it excludes the frequent words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.llm import hmm
from termcast.llm.arrays import (
    binary_array,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    reduce_segments,
)
from termcast.llm.batches import chunks, text_or_empty, with_arrow_columns
from termcast.llm.words import frequent_words, split_words, word_counts
from termcast.sources.scratch import materialize

END, RARE, FIRST_WORD = 0, 1, 2
MAX_SYMBOLS = 1 << 16
MIN_COUNT_FOR_SYMBOL = 3
# Baum-Welch holds a sequence's forward probabilities in memory, so training splits longer texts into chunks.
TRAINING_SEQUENCE_LENGTH = 2048


@dataclass(frozen=True)
class Vocabulary:
    """`counts` covers every training word, `words` lists those with a symbol, and `symbol_counts` starts at END."""

    counts: DataFrame
    words: pa.Array
    symbol_counts: np.ndarray
    n_rare_words: int

    @property
    def n_tokens(self) -> int:
        return int(self.symbol_counts.sum())

    @property
    def n_distinct(self) -> int:
        return len(self.words) + self.n_rare_words + int(self.symbol_counts[END] > 0)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    chain: hmm.Hmm

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Score new documents. See `fit_and_score` for the output columns."""
        return _score_encoded(
            _encoded(docs, text_col, F.lit(False), self.vocabulary), self
        )


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    text_col: str = "text",
    *,
    n_states: int = 8,
    iterations: int = 5,
    seed: int = 42,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where `is_training` is true, and return the model and the scores for all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an END token is appended. The result keeps the other
    input columns and replaces the text with `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under the add-one unigram model) and `score` (exact log10 probability under the
    hidden Markov model). Existing columns with those names are overwritten. Out-of-vocabulary words are treated as
    a single extra word with count 0.

    Null text is treated as empty and contains only the END token. Duplicate rows are counted and scored separately,
    and no id column is required. If there are no training rows, the model is uniform.
    """
    vocabulary = _build_vocabulary(docs.filter(is_training), text_col)
    encoded = _encoded(docs, text_col, is_training, vocabulary)
    unigram = (vocabulary.symbol_counts + 1) / (vocabulary.symbol_counts + 1).sum()
    hmm_model = hmm.init_model(unigram, n_states, seed)
    for _ in range(iterations):
        hmm_model = hmm.reestimate_model(
            aggregate_expected_counts(
                encoded.filter("is_training").select("symbols"), hmm_model
            ),
            unigram,
        )
    model = LanguageModel(vocabulary, hmm_model)
    return model, _score_encoded(encoded, model)


def aggregate_expected_counts(sequences: DataFrame, hmm_model: hmm.Hmm) -> hmm.Hmm:
    """Run one Baum-Welch E-step. Counts are pre-aggregated per partition, then shuffled and summed by symbol."""
    shape = hmm_model.stacked().shape
    state_cols = [f"state{index}" for index in range(shape[0])]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in chunks(batch["symbols"]):
                symbols, offsets = _unpack_symbols(chunk)
                total += hmm.expected_counts(
                    hmm_model, symbols, _chunk_offsets(offsets)
                ).stacked()
        nonzero = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch(
            [nonzero, *np.ascontiguousarray(total[:, nonzero], np.float32)],
            ["column", *state_cols],
        )

    partial_counts = sequences.mapInArrow(
        aggregate_partition,
        ", ".join(["column long", *[f"{state} float" for state in state_cols]]),
    )
    columns, *sums = partial_counts.groupBy("column").sum(*state_cols).toArrow().columns
    total = np.zeros(shape)
    total[:, columns.to_numpy()] = [state.to_numpy() for state in sums]
    return hmm.Hmm.from_stacked(total)


def _build_vocabulary(train_docs: DataFrame, text_col: str) -> Vocabulary:
    counts = materialize(word_counts(train_docs, text_col))
    frequent = frequent_words(counts, MAX_SYMBOLS - FIRST_WORD, MIN_COUNT_FOR_SYMBOL)
    n_distinct, n_words = counts.agg(F.count("*"), F.zeroifnull(F.sum("count"))).first()
    frequencies = frequent["count"].to_numpy()
    symbol_counts = np.concatenate(
        [[train_docs.count(), n_words - frequencies.sum()], frequencies]
    )
    return Vocabulary(
        counts,
        frequent["word"].combine_chunks(),
        symbol_counts,
        n_distinct - len(frequent),
    )


def _encoded(
    docs: DataFrame, text_col: str, is_training: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Materialize each row's symbols and rare words, so that texts are tokenised only once across all passes."""
    symbol_words = vocabulary.words

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        words = split_words(pc.ascii_lower(texts))
        indices = lookup_indices(words.vocabulary, symbol_words)
        symbols = np.where(
            indices < len(symbol_words), indices + FIRST_WORD, RARE
        ).astype("<u2")[words.codes]
        rare_idx = np.flatnonzero(symbols == RARE)
        packed = binary_array(
            np.insert(symbols, words.offsets[1:], END),
            lengths_to_offsets(np.diff(words.offsets) + 1),
        )
        return [
            packed,
            list_array(
                words.vocabulary.take(words.codes[rare_idx]),
                rare_idx.searchsorted(words.offsets),
            ),
        ]

    passthrough = F.struct("*").withField(f"`{text_col}`", F.lit(""))
    rows = docs.select(
        passthrough.alias("kept"),
        is_training.alias("is_training"),
        text_or_empty(text_col).alias("text"),
    )
    rows = with_arrow_columns(
        rows, [F.col("text")], encode_batch, "symbols binary, rare_words array<string>"
    )
    encoded = materialize(
        rows.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    return encoded.withColumn(
        "kept",
        F.col("kept").withField("n_tokens", F.lit(0)).dropFields(f"`{text_col}`"),
    )


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    vocabulary = model.vocabulary
    hmm_model = model.chain
    log_counts = np.log10(vocabulary.symbol_counts + 1.0)
    log_counts[RARE] = 0

    def score_batch(packed: pa.Array) -> list[np.ndarray]:
        symbols, offsets = _unpack_symbols(packed)
        frequent_log_sums = reduce_segments(np.add, log_counts[symbols], offsets)
        return [
            np.diff(offsets),
            frequent_log_sums,
            hmm.log_likelihoods(hmm_model, symbols, offsets),
        ]

    rows = encoded.select(
        "row", "kept", "symbols", F.size("rare_words").alias("n_rare")
    )
    schema = "n_tokens long, frequent_logs double, chain_score double"
    rows = with_arrow_columns(
        rows, [F.col("symbols")], score_batch, schema, chunk_bytes=12 << 20
    ).drop("symbols")
    rare_stats = (
        encoded.select("row", F.explode("rare_words").alias("word"))
        .join(vocabulary.counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )

    n_tokens = F.col("n_tokens")
    n_rare = F.col("n_rare")
    rare_log_sum = F.zeroifnull("rare_logs")
    n_unknown = (
        n_rare - F.zeroifnull("n_rare_known") + int(vocabulary.symbol_counts[END] == 0)
    )
    unigram_denominator = vocabulary.n_tokens + vocabulary.n_distinct + 1
    rare_denominator = int(vocabulary.symbol_counts[RARE]) + vocabulary.n_rare_words + 1
    output_cols = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_unknown,
        "train_tokens": F.lit(vocabulary.n_tokens).cast("long"),
        "base_score": F.col("frequent_logs")
        + rare_log_sum
        - n_tokens * F.log10(F.lit(unigram_denominator)),
        "score": F.col("chain_score")
        + rare_log_sum
        - n_rare * F.log10(F.lit(rare_denominator)),
    }
    output_struct = F.col("kept")
    for name, value in output_cols.items():
        output_struct = output_struct.withField(name, value)
    return (
        rows.join(rare_stats, "row", "left")
        .select(output_struct.alias("kept"))
        .select("kept.*")
    )


def _unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_binary_buffers(packed)
    return data.view("<u2"), offsets // 2


def _chunk_offsets(offsets: np.ndarray) -> np.ndarray:
    n_chunks = -(-np.diff(offsets) // TRAINING_SEQUENCE_LENGTH)
    return np.append(
        np.repeat(offsets[:-1], n_chunks)
        + TRAINING_SEQUENCE_LENGTH * concat_ranges(0, n_chunks),
        offsets[-1],
    )
