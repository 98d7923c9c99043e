"""Tokenization and word shingling for batches of text, and exact corpus word counts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termcast.llm.arrays import (
    hash_strings,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from termcast.llm.batches import (
    limit_arrow_batch_size,
    chunks,
    release_memory,
    text_or_empty,
)

COUNTING_CHUNK_BYTES = 12 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text i consists of the words `vocabulary[codes[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    tokens = pa.chunked_array(
        [*map(pc.ascii_split_whitespace, chunks(texts, 1 << 20))], pa.list_(texts.type)
    )
    encoded = pc.list_flatten(tokens).dictionary_encode()
    vocabulary = encoded.chunk(0).dictionary if encoded.num_chunks else texts[:0]
    codes = np.concatenate(
        [np.empty(0, np.int32), *[chunk.indices.to_numpy() for chunk in encoded.chunks]]
    )
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    empty_indices = np.flatnonzero(codes == vocabulary.index("").as_py())
    return TokenizedTexts(
        vocabulary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def shingle_hashes(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes and per-text offsets. A non-empty text under `shingle_size` words is one shingle."""
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    word_hashes = np.insert(
        hash_strings(words.vocabulary)[words.codes],
        np.repeat(words.offsets[1:], padding),
        0,
    )
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for shift in range(shingle_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[shift : shift + len(hashes)]
    counts = np.maximum(lengths + padding - shingle_size + 1, 0)
    return splitmix64(
        hashes[concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)]
    ), lengths_to_offsets(counts)


def word_counts(
    docs: DataFrame, text_col: str = "text", pattern: str | None = None
) -> DataFrame:
    """Return (word, count) over all ASCII-lowercased texts, optionally filtered to words matching `pattern`."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch[0], COUNTING_CHUNK_BYTES):
                words = split_words(pc.ascii_lower(texts))
                counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                result = pa.record_batch(
                    {"word": words.vocabulary, "count": counts}
                ).filter(counts > 0)
                yield (
                    result.filter(pc.match_substring_regex(result["word"], pattern))
                    if pattern
                    else result
                )
        release_memory()

    limit_arrow_batch_size(docs)
    partial_df = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        count_words, "word string, count long"
    )
    return partial_df.groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts_df: DataFrame, max_words: int, min_count: int) -> pa.Table:
    """Return up to `max_words` of the most frequent words from materialized word counts, in descending count order.

    Words with the same count are kept or dropped together. The threshold comes from a histogram of the counts,
    which stays small because n tokens have fewer than sqrt(2n) distinct counts.
    """
    histogram = (
        counts_df.filter(F.col("count") >= min_count)
        .groupBy("count")
        .agg(F.count("*").alias("n_words"))
    )
    cumulative_df = histogram.withColumn(
        "n_words", F.sum("n_words").over(Window.orderBy(F.desc("count")))
    )
    threshold = (
        cumulative_df.filter(F.col("n_words") <= max_words)
        .agg(F.min("count"))
        .first()[0]
    )
    top_words = counts_df.filter(F.col("count") >= F.lit(threshold)).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])
