"""Lempel-Ziv fingerprints: texts that compress well together have similar signatures.

The `likeness` column estimates the Jaccard similarity of two texts' phrase sets (Raff and Nicholas, KDD 2017).
"""

from bisect import bisect
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termcast.llm.arrays import hash_strings, lengths_to_offsets
from termcast.llm.batches import text_or_empty, with_arrow_columns

SIGNATURE_SIZE = 128


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    *,
    compare_to: Sequence[str] = (),
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add or replace `fingerprint`: the `size` smallest 32-bit phrase hashes of the full text, hex-encoded.

    For each column NAME in `compare_to`, also add `NAME_fingerprint` and `NAME_likeness`, its similarity to `text_col`
    from 0 to 1. Nulls are treated as empty strings, whose empty fingerprint matches only itself. Identical texts have
    identical fingerprints. Rows are processed independently without a shuffle, and other columns are preserved.
    """

    def fingerprint_batch(*columns: pa.Array) -> list:
        texts = [column.to_pylist() for column in columns]
        signatures = compute_signatures(chain(*texts), size)
        base, *others = ([signatures[value] for value in column] for column in texts)
        results = [list(map(_to_hex, base))]
        for other in others:
            results += [
                list(map(_to_hex, other)),
                [estimate_jaccard(*pair, size) for pair in zip(base, other)],
            ]
        return results

    comparison_fields = [
        f"`{name}_fingerprint` string, `{name}_likeness` double" for name in compare_to
    ]
    input_cols = [text_or_empty(name) for name in (text_col, *compare_to)]
    return with_arrow_columns(
        docs,
        input_cols,
        fingerprint_batch,
        ", ".join(["fingerprint string", *comparison_fields]),
    )


def with_similarity(
    pairs: DataFrame, left_col: str, right_col: str, *, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add or replace `likeness`, the similarity of two fingerprint columns built with `size`. Nulls count as empty."""

    def compare(*columns: pa.Array) -> list:
        left, right = (map(_from_hex, column.to_pylist()) for column in columns)
        return [[estimate_jaccard(*pair, size) for pair in zip(left, right)]]

    return with_arrow_columns(
        pairs,
        [text_or_empty(left_col), text_or_empty(right_col)],
        compare,
        "likeness double",
    )


def parse_lz78_phrases(text: str, initial_phrases: Sequence[str] = ()) -> list[str]:
    """Build the LZ78 dictionary, starting from `initial_phrases`. Each new phrase is the shortest unseen prefix."""
    phrases = dict.fromkeys(initial_phrases)
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    return list(phrases)


def compute_signatures(
    texts: Iterable[str], size: int = SIGNATURE_SIZE
) -> dict[str, np.ndarray]:
    """Map each distinct text to its bottom-k signature: its `size` smallest phrase hashes.

    Texts are parsed in sorted order, so a text that shares a prefix with the previous one (such as a revision) reuses
    the phrases already parsed from that prefix.
    """
    signatures, prev_text, phrases = {}, "", []
    starts = np.zeros(1, np.int64)
    hashes = np.empty(0, np.uint32)
    for text in sorted(set(texts)):
        n_shared = (
            bisect(
                starts, False, key=lambda start: not text.startswith(prev_text[:start])
            )
            - 1
        )
        prev_text, phrases = text, parse_lz78_phrases(
            text[starts[n_shared] :], phrases[:n_shared]
        )
        added = pa.array(phrases[n_shared:], pa.large_string())
        starts = np.append(
            starts[:n_shared],
            starts[n_shared] + lengths_to_offsets(pc.utf8_length(added).to_numpy()),
        )
        hashes = np.append(hashes[:n_shared], hash_strings(added).astype(np.uint32))
        signatures[text] = _deduplicate_sorted(np.sort(hashes))[:size].copy()
    return signatures


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, size: int = SIGNATURE_SIZE
) -> float:
    """Estimate Jaccard similarity as the fraction of the union's `size` smallest hashes found in both signatures."""
    counts = np.unique(np.concatenate([left, right]), return_counts=True)[1][:size]
    return float(np.count_nonzero(counts > 1) / len(counts)) if len(counts) else 1.0


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _to_hex(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def _from_hex(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4")
