"""MinHash LSH candidate generation and Bayesian candidate pruning (Satuluri and Parthasarathy, 2012)."""

import math

import numpy as np

from termcast.llm.arrays import splitmix64

MAX_BAND_HASHES = 200
SKETCH_BYTES = 256
BYTES_PER_STAGE = 32


def choose_lsh_bands(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the most selective (bands, hashes per band) with a false negative rate <= `miss_rate` at `threshold`."""

    def count_bands(width: int) -> int:
        return (
            math.ceil(math.log(miss_rate) / math.log1p(-(threshold**width)))
            if threshold < 1
            else 1
        )

    band_width = max(
        [
            width
            for width in range(2, 17)
            if width * count_bands(width) <= MAX_BAND_HASHES
        ],
        default=1,
    )
    return count_bands(band_width), band_width


def compute_sketches(
    shingles: np.ndarray, offsets: np.ndarray, n_bands: int, band_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LSH band keys and a sketch of SKETCH_BYTES one-byte MinHash values for each non-empty shingle set.

    Band keys and sketches use different hash functions, so sharing a band does not bias the pruning test.
    """
    values = shingles.astype(np.uint32) | 1
    multipliers = (
        splitmix64(np.arange(SKETCH_BYTES + n_bands * band_width)).astype(np.uint32) | 1
    )
    min_hashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[:-1], out=row
        )

    band_keys = splitmix64(np.arange(n_bands))[:, None]
    for band_hashes in np.split(min_hashes[SKETCH_BYTES:], band_width):
        band_keys = splitmix64(band_keys ^ band_hashes)
    return band_keys.T.view(np.int64), (min_hashes[:SKETCH_BYTES].T >> 1).astype(
        np.uint8
    )


def min_matches_per_stage(threshold: float, tolerance: float) -> np.ndarray:
    """Return each stage's minimum cumulative matches such that P(similarity >= threshold | matches) >= `tolerance`.

    Assumes a uniform prior. Two bytes match if their MinHash values do, and otherwise collide with probability 1/256.
    """
    bin_edges = np.linspace(0, 1, 2001)
    match_prob = 1 - (1 - (bin_edges[1:] + bin_edges[:-1]) / 2) * 255 / 256
    min_matches = []
    for n_compared in range(BYTES_PER_STAGE, SKETCH_BYTES + 1, BYTES_PER_STAGE):
        matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            n_compared - matches
        ) * np.log1p(-match_prob)
        posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        tail_prob = posterior[:, bin_edges[1:] >= threshold].sum(
            axis=1
        ) / posterior.sum(axis=1)
        min_matches.append(np.argmax(tail_prob >= tolerance))
    return np.array(min_matches)


def reshape_by_stage(sketch_bytes: np.ndarray) -> np.ndarray:
    """Reshape concatenated sketches to [stage, sketch, byte]."""
    return np.ascontiguousarray(
        sketch_bytes.reshape(
            -1, SKETCH_BYTES // BYTES_PER_STAGE, BYTES_PER_STAGE
        ).swapaxes(0, 1)
    )


def prune_pairs(
    stages: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    min_matches: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the sketch pairs that meet `min_matches` at every stage. Most pairs are pruned in the first stage."""
    matches = np.zeros(len(left_idx), np.int16)
    for stage_bytes, required_matches in zip(stages, min_matches):
        is_equal = stage_bytes.take(left_idx, axis=0) == stage_bytes.take(
            right_idx, axis=0
        )
        for popcounts in np.bitwise_count(is_equal.view(np.uint64)).T:
            matches += popcounts
        passing_idx = np.flatnonzero(matches >= required_matches)
        left_idx = left_idx[passing_idx]
        right_idx = right_idx[passing_idx]
        matches = matches[passing_idx]
        if not len(passing_idx):
            break
    return left_idx, right_idx
