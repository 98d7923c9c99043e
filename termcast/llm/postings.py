"""Exact pairwise intersection sizes between two blocks of shingle sets."""

import zlib
from typing import NamedTuple

import numpy as np

from termcast.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

SHINGLES_PER_PRODUCT = 4096


class Postings(NamedTuple):
    """Inverted index for a block of shingle sets.

    `shingles` holds the distinct shingles in ascending order, `counts` the number of sets containing each one, and
    `holders` the concatenated posting lists of set ids.
    """

    shingles: np.ndarray
    counts: np.ndarray
    holders: np.ndarray

    @staticmethod
    def of(shingles: np.ndarray, offsets: np.ndarray) -> "Postings":
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        set_ids = segment_ids(np.diff(offsets))[order]
        is_first = np.concatenate(
            [[True], (shingles[1:] != shingles[:-1]) | (set_ids[1:] != set_ids[:-1])]
        )
        return Postings(
            *np.unique(shingles[is_first], return_counts=True), set_ids[is_first]
        )

    def packed(self) -> tuple[bytes, bytes]:
        """Serialize with delta encoding and zlib, so near-duplicates take little more space than their differences."""
        payload = np.concatenate(
            [self.counts, np.diff(self.holders, prepend=0)]
        ).astype("<i4")
        return self.shingles.astype("<u8").tobytes(), zlib.compress(payload, 1)

    @staticmethod
    def unpacked(shingles: bytes, payload: bytes) -> "Postings":
        counts, deltas = np.split(
            np.frombuffer(zlib.decompress(payload), "<i4"), [len(shingles) // 8]
        )
        return Postings(np.frombuffer(shingles, "<u8"), counts, np.cumsum(deltas))

    def sizes(self) -> np.ndarray:
        return np.bincount(self.holders)


def count_shared_shingles(left: Postings, right: Postings) -> np.ndarray:
    """Count the shingles shared by each set in `left` and each set in `right`. Self-pairs are set to 0."""
    if left is right:
        shared_indices = (np.flatnonzero(left.counts > 1),) * 2
    else:
        shared_indices = np.intersect1d(
            left.shingles, right.shingles, assume_unique=True, return_indices=True
        )[1:]
    overlaps = np.zeros((left.holders.max() + 1, right.holders.max() + 1))
    for left_matrix, right_matrix in zip(
        _iter_incidence_matrices(left, shared_indices[0]),
        _iter_incidence_matrices(right, shared_indices[1]),
    ):
        overlaps += left_matrix.T @ right_matrix
    if left is right:
        np.fill_diagonal(overlaps, 0)
    return overlaps.astype(np.int64)


def _iter_incidence_matrices(block: Postings, shingle_indices: np.ndarray):
    """Yield binary [shingle, set] incidence matrices for the selected shingles in bounded-size chunks."""
    starts = lengths_to_offsets(block.counts)
    n_sets = block.holders.max() + 1
    for chunk_start in range(0, len(shingle_indices), SHINGLES_PER_PRODUCT):
        chunk = shingle_indices[chunk_start : chunk_start + SHINGLES_PER_PRODUCT]
        matrix = np.zeros((len(chunk), n_sets), np.float32)
        matrix[
            segment_ids(block.counts[chunk]),
            block.holders[concat_ranges(starts[chunk], block.counts[chunk])],
        ] = 1
        yield matrix
