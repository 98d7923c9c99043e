"""Task-side tree training: build histograms from rows and find the best splits in the merged histograms.

A weight and a weighted label are packed into the real and imaginary parts of a complex number, so one addition
accumulates both.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from termcast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

NO_SPLIT = -1

# Up to this many nodes, comparing whole columns once per node is faster than looking up each row's split.
SMALL_NODE_COUNT = 16
# The equivalent limit on the nodes reached by a block's rows, when each node keeps its own row mask.
MAX_MASKS = 32

CELLS_PER_CHUNK = 2**18

# A row's sample count is the number of these thresholds that its random 32-bit value meets or exceeds.
POISSON_CDF_THRESHOLDS = (
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])) * 2**32
).astype(np.uint32)

# (split features, thresholds) for the nodes at one depth. Values at or below the threshold go left.
Level = tuple[np.ndarray, np.ndarray]
# Sparse histogram: flat indices of the non-empty cells, sorted by (node, feature, bin), and their totals.
Histogram = tuple[np.ndarray, np.ndarray]
# A batch of rows: bin indices of shape (features, rows), labels, and one random value per row.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# (node index, mask of the rows that reach it, row count).
Branch = tuple[int, np.ndarray, int]
# A group key, such as a leaf index, and the indices of its rows.
Group = tuple[int, np.ndarray]


class Tree(NamedTuple):
    """A regression tree stored level by level. An unsplit node has one child, so all leaves have the same depth.

    During training, `counted` lists the leaves to build histograms for in the next pass: the lower-weight leaf of
    each sibling pair, or all leaves if the parent histograms are unavailable.
    """

    levels: tuple[Level, ...] = ()
    values: np.ndarray = np.zeros(1)
    counted: np.ndarray = np.zeros(1, np.intp)

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row. `columns` has shape (features, rows)."""
        return _traverse_levels(
            np.zeros(columns.shape[1], np.uint8), self.levels, columns
        )

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(columns))

    def counted_rows(self, columns: np.ndarray) -> list[Group]:
        """Return the row indices of each non-empty leaf in `counted`, in leaf order.

        Similar rows follow few branches, and empty branches are skipped.
        """
        n_rows = columns.shape[1]
        is_counted = np.zeros(len(self.values), bool)
        is_counted[self.counted] = True
        branches = [(0, np.ones(n_rows, bool), n_rows)]
        for depth, level in enumerate(self.levels):
            if len(branches) > MAX_MASKS:
                nodes, masks, _ = zip(*branches)
                branch_indices = sum(
                    mask.view(np.uint8) * index for index, mask in enumerate(masks)
                )
                leaves = _traverse_levels(
                    np.take(nodes, branch_indices), self.levels[depth:], columns
                )
                row_indices = np.flatnonzero(is_counted.take(leaves))
                return group_rows(leaves.take(row_indices), row_indices)
            branches = list(_split_branches(branches, level, columns))
        return [
            (leaf, np.flatnonzero(mask))
            for leaf, mask, _ in branches
            if is_counted[leaf]
        ]


def count_rows(
    tree: Tree,
    blocks: Iterable[Block],
    shape: tuple[int, int],
    megabytes: int,
    resample: int | None = None,
) -> Histogram:
    """Build the histogram for `tree.counted`. `shape` is (features, bins); `megabytes` limits the working memory."""
    if not len(tree.counted):
        return merged()
    leaves_per_batch = max(megabytes * 2**20 // (16 * math.prod(shape)), 1)
    partials = []
    for block in blocks:
        groups = tree.counted_rows(block[0])
        for start in range(0, len(groups), leaves_per_batch):
            partials = piled(
                partials,
                [
                    _counted(
                        block, groups[start : start + leaves_per_batch], shape, resample
                    )
                ],
            )
    return partials[0] if len(partials) == 1 else merged(*partials)


def poisson_resample(
    random_values: np.ndarray, resample: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and counts of a Poisson bootstrap sample. `resample` is a random odd multiplier."""
    uniform = (random_values * np.uint64(resample) >> np.uint64(32)).astype(np.uint32)
    threshold_1, threshold_2, threshold_3, threshold_4 = POISSON_CDF_THRESHOLDS[:4]
    sampled_indices = np.flatnonzero(uniform >= threshold_1)
    uniform = uniform.take(sampled_indices)
    counts = (
        1
        + (uniform >= threshold_2).view(np.uint8)
        + (uniform >= threshold_3).view(np.uint8)
    )
    tail_indices = np.flatnonzero(uniform >= threshold_4)
    counts[tail_indices] = POISSON_CDF_THRESHOLDS.searchsorted(
        uniform[tail_indices], "right"
    )
    return sampled_indices, counts


def group_rows(keys: np.ndarray, row_indices: np.ndarray) -> list[Group]:
    """Group `row_indices` by `keys`, in ascending key order. Keys must be non-negative."""
    order = keys.astype(np.min_scalar_type(keys.max(initial=0))).argsort(kind="stable")
    keys, row_indices = keys.take(order), row_indices.take(order)
    return [
        (int(keys[start]), row_indices[start : start + length])
        for start, length in zip(*_find_runs(keys))
    ]


def piled(some: list[Histogram], others: list[Histogram]) -> list[Histogram]:
    """Concatenate two lists of partial histograms, merging only once the rest have more cells than the first.

    Deferring the merge avoids rewriting a large histogram for every small one.
    """
    first, *rest = partials = some + others
    return (
        [merged(*partials)]
        if sum(len(cells) for cells, _ in rest) > max(len(first[0]), CELLS_PER_CHUNK)
        else partials
    )


def merged(*histograms: Histogram) -> Histogram:
    cells, totals = map(
        np.concatenate, zip((np.zeros(0, np.intp), np.zeros(0, complex)), *histograms)
    )
    order = cells.argsort(kind="stable")
    cells = cells[order]
    starts, _ = _find_runs(cells)
    totals = np.add.reduceat(totals[order], starts)
    non_empty = totals.real > 0
    return cells[starts[non_empty]], totals[non_empty]


def deepened(
    tree: Tree, histogram: Histogram, shape: tuple[int, int]
) -> tuple[Tree, Histogram]:
    """Grow the tree by one level, picking each leaf's split to minimise squared error. Ties go to the first split.

    Also returns the leaves' histogram, reindexed to each leaf's higher-weight or only child. Merging it with the next
    pass's counts gives the next `histogram`, from which sibling subtraction recovers that child's own totals.
    """
    if not len(histogram[0]):
        return tree._replace(counted=tree.counted[:0]), histogram
    n_features, n_bins = shape
    cells_per_node = n_features * n_bins
    cells, totals = _subtract_siblings(tree, histogram, cells_per_node)
    starts, lengths = _find_runs(cells // n_bins)
    cumulative = totals.cumsum()
    left = cumulative - np.repeat(cumulative[starts] - totals[starts], lengths)
    right = np.repeat(left[starts + lengths - 1], lengths) - left
    gains = (
        left.real
        * right.real
        / (left.real + right.real)
        * (_mean(left) - _mean(right)) ** 2
    )

    nodes = cells // cells_per_node
    starts, lengths = _find_runs(nodes)
    best = np.flatnonzero(
        (gains == np.repeat(np.maximum.reduceat(gains, starts), lengths)) & (gains > 0)
    )
    best = best[_find_runs(nodes[best])[0]]
    split_features = np.full(len(tree.values), NO_SPLIT)
    thresholds = np.full(len(tree.values), n_bins - 1, bin_dtype(n_bins))
    split_features[nodes[best]], thresholds[nodes[best]] = np.divmod(
        cells[best] % cells_per_node, n_bins
    )

    values = np.repeat(
        tree.values if tree.levels else _mean(left[:1] + right[:1]),
        1 + (split_features != NO_SPLIT),
    )
    left_children = _first_child_indices(split_features)[nodes[best]]
    right_is_smaller = right[best].real < left[best].real
    values[left_children], values[left_children + 1] = _mean(left[best]), _mean(
        right[best]
    )
    larger_children = _first_child_indices(split_features)
    larger_children[nodes[best]] += ~right_is_smaller
    parent_histogram = cells + (larger_children[nodes] - nodes) * cells_per_node, totals
    return (
        Tree(
            (*tree.levels, (split_features, thresholds)),
            values,
            left_children + right_is_smaller,
        ),
        parent_histogram,
    )


def compute_residual_histogram(
    tree: Tree, histogram: Histogram, shape: tuple[int, int]
) -> Histogram:
    """Compute the root histogram of the tree's residuals from the `histogram` that `deepened` would take next."""
    cells_per_node = math.prod(shape)
    cells, totals = _subtract_siblings(tree, histogram, cells_per_node)
    leaves, cells = np.divmod(cells, cells_per_node)
    return merged((cells, totals - 1j * (totals.real * tree.values[leaves])))


def bin_dtype(n_bins: int) -> np.dtype:
    return np.min_scalar_type(n_bins - 1)


def _traverse_levels(
    nodes: np.ndarray, levels: Sequence[Level], columns: np.ndarray
) -> np.ndarray:
    """Route rows from their starting `nodes` through `levels` and return their final node indices."""
    n_rows = columns.shape[1]
    for split_features, thresholds in levels:
        first_children = _first_child_indices(split_features)
        if len(split_features) <= SMALL_NODE_COUNT:
            children = np.zeros(n_rows, np.uint8)
            for node, first_child in enumerate(first_children.tolist()):
                child = (columns[split_features[node]] > thresholds[node]).view(
                    np.uint8
                ) + first_child
                children += (nodes == node).view(np.uint8) * child
            nodes = children
        else:
            nodes = nodes.astype(np.intp, copy=False)
            flat_indices = (split_features * n_rows).take(nodes) + np.arange(n_rows)
            nodes = first_children.take(nodes) + (
                columns.take(flat_indices) > thresholds.take(nodes)
            )
    return nodes.astype(np.intp, copy=False)


def _split_branches(
    branches: Iterable[Branch], level: Level, columns: np.ndarray
) -> Iterator[Branch]:
    split_features, thresholds = level
    first_children = _first_child_indices(split_features)
    for node, mask, n_rows in branches:
        right_mask = (columns[split_features[node]] > thresholds[node]) & mask
        n_right = np.count_nonzero(right_mask)
        if n_right < n_rows:
            yield first_children[node], (
                mask ^ right_mask if n_right else mask
            ), n_rows - n_right
        if n_right:
            yield first_children[node] + 1, right_mask, n_right


def _counted(
    block: Block, groups: Sequence[Group], shape: tuple[int, int], resample: int | None
) -> Histogram:
    (bins, labels, random_values), (leaves, leaf_rows) = block, zip(*groups)
    row_indices = np.concatenate(leaf_rows)
    group_offsets = np.cumsum([0, *map(len, leaf_rows)])
    weights = 1
    if resample is not None:
        sampled_indices, weights = poisson_resample(
            random_values.take(row_indices), resample
        )
        row_indices = row_indices.take(sampled_indices)
        group_offsets = sampled_indices.searchsorted(group_offsets)
    n_bins = shape[1]
    cells_per_node = math.prod(shape)
    cell_offsets = np.repeat(
        np.arange(len(leaves)) * cells_per_node, np.diff(group_offsets)
    )
    totals = np.zeros(len(leaves) * cells_per_node, complex)
    row_stats = np.empty(len(row_indices), complex)
    row_stats.real, row_stats.imag = weights, weights * labels.take(row_indices)
    for feature_index, column in enumerate(bins):
        np.add.at(
            totals[feature_index * n_bins :],
            cell_offsets + column.take(row_indices),
            row_stats,
        )
    cells = np.flatnonzero(totals.real > 0)
    group_indices = cells // cells_per_node
    return (
        cells + (np.take(leaves, group_indices) - group_indices) * cells_per_node,
        totals[cells],
    )


def _subtract_siblings(
    tree: Tree, histogram: Histogram, cells_per_node: int
) -> Histogram:
    if len(tree.counted) in (0, len(tree.values)):
        return histogram
    (cells, totals), (split_features, _) = histogram, tree.levels[-1]
    sibling_offsets = np.zeros(len(tree.values), np.intp)
    sibling_offsets[tree.counted] = np.where(
        tree.counted
        == _first_child_indices(split_features)[split_features != NO_SPLIT],
        cells_per_node,
        -cells_per_node,
    )
    cell_offsets = sibling_offsets[cells // cells_per_node]
    return merged(
        histogram,
        ((cells + cell_offsets)[cell_offsets != 0], -totals[cell_offsets != 0]),
    )


def _first_child_indices(split_features: np.ndarray) -> np.ndarray:
    child_counts = 1 + (split_features != NO_SPLIT)
    return child_counts.cumsum() - child_counts


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1) > 0)
    return starts, np.diff(starts, append=len(sorted_values))


def _mean(totals: np.ndarray) -> np.ndarray:
    return totals.imag / np.maximum(totals.real, 1)
