"""Tree ensemble training as Spark jobs over cached blocks of binned rows, with one pass per tree level.

`pyspark.ml` caches several objects per row and shuffles a dense histogram for every node from every task. Here a row
takes one byte per feature, each partition holds similar rows and emits only non-empty histogram cells, and only the
smaller of two siblings is aggregated. All sums are exact, so the model does not depend on the input partitioning.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termcast.models.splits import (
    NO_SPLIT,
    Block,
    Histogram,
    Tree,
    bin_dtype,
    count_rows,
    deepened,
    group_rows,
    merged,
    piled,
    compute_residual_histogram,
)
from termcast.runtime import (
    run_concurrently,
    compute_balanced_task_count,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

ROWS_PER_BLOCK = 80_000
LEAVES_PER_TREE_BATCH = 2**16
MIN_BINNING_SAMPLE_ROWS = 10_000

# Rows are read hundreds of times. With PySpark's default storage level, every pass would decompress them.
ROW_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Boosting re-caches residuals every few trees and periodically recomputes them from the labels to keep lineage short.
TREES_PER_REFRESH, TREES_PER_LINEAGE = 4, 100

# A single-tree pass is so short that task startup overhead would dominate on small partitions.
FEWEST_ROWS_PER_BOOSTING_TASK = 400_000
MOST_ROWS_PER_BOOSTING_TASK = 4_000_000

# Above either limit, histograms are merged on the executors before being collected to the driver.
MOST_HISTOGRAMS_FETCHED = 128
MAX_COLLECTED_CELLS = 2**22


class BinnedRows:
    """Training rows (id, inputs, label) with features stored as quantile bin indices, cached until `release`."""

    def __init__(
        self,
        encoded_df: DataFrame,
        max_bins: int,
        n_tasks: int,
        seed: int,
        megabytes: int,
    ):
        n_rows, mean, mean_square = encoded_df.agg(
            F.count("*"), F.avg("label"), F.avg(F.pow("label", 2))
        ).first()
        n_features = len(encoded_df.first().inputs)
        self._root = Tree(values=np.array([mean]))
        self._shape = (n_features, max_bins)
        self._seed = seed
        self._n_rows = n_rows
        self._n_tasks = n_tasks
        self._count = partial(
            _compute_histograms, shape=self._shape, megabytes=megabytes
        )
        # Quantize labels and residuals to the smallest unit that keeps all running sums exact in double precision.
        self._unit = 2.0 ** (
            math.frexp(n_features * n_rows * math.sqrt(mean_square))[1] - 52
        )
        df = encoded_df.select(
            "inputs",
            "label",
            F.xxhash64(F.lit("resample"), F.lit(seed), "id").alias("draw"),
        )
        self._edges, shares = _compute_bin_edges(df, n_rows, self._shape)
        pack = partial(
            _bin_and_pack,
            edges=self._edges,
            shares=shares[0],
            unit=self._unit,
            n_tasks=n_tasks,
        )
        packed_df = df.mapInArrow(
            pack, "task int, bins binary, labels binary, draws binary"
        )
        blocks = packed_df.repartitionById(n_tasks, "task").rdd.mapPartitions(
            partial(_build_blocks, shape=self._shape)
        )
        self._blocks = blocks.persist(ROW_STORAGE_LEVEL)
        self._spark = encoded_df.sparkSession

    def release(self) -> None:
        self._blocks.unpersist()

    def forest(
        self, n_trees: int, max_depth: int, start: Sequence[Tree] = ()
    ) -> list[Tree]:
        """Fit trees on bootstrap samples. Trees are trained in batches to bound per-task histogram memory.

        `start` warm-starts training from a smaller forest fitted on the same rows, reusing its existing levels.
        """
        seeds = (
            np.random.default_rng(self._seed % 2**64).integers(
                2**64, size=n_trees, dtype="u8"
            )
            | 1
        ).tolist()
        initial_trees = [self._reopened(tree, max_depth) for tree in start]
        trees = list(
            zip(seeds, initial_trees + [self._root] * (n_trees - len(initial_trees)))
        )
        batch_size = math.ceil(
            n_trees
            / math.ceil(
                n_trees * min(2**max_depth, self._n_rows) / LEAVES_PER_TREE_BATCH
            )
        )
        batches = [
            dict(trees[offset : offset + batch_size])
            for offset in range(0, n_trees, batch_size)
        ]
        self._blocks.count()
        fitted_batches = run_concurrently(
            self._spark, *[partial(self._grove, batch, max_depth) for batch in batches]
        )
        return [self._on_values(tree) for batch in fitted_batches for tree in batch]

    def boosted(self, n_trees: int, max_depth: int, step_size: float) -> list[Tree]:
        """Fit gradient-boosted trees whose outputs sum to the prediction. The first is the unscaled initial estimate.

        Only the first pass aggregates all rows. Later root histograms are derived from the previous tree's leaves.
        """
        max_tasks = compute_balanced_task_count(
            self._spark, self._n_rows, MOST_ROWS_PER_BOOSTING_TASK
        )
        labelled_rdd = self._blocks.coalesce(
            min(math.ceil(self._n_rows / FEWEST_ROWS_PER_BOOSTING_TASK), max_tasks)
        )
        trees = []
        residuals = labelled_rdd
        n_applied = 0
        cached_rdds = []
        histogram = self._counted(self._root, labelled_rdd)
        try:
            for stage in range(n_trees):
                if stage - n_applied == TREES_PER_REFRESH:
                    source_rdd, offset = (
                        (residuals, n_applied)
                        if stage % TREES_PER_LINEAGE
                        else (labelled_rdd, 0)
                    )
                    residuals, n_applied = (
                        source_rdd.map(partial(_to_residual_block, trees[offset:])),
                        stage,
                    )
                    cached_rdds.append(residuals.persist(ROW_STORAGE_LEVEL))
                current_residuals = residuals.map(
                    partial(_to_residual_block, trees[n_applied:])
                )
                tree = Tree() if stage else self._root
                while len(tree.levels) < max_depth and len(tree.counted):
                    tree, histogram = deepened(tree, histogram, self._shape)
                    is_last_level = (
                        len(tree.levels) == max_depth and stage == n_trees - 1
                    )
                    if len(tree.counted) and not is_last_level:
                        histogram = merged(
                            histogram, self._counted(tree, current_residuals)
                        )
                trees.append(
                    tree._replace(
                        values=_round_to_unit(
                            tree.values * (step_size if stage else 1), self._unit
                        )
                    )
                )
                histogram = compute_residual_histogram(
                    trees[-1], histogram, self._shape
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return [self._on_values(tree) for tree in trees]

    def _grove(self, trees: dict[int, Tree], max_depth: int) -> list[Tree]:
        """Fit a batch of trees. Histograms are shuffled by tree and stay on executors; only splits are collected."""
        shape, level_rdd = self._shape, None
        n_reducers = min(len(trees), self._n_tasks)
        with ExitStack() as cleanup:
            for _ in range(max_depth):
                counts, parents = (
                    self._blocks.mapPartitions(partial(self._count, trees)).partitionBy(
                        n_reducers
                    ),
                    level_rdd,
                )
                if parents is not None:
                    counts = counts.union(parents.mapValues(lambda pair: pair[1]))
                totals = counts.mapValues(lambda histogram: [histogram]).reduceByKey(
                    piled, n_reducers
                )
                level_rdd = totals.map(
                    partial(_grow_next_level, trees, shape, max_depth),
                    preservesPartitioning=True,
                )
                cleanup.callback(
                    level_rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist
                )
                tree_fields = level_rdd.mapValues(lambda pair: pair[0]).collectAsMap()
                trees = {
                    bootstrap_seed: Tree(*tree_fields[bootstrap_seed])
                    for bootstrap_seed in trees
                }
                if parents is not None:
                    parents.unpersist()
                if not any(len(tree.counted) for tree in trees.values()):
                    break
        return list(trees.values())

    def _counted(self, tree: Tree, blocks: RDD) -> Histogram:
        """Compute one tree's histogram in a single pass. Small histograms are collected without a shuffle."""
        counts = blocks.mapPartitions(partial(self._count, {None: tree})).values()
        n_tasks = blocks.getNumPartitions()
        n_cells = n_tasks * len(tree.counted) * math.prod(self._shape)
        can_collect = (
            n_tasks <= MOST_HISTOGRAMS_FETCHED and n_cells <= MAX_COLLECTED_CELLS
        )
        return merged(*counts.collect()) if can_collect else counts.treeReduce(merged)

    def _on_values(self, tree: Tree) -> Tree:
        """Convert split thresholds from bin indices to upper bin edges so the tree can score unbinned rows."""
        levels = [
            (inputs, np.where(inputs == NO_SPLIT, np.inf, self._edges[inputs, bins]))
            for inputs, bins in tree.levels
        ]
        return Tree(tuple(levels), tree.values)

    def _reopened(self, tree: Tree, max_depth: int) -> Tree:
        """Convert thresholds back to bin indices, marking every leaf for aggregation if the tree can grow deeper."""
        levels, n_bins = [], self._shape[1]
        for inputs, thresholds in tree.levels:
            bins = np.full(len(inputs), n_bins - 1, bin_dtype(n_bins))
            for index, edges in enumerate(self._edges):
                bins[inputs == index] = edges.searchsorted(thresholds[inputs == index])
            levels.append((inputs, bins))
        return Tree(
            tuple(levels),
            tree.values,
            np.arange(len(tree.values) if len(levels) < max_depth else 0),
        )


def _compute_bin_edges(
    df: DataFrame, n_rows: int, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's upper bin edges and the fraction of rows in each bin.

    As in `pyspark.ml`, edges are estimated from a sample of about max(n_bins**2, MIN_BINNING_SAMPLE_ROWS) rows.
    """
    edges = np.full(shape, np.inf)
    sizes = np.zeros(shape)
    n_bins = min(shape[1], n_rows)
    sample_fraction = max(n_bins**2, MIN_BINNING_SAMPLE_ROWS) / n_rows
    sample_df = df.filter(
        F.pmod("draw", F.lit(2**40)) < sample_fraction * 2**40
    ).select(F.posexplode("inputs"))

    def fit_bins(table: pa.Table) -> pa.Table:
        index, values, counts = (
            column.to_numpy() for column in table.sort_by("col").columns
        )
        splits = _compute_quantile_edges(values, counts, n_bins)
        return pa.table(
            {
                "index": index[:1],
                "edges": [splits],
                "sizes": [np.bincount(splits.searchsorted(values), counts)],
            }
        )

    schema = "index int, edges array<double>, sizes array<double>"
    for index, splits, counts in (
        sample_df.groupBy("pos", "col")
        .count()
        .groupBy("pos")
        .applyInArrow(fit_bins, schema)
        .collect()
    ):
        edges[index, : len(splits)], sizes[index, : len(counts)] = splits, counts
    return edges, sizes / np.maximum(sizes.sum(axis=1, keepdims=True), 1)


def _compute_quantile_edges(
    values: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the midpoints between adjacent values that best approximate equal-frequency bins."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    edge_indices = []
    target_count = stride = cumulative_counts[-1] / n_bins
    for index in range(len(midpoints)):
        if abs(cumulative_counts[index] - target_count) < abs(
            cumulative_counts[index + 1] - target_count
        ):
            edge_indices.append(index)
            target_count += stride
    return midpoints[edge_indices]


def _bin_and_pack(
    batches: Iterator[pa.RecordBatch],
    edges: np.ndarray,
    shares: np.ndarray,
    unit: float,
    n_tasks: int,
) -> Iterator[pa.RecordBatch]:
    """Bin the rows and pack them by target partition, so the shuffle moves a few compact records.

    The first feature is the most predictive, so rows with similar values mostly follow the same branches. Rows are
    range-partitioned evenly on it using the per-bin row fractions in `shares`; the row hashes split skewed bins.
    """
    bin_starts = shares.cumsum() - shares
    for table in _regroup_batches(batches):
        inputs = (
            table["inputs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .T
        )
        bins = np.array(
            [splits.searchsorted(col) for splits, col in zip(edges, inputs)],
            bin_dtype(edges.shape[1]),
        )
        row_hashes = table["draw"].to_numpy().view(np.uint64)
        ranks = bin_starts[bins[0]] + shares[bins[0]] * (row_hashes / 2.0**64)
        task_ids, groups = zip(
            *group_rows(
                np.minimum(ranks * n_tasks, n_tasks - 1).astype(int),
                np.arange(len(table)),
            )
        )
        block = {
            "bins": bins,
            "labels": _round_to_unit(table["label"].to_numpy(), unit),
            "draws": row_hashes,
        }
        packed = {
            name: [array.take(indices, axis=-1).tobytes() for indices in groups]
            for name, array in block.items()
        }
        yield pa.record_batch({"task": pa.array(task_ids, pa.int32()), **packed})


def _regroup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_blocks(pieces: Iterable[Row], shape: tuple[int, int]) -> Iterator[Block]:
    """Sort a partition by the first feature and split it into blocks. With more rows, a block spans fewer branches."""
    if unpacked := [_unpack_block(row, shape) for row in pieces]:
        bins, labels, row_hashes = (
            np.concatenate(parts, axis=-1) for parts in zip(*unpacked)
        )
        for indices in np.array_split(
            bins[0].argsort(kind="stable"), math.ceil(len(labels) / ROWS_PER_BLOCK)
        ):
            yield bins.take(indices, axis=1), labels[indices], row_hashes[indices]


def _unpack_block(row: Row, shape: tuple[int, int]) -> Block:
    bins = np.frombuffer(row.bins, bin_dtype(shape[1])).reshape(shape[0], -1)
    return bins, np.frombuffer(row.labels), np.frombuffer(row.draws, np.uint64)


def _round_to_unit(values: np.ndarray, unit: float) -> np.ndarray:
    return np.rint(values / unit) * unit


def _to_residual_block(trees: Sequence[Tree], block: Block) -> Block:
    """Replace the block's labels with the residuals of `trees` and drop the row hashes, which boosting does not use."""
    bins, labels, row_hashes = block
    return bins, labels - sum(tree.predict(bins) for tree in trees), row_hashes[:0]


def _compute_histograms(
    trees: dict[int | None, Tree],
    blocks: Iterable[Block],
    shape: tuple[int, int],
    megabytes: int,
) -> Iterator[tuple[int | None, Histogram]]:
    # Python workers run GC after every task. Freeze imported objects, since scanning them takes longer than a pass.
    if gc.get_freeze_count() < 10_000:
        gc.freeze()
    if len(trees) > 1:
        blocks = list(blocks)
    for bootstrap_seed, tree in trees.items():
        yield bootstrap_seed, count_rows(tree, blocks, shape, megabytes, bootstrap_seed)


def _grow_next_level(
    trees: dict[int, Tree],
    shape: tuple[int, int],
    max_depth: int,
    item: tuple[int, list],
) -> tuple:
    bootstrap_seed, histograms = item
    tree, inherited_histogram = deepened(
        trees[bootstrap_seed], merged(*histograms), shape
    )
    if len(tree.levels) == max_depth:
        tree = tree._replace(counted=tree.counted[:0])
    return bootstrap_seed, (
        tuple(tree),
        inherited_histogram if len(tree.counted) else merged(),
    )
