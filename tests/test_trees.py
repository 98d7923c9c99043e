"""Tests for tree training: split correctness against a brute-force reference, and scalability."""

import json
import tracemalloc
import weakref
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from termcast.models import growing
from termcast.models.settings import BOOSTING, FOREST, TrainingSettings, TreeSettings
from termcast.models.splits import Tree, count_rows, deepened, merged, poisson_resample
from termcast.models.store import load_model
from termcast.models.trees import TreeTrainer

N_ROWS = 3000
SETTINGS = TrainingSettings(features=("a", "b", "c"))
SMALL_FOREST = TreeSettings(FOREST, 3, 6)
SMALL_BOOSTING = TreeSettings(BOOSTING, 10, 3, 0.1)
RESAMPLE = 0x9E3779B97F4A7C15
OTHER_RESAMPLE = 0xD1342543DE82EF95


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=N_ROWS)
    b = rng.integers(20, size=N_ROWS)
    c = rng.exponential(size=N_ROWS)
    target = np.rint(100 * a + 9 * b * c + rng.normal(0, 20, N_ROWS)).astype(int)
    return spark.createDataFrame(
        pd.DataFrame({"id": range(N_ROWS), "a": a, "b": b, "c": c, "target": target})
    )


def collect_predictions(scored_df) -> list[float]:
    return [
        prediction
        for _, prediction in sorted(scored_df.select("id", "prediction").collect())
    ]


def fit_brute_force_tree(columns, labels, weights, depth) -> np.ndarray:
    def compute_weighted_sse(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    predictions = np.full(len(labels), np.average(labels, weights=weights))
    split_masks = [
        column <= threshold
        for column in columns
        for threshold in np.unique(column)[:-1]
    ]
    if depth and split_masks:
        left_mask = min(
            split_masks,
            key=lambda mask: round(
                compute_weighted_sse(mask) + compute_weighted_sse(~mask), 4
            ),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = fit_brute_force_tree(
                columns[:, mask], labels[mask], weights[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize("megabytes", [0, 32])
def test_merged_histograms_yield_optimal_splits_for_bootstrap_sample(megabytes):
    rng, shape = np.random.default_rng(1), (3, 12)
    bins, labels = rng.integers(12, size=(3, 900), dtype="u1"), rng.integers(
        -500, 500, 900
    ).astype(float)
    labels += 100.0 * bins.sum(axis=0)
    draws = rng.integers(2**64, size=900, dtype="u8")
    blocks = [
        (bins[:, row_slice].copy(), labels[row_slice], draws[row_slice])
        for row_slice in (slice(400), slice(400, None))
    ]
    tree, inherited_histogram = Tree(), merged()
    for _ in range(8):
        partial_histograms = [
            count_rows(tree, [block], shape, megabytes, RESAMPLE) for block in blocks
        ]
        tree, inherited_histogram = deepened(
            tree, merged(inherited_histogram, *partial_histograms), shape
        )
    sample_indices, sample_counts = poisson_resample(draws, RESAMPLE)
    expected = fit_brute_force_tree(
        bins[:, sample_indices], labels[sample_indices], sample_counts.astype(float), 8
    )
    np.testing.assert_allclose(tree.predict(bins)[sample_indices], expected)


def test_resamples_are_poisson_and_independent():
    draws = np.random.default_rng(2).integers(2**64, size=200_000, dtype="u8")
    sample_counts = np.zeros((2, 200_000), int)
    for counts, resample in zip(sample_counts, (RESAMPLE, OTHER_RESAMPLE)):
        np.put(counts, *poisson_resample(draws, resample))
        np.testing.assert_allclose(
            np.bincount(counts)[:5] / len(counts),
            np.exp(-1) / np.array([1, 1, 2, 6, 24]),
            atol=0.004,
        )
    assert abs(np.corrcoef(sample_counts)[0, 1]) < 0.01


@pytest.mark.parametrize("trees", [SMALL_FOREST, SMALL_BOOSTING])
def test_predictions_are_independent_of_task_count(examples, monkeypatch, trees):
    single_task_model = TreeTrainer(examples, SETTINGS).fit(trees)
    monkeypatch.setattr(growing, "FEWEST_ROWS_PER_BOOSTING_TASK", 1)
    monkeypatch.setattr(growing, "MOST_HISTOGRAMS_FETCHED", 1)
    monkeypatch.setattr(growing, "TREES_PER_LINEAGE", 8)
    multi_task_model = TreeTrainer(examples, replace(SETTINGS, rows_per_task=1000)).fit(
        trees
    )
    assert collect_predictions(
        multi_task_model.predict(examples)
    ) == collect_predictions(single_task_model.predict(examples))


def with_vectors(examples):
    return examples.withColumn("features", array_to_vector(F.array(*SETTINGS.features)))


def test_boosting_matches_spark_ml(examples):
    # Spark ML fits each tree to twice the residual, so its step size is half the learning rate.
    estimator = GBTRegressor(
        labelCol="target", maxIter=10, maxDepth=3, stepSize=0.05, maxBins=256
    )
    expected_df = estimator.fit(with_vectors(examples)).transform(
        with_vectors(examples)
    )
    actual_df = TreeTrainer(examples, SETTINGS).fit(SMALL_BOOSTING).predict(examples)
    np.testing.assert_allclose(
        collect_predictions(actual_df), collect_predictions(expected_df), atol=1e-6
    )


@pytest.mark.parametrize("model_type", [FOREST, BOOSTING])
def test_loads_model_saved_in_legacy_spark_ml_format(spark, examples, work, model_type):
    estimator = (
        RandomForestRegressor(numTrees=2, maxDepth=8)
        if model_type == FOREST
        else GBTRegressor(maxIter=2)
    )
    ensemble = estimator.setLabelCol("target").fit(with_vectors(examples))
    ensemble.save(f"{work}/trees/0")
    metadata = {
        "model_type": model_type,
        "features": SETTINGS.features,
        "n_ensembles": 1,
    }
    Path(work, "model.json").write_text(json.dumps(metadata))
    expected = collect_predictions(ensemble.transform(with_vectors(examples)))
    np.testing.assert_allclose(
        collect_predictions(load_model(spark, work).predict(examples)),
        expected,
        atol=1e-9,
    )


def test_trees_without_splits_predict_mean(examples):
    constant_target_df = examples.withColumn("target", F.lit(7))
    with TreeTrainer(constant_target_df, SETTINGS) as trainer:
        for tree_settings in (
            SMALL_FOREST,
            replace(SMALL_BOOSTING, n_trees=2),
            replace(SMALL_BOOSTING, max_depth=0),
        ):
            assert set(
                collect_predictions(
                    trainer.fit(tree_settings).predict(constant_target_df)
                )
            ) == {7.0}


def make_midpoint_split_tree(depth: int) -> Tree:
    """Build a tree whose level k splits feature k at the middle bin, with every left leaf marked for counting."""
    levels = tuple(
        (np.full(2**level, level), np.full(2**level, 127, "u1"))
        for level in range(depth)
    )
    return Tree(levels, np.zeros(2**depth), np.arange(0, 2**depth, 2))


def test_count_rows_allocates_no_memory_for_empty_leaves():
    tree = make_midpoint_split_tree(9)
    bins = np.random.default_rng(3).integers(100, size=(9, 500), dtype="u1")
    tracemalloc.start()
    try:
        _, totals = count_rows(
            tree, [(bins, np.full(500, 2.0), np.zeros(0, "u8"))], (9, 256), 32
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert totals.sum() == 9 * 500 * (1 + 2j)
    assert peak_bytes < 2**19


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_counted_rows_returns_row_indices_per_counted_leaf(depth):
    tree = make_midpoint_split_tree(depth)
    bins = np.random.default_rng(4).integers(256, size=(9, 700), dtype="u1")
    leaves = 2 ** np.arange(depth)[::-1] @ (bins[:depth] > 127)
    expected = [
        (leaf, np.flatnonzero(leaves == leaf).tolist())
        for leaf in tree.counted
        if leaf in leaves
    ]
    assert [
        (leaf, row_indices.tolist()) for leaf, row_indices in tree.counted_rows(bins)
    ] == expected


def test_boosting_retains_rows_in_leaves_that_stop_before_max_depth(examples):
    # Half of the rows share the same target, so their leaf in the first tree is not split further.
    df = examples.withColumns({"a": F.floor("a"), "c": F.floor("c")})
    df = df.withColumn(
        "target", F.when(F.col("b") < 10, -5000).otherwise(F.col("target"))
    )
    pdf = df.orderBy("id").toPandas()
    columns = pdf[list(SETTINGS.features)].to_numpy().T
    expected = np.zeros(N_ROWS)
    for learning_rate in (1, 0.5, 0.5, 0.5):
        expected += learning_rate * fit_brute_force_tree(
            columns, pdf.target.to_numpy() - expected, np.ones(N_ROWS), 3
        )
    model = TreeTrainer(df, SETTINGS).fit(TreeSettings(BOOSTING, 4, 3, 0.5))
    np.testing.assert_allclose(
        collect_predictions(model.predict(df)), expected, atol=1e-5
    )


def test_single_tree_histogram_pass_releases_processed_blocks():
    label_refs, live_block_counts = [], []

    def generate_blocks():
        for _ in range(10):
            labels = np.ones(50)
            label_refs.append(weakref.ref(labels))
            live_block_counts.append(sum(ref() is not None for ref in label_refs))
            yield np.zeros((1, 50), "u1"), labels, np.zeros(0, "u8")

    ((_, (_, totals)),) = growing._compute_histograms(
        {None: Tree()}, generate_blocks(), (1, 2), 32
    )
    assert totals.tolist() == [500 + 500j]
    assert max(live_block_counts) == 2


@pytest.mark.parametrize("n_trees, max_depth", [(2, 3), (2, 6), (3, 0)])
def test_warm_started_forest_matches_forest_trained_from_scratch(
    examples, n_trees, max_depth
):
    with TreeTrainer(examples, SETTINGS) as trainer:
        warm_started_model = trainer.fit(
            SMALL_FOREST, start=trainer.fit(TreeSettings(FOREST, n_trees, max_depth))
        )
        assert collect_predictions(
            warm_started_model.predict(examples)
        ) == collect_predictions(trainer.fit(SMALL_FOREST).predict(examples))
