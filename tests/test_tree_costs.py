"""Tests for the cost of training, saving and scoring tree models in stages, tasks, files and cached bytes."""

import re
import threading
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from termcast import jobs
from termcast.models import growing
from termcast.models.settings import (
    BOOSTING,
    FOREST,
    RIDGE_ONLY,
    TrainingSettings,
    TreeSettings,
)
from termcast.models.trees import TreeTrainer
from termcast.plans.scoring import forecasts
from termcast.schema import NUMERIC_FEATURES
from termcast.sources.scratch import materialize

N_ROWS = 5000
SETTINGS = TrainingSettings(features=NUMERIC_FEATURES, rows_per_task=2000)
SMALL_FOREST = TreeSettings(FOREST, 25, 2)
SMALL_BOOSTING = TreeSettings(BOOSTING, 6, 3, 0.1)


@pytest.fixture(scope="module")
def examples(spark):
    columns = {
        name: F.xxhash64("id", F.lit(name)) % 1000
        for name in (*NUMERIC_FEATURES, "target")
    }
    return materialize(spark.range(N_ROWS, numPartitions=2).withColumns(columns))


@pytest.fixture(scope="module")
def trainer(examples):
    with TreeTrainer(examples, SETTINGS) as trainer:
        trainer.fit(replace(SMALL_BOOSTING, n_trees=1))
        yield trainer


def count_tasks_per_stage(spark, action: Callable[[], object]) -> list[int]:
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    return [stage.numCompletedTasks for stage in stages if stage.numCompletedTasks]


def test_boosting_uses_one_task_per_stage_for_small_input(spark, trainer):
    assert set(count_tasks_per_stage(spark, lambda: trainer.fit(SMALL_BOOSTING))) == {1}


def test_forest_is_saved_as_single_file(trainer, work):
    trainer.fit(SMALL_FOREST).save(work)
    assert len(list(Path(work, "trees").rglob("part-*"))) == 1


def test_forest_scoring_uses_single_arrow_eval(trainer, examples):
    plan = (
        trainer.fit(SMALL_FOREST)
        .predict(examples)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"ArrowEvalPython|BatchEvalPython|UDF\(", plan) == [
        "ArrowEvalPython"
    ]


def test_shallow_forest_uses_one_shuffle_per_level(spark, trainer):
    assert (
        len(count_tasks_per_stage(spark, lambda: trainer.fit(SMALL_FOREST)))
        == 1 + 2 * SMALL_FOREST.max_depth
    )


def test_subsequent_trial_reuses_binned_rows(spark, trainer):
    assert (
        len(
            count_tasks_per_stage(
                spark, lambda: trainer.fit(TreeSettings(BOOSTING, 1, 1, 0.3))
            )
        )
        == 1
    )


def test_training_cache_is_compact_and_released_on_exit(spark, examples):
    def get_cached_rdd_sizes() -> dict[int, int]:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return {
            info.id(): info.memSize() + info.diskSize()
            for info in context.getRDDStorageInfo()
        }

    sizes_before = get_cached_rdd_sizes()
    with TreeTrainer(examples, SETTINGS) as trainer:
        trainer.fit(SMALL_FOREST)
        trainer.fit(SMALL_BOOSTING)
        assert (
            0
            < sum(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in sizes_before
            )
            < 32 * N_ROWS
        )
    assert get_cached_rdd_sizes().keys() <= sizes_before.keys()


def test_boosting_uses_one_stage_per_tree_level(spark, trainer):
    n_levels = SMALL_BOOSTING.n_trees * SMALL_BOOSTING.max_depth
    assert (
        len(count_tasks_per_stage(spark, lambda: trainer.fit(SMALL_BOOSTING)))
        == n_levels
    )


def test_staged_rmse_matches_truncated_models(trainer, examples):
    model = trainer.fit(replace(SMALL_BOOSTING, n_trees=3))
    rmse = F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2))
    expected = [
        replace(model, trees=model.trees[:n]).predict(examples).agg(rmse).first()[0]
        for n in (1, 2, 3)
    ]
    assert model.staged_rmse(examples) == pytest.approx(expected)


def collect_cached_blocks(examples) -> list[list]:
    """Return the cached blocks of binned training rows, grouped by partition."""
    with TreeTrainer(examples, SETTINGS) as trainer:
        return trainer._binned_into(256)._blocks.glom().collect()


def test_rows_are_packed_before_shuffle(examples, monkeypatch):
    plans = []
    map_in_arrow = type(examples).mapInArrow

    def map_in_arrow_spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(examples), "mapInArrow", map_in_arrow_spy)
    collect_cached_blocks(examples)
    assert ["Exchange" in plan for plan in plans] == [False]


def test_skewed_feature_yields_balanced_partitions(examples):
    skewed_df = examples.withColumn(
        SETTINGS.features[0], F.greatest(F.col("id"), F.lit(N_ROWS * 9 // 10))
    )
    partition_sizes = [
        sum(len(labels) for _, labels, _ in blocks)
        for blocks in collect_cached_blocks(skewed_df)
    ]
    assert sum(partition_sizes) == N_ROWS
    assert partition_sizes == pytest.approx([N_ROWS / 3] * 3, rel=0.1)


def test_forecast_inputs_are_materialized_concurrently_with_training(
    spark, awkward_data, work, monkeypatch
):
    inputs_ready = threading.Event()
    select_model = forecasts.select_model

    def materialize_and_signal(df):
        materialized_df = materialize(df)
        inputs_ready.set()
        return materialized_df

    def wait_and_select_model(*args):
        assert inputs_ready.wait(20)
        return select_model(*args)

    monkeypatch.setattr(forecasts, "materialize", materialize_and_signal)
    monkeypatch.setattr(forecasts, "select_model", wait_and_select_model)
    first_run_rows = sorted(
        jobs.predict_next_term(spark, awkward_data, work, settings=RIDGE_ONLY).collect()
    )
    assert first_run_rows
    assert first_run_rows == sorted(
        jobs.predict_next_term(spark, awkward_data, work).collect()
    )


def test_blocks_are_range_partitioned_by_first_feature(examples, monkeypatch):
    monkeypatch.setattr(growing, "ROWS_PER_BLOCK", 500)
    first_feature_bins = [
        bins[0] for blocks in collect_cached_blocks(examples) for bins, _, _ in blocks
    ]
    bounds = [
        bound
        for block_bins in first_feature_bins
        for bound in (block_bins.min(), block_bins.max())
    ]
    assert max(map(len, first_feature_bins)) <= 500
    assert bounds == sorted(bounds)


def test_boosting_aggregates_all_rows_only_for_first_root_histogram(
    spark, trainer, monkeypatch
):
    n_counted = spark.sparkContext.accumulator(0.0)
    count_rows = growing.count_rows

    def count_rows_spy(tree, blocks, shape, *args):
        cells, totals = count_rows(tree, blocks, shape, *args)
        n_counted.add(totals.real.sum() / shape[0])
        return cells, totals

    monkeypatch.setattr(growing, "count_rows", count_rows_spy)
    trainer.fit(TreeSettings(BOOSTING, 7, 1, 0.1))
    assert N_ROWS < n_counted.value <= N_ROWS + 6 * N_ROWS / 2


def test_blocks_are_cached_deserialized_to_avoid_repeated_decompression(trainer):
    assert trainer._binned_into(256)._blocks.getStorageLevel().deserialized


def test_tuning_grows_shared_forest_levels_once(spark, awkward_data, monkeypatch):
    n_levels = spark.sparkContext.accumulator(0)
    original_deepened = growing.deepened

    def deepened_spy(tree, histogram, shape):
        deeper_tree, inherited_histogram = original_deepened(tree, histogram, shape)
        n_levels.add(len(deeper_tree.levels) - len(tree.levels))
        return deeper_tree, inherited_histogram

    monkeypatch.setattr(growing, "deepened", deepened_spy)
    search_space = [TreeSettings(FOREST, 3, 2), TreeSettings(FOREST, 2, 1)]
    best = (
        jobs.tune_tree_models(spark, awkward_data, search_space=search_space)
        .filter("is_best")
        .first()
    )
    assert n_levels.value == 3 * 2 + best.n_trees * best.max_depth
