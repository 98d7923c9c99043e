"""Scoring and persistence for fitted tree ensembles."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.models.splits import NO_SPLIT, Tree
from termcast.runtime import register_pickle_by_value, create_small_dataframe

register_pickle_by_value(__name__)

_TREE_SCHEMA = "number int, inputs array<array<bigint>>, cuts array<array<double>>, leaves array<double>"


def make_ensemble_predictor(trees: Sequence[Tree]) -> Callable[[Column], Column]:
    """Return an Arrow UDF that maps a feature array to the sum of the trees' predictions."""

    def predict(features: pa.Array) -> pa.Array:
        columns = _to_column_major(features)
        return pa.array(
            sum(tree.predict(columns) for tree in trees) if len(features) else [],
            pa.float64(),
        )

    return F.arrow_udf(predict, "double")


def staged_mse(trees: Sequence[Tree], labelled_df: DataFrame) -> list[float]:
    """Return the mean squared error on (inputs, label) rows after each tree is added to the ensemble."""

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sse, n_rows = np.zeros(len(trees)), 0
        for batch in filter(len, batches):
            columns = _to_column_major(batch["inputs"])
            residuals = batch["label"].to_numpy()
            n_rows += len(batch)
            for stage, tree in enumerate(trees):
                residuals = residuals - tree.predict(columns)
                sse[stage] += np.square(residuals).sum()
        if n_rows:
            yield pa.record_batch(
                {
                    "stage": np.arange(len(trees)),
                    "squares": sse,
                    "n": [n_rows] * len(trees),
                }
            )

    partial_df = labelled_df.mapInArrow(
        sum_squared_errors, "stage bigint, squares double, n bigint"
    )
    mse_by_stage = dict(
        partial_df.groupBy("stage").agg(F.sum("squares") / F.sum("n")).collect()
    )
    return [mse_by_stage.get(stage, math.nan) for stage in range(len(trees))]


def write_trees(spark: SparkSession, trees: Sequence[Tree], folder: str) -> None:
    records = [
        {
            "number": tree_id,
            "inputs": [features for features, _ in tree.levels],
            "cuts": [thresholds for _, thresholds in tree.levels],
            "leaves": tree.values,
        }
        for tree_id, tree in enumerate(trees)
    ]
    create_small_dataframe(spark, records, _TREE_SCHEMA).coalesce(1).write.parquet(
        folder
    )


def read_trees(spark: SparkSession, folder: str) -> list[Tree]:
    rows = sorted(spark.read.schema(_TREE_SCHEMA).parquet(folder).collect())
    return [
        Tree(
            tuple(zip(map(np.array, row.inputs), map(np.array, row.cuts))),
            np.array(row.leaves),
        )
        for row in rows
    ]


def read_spark_ml_trees(spark: SparkSession, folder: str) -> list[Tree]:
    """Read a tree ensemble in the `pyspark.ml` format, which earlier versions used to save models."""
    weights = {
        tree_id: weight
        for tree_id, _, weight in spark.read.parquet(
            f"{folder}/treesMetadata"
        ).collect()
    }
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{folder}/data").collect()
    }
    trees = []
    for tree_id, weight in sorted(weights.items()):
        levels, level_nodes = [], [nodes[tree_id, 0]]
        while any(node.leftChild >= 0 for node in level_nodes):
            splits, children = [], []
            for node in level_nodes:
                if node.leftChild >= 0:
                    splits.append(
                        (
                            node.split.featureIndex,
                            node.split.leftCategoriesOrThreshold[0],
                        )
                    )
                    children += [
                        nodes[tree_id, node.leftChild],
                        nodes[tree_id, node.rightChild],
                    ]
                else:
                    splits.append((NO_SPLIT, math.inf))
                    children.append(node)
            levels.append(tuple(map(np.array, zip(*splits))))
            level_nodes = children
        trees.append(
            Tree(
                tuple(levels),
                weight * np.array([node.prediction for node in level_nodes]),
            )
        )
    return trees


def _to_column_major(features: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(
        features.flatten().to_numpy().reshape(max(len(features), 1), -1).T
    )
