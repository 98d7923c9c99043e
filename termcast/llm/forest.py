"""Random forest trained with Spark ML and scored in NumPy, so tasks extract features and predict in one pass."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.sources.scratch import new_scratch_path

ROW_BATCH_SIZE = 4096


class Forest(NamedTuple):
    """Flat node arrays for all trees. A leaf is its own left and right child; `positive` is the class 1 probability."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the class 1 probability for each row of `features`, averaged over all trees."""
        batches = np.split(
            features, range(ROW_BATCH_SIZE, len(features), ROW_BATCH_SIZE)
        )
        return np.concatenate(
            [self.positive[self._leaves(batch)].mean(axis=1) for batch in batches]
        )

    def _leaves(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return nodes


def train_forest(
    train_df: DataFrame,
    n_trees: int,
    max_depth: int,
    seed: int,
    folder: str | None = None,
) -> Forest:
    """Train on `features` (an array) and `label` (0 or 1), save the model to a new `folder` and load its nodes."""
    spark = train_df.sparkSession
    folder = folder or new_scratch_path(spark, "forest")
    rf = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    rf.fit(train_df.withColumn("features", array_to_vector("features"))).save(folder)
    nodes = (
        spark.read.parquet(f"{folder}/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            F.greatest("split.featureIndex", F.lit(0)),
            F.zeroifnull(F.get("split.leftCategoriesOrThreshold", 0)),
            F.greatest("leftChild", "id"),
            F.greatest("rightChild", "id"),
            1
            - F.get("impurityStats", 0)
            / F.aggregate("impurityStats", F.lit(0.0), lambda acc, x: acc + x),
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    _, node_ids, feature, threshold, left, right, positive = (
        column.to_numpy() for column in nodes.columns
    )
    root_offsets = np.arange(len(node_ids)) - node_ids
    return Forest(
        np.unique(root_offsets),
        feature,
        threshold,
        root_offsets + left,
        root_offsets + right,
        positive,
    )
