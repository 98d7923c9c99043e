"""Document toxicity scoring with a small recurrent network trained on document-level labels."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.llm import toxicity_model
from termcast.llm.batches import release_memory, text_or_empty, with_arrow_columns
from termcast.llm.toxicity_model import ToxicityModel
from termcast.sources.scratch import materialize

THRESHOLD = 0.7


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
    *,
    texts_per_class: int = 2000,
    bytes_per_class: int = 8 << 20,
    seed: int = 42,
) -> ToxicityModel:
    """Train a model on a seeded, stratified sample of the labelled documents, using only their text as input.

    The sample contains distinct, untruncated texts, capped at `texts_per_class` texts and `bytes_per_class` total
    bytes per class. Labels other than 0 and 1, null keys and empty texts are ignored, and a text with conflicting
    labels is treated as toxic. If either class is missing, the model predicts the smoothed fraction of toxic
    examples for every text that contains words.
    """
    texts_df = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    texts_df = texts_df.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    valid_labels_df = labels.select(
        F.col(key).alias("key"), F.col(label).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sizes_df = texts_df.select(
        "key", "draw", F.octet_length("text").alias("n_bytes")
    ).join(valid_labels_df, "key")
    sizes_df = sizes_df.groupBy("draw", "n_bytes").agg(
        F.min("key").alias("key"), F.max("label").alias("label")
    )
    sizes_df = materialize(sizes_df).filter(
        F.col("n_bytes").between(1, bytes_per_class)
    )

    def sample_class(class_label: int) -> DataFrame:
        candidates = (
            sizes_df.filter(F.col("label") == class_label)
            .orderBy("draw")
            .limit(texts_per_class)
            .toArrow()
        )
        within_budget = candidates.filter(
            np.cumsum(candidates["n_bytes"].to_numpy()) <= bytes_per_class
        )
        return docs.sparkSession.createDataFrame(within_budget, sizes_df.schema)

    sampled_df = texts_df.join(
        F.broadcast(sample_class(0).union(sample_class(1))), ["key", "draw"]
    )
    sample = (
        sampled_df.select("draw", "text", "label").distinct().toArrow().sort_by("draw")
    )
    model = toxicity_model.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), seed
    )
    del sample
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", *, name: str = "toxicity"
) -> DataFrame:
    """Add or replace the column `name` with the maximum toxicity score (0 to 1) over the text's sliding windows.

    Null texts and texts without words score 0. Rows are scored independently with no shuffle, and other columns
    are preserved.
    """
    return with_arrow_columns(
        docs,
        [text_or_empty(text)],
        lambda texts: [model.score(texts)],
        f"`{name}` double",
    )
