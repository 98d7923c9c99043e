"""Jobs that export model inputs in formats other tools can consume."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.values import finite_or_null
from termcast.operators.features import build_training_examples, with_derived_features
from termcast.operators.splitting import SEED, TEST_FRACTION, with_split
from termcast.operators.vocabulary import fit_vocabulary, with_category_indices
from termcast.runtime import run_concurrently
from termcast.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, SCHOOL
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write `train_examples` and `test_examples` using the same split as training, and return the assignments."""
    workspace = Workspace(spark, data_dir, work_dir)
    examples_df = with_split(
        materialize(build_training_examples(workspace.terms.read())), test_share, seed
    )

    def write_split(split: str) -> DataFrame:
        return workspace.table(f"{split}_examples").replace(
            examples_df.filter(F.col("split") == split)
        )

    train_df, test_df = run_concurrently(
        spark, partial(write_split, "train"), partial(write_split, "test")
    )
    return train_df.unionByName(test_df).select("id", "target", "split")


def one_hot_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Encode each what-if request as a sparse vector: its school index, term index and numeric features.

    The indices are fitted on the stored table and saved as `vocabulary`. An out-of-vocabulary value has a null
    index, so its one-hot segment is all zeros.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    vocabulary_df = workspace.table("vocabulary").replace(
        fit_vocabulary(workspace.terms.read(), CATEGORICAL_FEATURES)
    )
    requests_df = with_derived_features(
        workspace.source("scenario_requests").distinct()
    )
    return with_category_indices(
        requests_df, vocabulary_df, {SCHOOL: "school_slot", LABEL: "term_slot"}
    ).select(
        "request_id",
        F.lit(vocabulary_df.count() + len(NUMERIC_FEATURES))
        .cast("bigint")
        .alias("vector_size"),
        "school_slot",
        "term_slot",
        F.array(
            *[finite_or_null(name).cast("double") for name in NUMERIC_FEATURES]
        ).alias("numeric_values"),
    )
