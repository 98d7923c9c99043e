"""Training examples from the stored table, materialized because fitting reads them many times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.functions.calendar import academic_year
from termcast.models.settings import TrainingSettings
from termcast.operators.features import build_training_examples
from termcast.operators.keyed import filter_non_null_keys
from termcast.operators.splitting import with_split
from termcast.schema import DATE, FEATURES
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace

ACADEMIC_YEAR = "academic_year"


def load_examples(
    workspace: Workspace, features: Sequence[str] = FEATURES
) -> DataFrame:
    return materialize(build_training_examples(workspace.terms.read(), features))


def split_examples(
    examples: DataFrame, settings: TrainingSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets, each labeled in the `split` column."""
    split_df = with_split(examples, settings.test_share, settings.seed)
    return split_df.filter(F.col("split") == "train"), split_df.filter(
        F.col("split") == "test"
    )


def load_dated_examples(
    workspace: Workspace, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, dict[int, int]]:
    """Return examples with a non-null date, tagged by academic year, and the row count per year, oldest first."""
    examples = filter_non_null_keys(
        load_examples(workspace, features), [DATE]
    ).withColumn(ACADEMIC_YEAR, academic_year(DATE))
    return examples, dict(sorted(examples.groupBy(ACADEMIC_YEAR).count().collect()))
