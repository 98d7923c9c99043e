"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast import jobs
from termcast.models.linear import fit_linear
from termcast.operators.vocabulary import fit_vocabulary, with_category_indices
from termcast.schema import NUMERIC_FEATURES
from termcast.sources.scratch import materialize

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.term_gaps, {"school", "term_start_date"}),
        (jobs.allocate_study_years, {"id", "enrollment_this_term"}),
        (
            jobs.seasonal_index,
            {"id", "school", "term_start_date", "term_label", "enrollment_this_term"},
        ),
        (
            jobs.baseline_forecast_metrics,
            {"id", "school", "term_start_date", "enrollment_this_term"},
        ),
    ],
)
def test_table_is_scanned_once_with_column_pruning(spark, small_data, job, columns):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(job(spark, small_data))
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns


def test_partial_deduplication_runs_before_first_shuffle(spark, small_data):
    pre_shuffle_plan = get_physical_plan(jobs.lag_audit(spark, small_data)).rpartition(
        "Exchange"
    )[2]
    assert "partial_max_by" in pre_shuffle_plan
    assert (
        "PushedFilters: [IsNotNull(school), IsNotNull(term_start_date)]"
        in pre_shuffle_plan
    )


def test_worst_forecast_misses_uses_partial_window_group_limit(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(jobs.worst_forecast_misses(spark, small_data)),
    )


def test_scoring_uses_skew_join_for_hot_key(spark, configure):
    school = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("school "), F.col("id") % 500)
    )
    numeric_columns = {
        name: F.xxhash64("id", F.lit(name)) % 1000
        for name in (*NUMERIC_FEATURES, "target")
    }
    columns = {
        "school": school,
        "term_label": F.concat(F.lit("term "), F.col("id") % 64),
        **numeric_columns,
    }
    examples_df = materialize(spark.range(30_000, numPartitions=8).withColumns(columns))
    (model,) = fit_linear(examples_df, [1.0])
    configure(LARGE_DATA_SETTINGS)
    scored_df = model.predict(examples_df)
    assert len(scored_df.collect()) == 30_000
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[school", get_physical_plan(scored_df)
    )


def test_encoding_uses_skew_join_for_hot_key(spark, configure):
    school = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("school "), F.col("id") % 500)
    )
    df = materialize(spark.range(30_000, numPartitions=8).withColumn("school", school))
    vocabulary_df = materialize(fit_vocabulary(df, ["school"]))
    configure(LARGE_DATA_SETTINGS)
    encoded_df = with_category_indices(df, vocabulary_df, {"school": "slot"})
    assert len(encoded_df.collect()) == 30_000
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[school", get_physical_plan(encoded_df)
    )
