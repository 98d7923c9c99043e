"""Live accuracy metrics computed from streams of forecasts and reported enrollments."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.metrics import error_sums, pooled_metrics
from termcast.operators.forecasts import (
    PREDICTED,
    TARGET_KEY,
    get_actuals,
    standing_forecasts,
    filter_timely_forecasts,
)
from termcast.operators.keyed import UPDATE_ORDER, filter_non_null_keys, winning_updates
from termcast.runtime import run_concurrently
from termcast.schema import DATE, ENROLLMENT, SCHOOL, TERM_KEY
from termcast.sources.merging import NUM_KEY_GROUPS, BucketedMergeTable, hash_key_group
from termcast.sources.workspace import Workspace
from termcast.streaming.job import StreamJob
from termcast.streaming.replay import replay


class ForecastAccuracy(StreamJob):
    """Maintains `metrics` per model type, regardless of the order in which forecasts and actuals arrive.

    A stream-stream join cannot retract a match when either side is restated, so both sides are stored as tables.
    Error sums are stored per cell: a term date and one of a fixed number of school hash groups. Each batch recomputes
    the affected cells from their buckets, because subtracting retracted values would accumulate rounding error.
    """

    name = "forecast_accuracy"
    feeds = ("forecast_log", "term_updates")

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.forecasts = BucketedMergeTable(
            self.table("forecasts"), standing_forecasts, [SCHOOL]
        )
        self.reports = BucketedMergeTable(
            self.table("reports"), winning_updates, [SCHOOL]
        )
        self.cells = self.table("cells")
        self.metrics = self.table("metrics")

    def transform(self, forecasts_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        reports_df = filter_non_null_keys(updates_df).select(
            *TERM_KEY, ENROLLMENT, *UPDATE_ORDER
        )
        return filter_timely_forecasts(forecasts_df).unionByName(
            reports_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, tag: str) -> None:
        run_concurrently(
            self.spark,
            partial(self.forecasts.merge, standing_forecasts(batch_df), tag),
            partial(
                self.reports.merge,
                winning_updates(batch_df.select(*TERM_KEY, ENROLLMENT, *UPDATE_ORDER)),
                tag,
            ),
        )
        affected_df = batch_df.select(
            _encode_date_key_group(F.coalesce("target_date", DATE)).alias("touched")
        ).distinct()

        def read_affected_rows(table: BucketedMergeTable, date_col: str) -> DataFrame:
            return table.pile(around=batch_df).join(
                affected_df,
                _encode_date_key_group(F.col(date_col)) == F.col("touched"),
                "left_semi",
            )

        forecasts_df = standing_forecasts(
            read_affected_rows(self.forecasts, "target_date")
        )
        actuals_df = get_actuals(
            winning_updates(read_affected_rows(self.reports, DATE))
        )
        joined_df = forecasts_df.join(actuals_df, list(TARGET_KEY)).withColumn(
            "cell", _encode_date_key_group(F.col("target_date"))
        )
        cells_df = joined_df.groupBy("cell", "model_type").agg(
            *error_sums("actual", PREDICTED)
        )
        if self.cells.exists():
            cells_df = cells_df.unionByName(
                self.cells.read().join(
                    affected_df, F.col("cell") == F.col("touched"), "left_anti"
                )
            )
        self.metrics.replace(
            self.cells.replace(cells_df, tag)
            .groupBy("model_type")
            .agg(*pooled_metrics()),
            tag,
        )

    def result(self) -> DataFrame:
        return self.metrics.read()


def _encode_date_key_group(date: Column) -> Column:
    return F.unix_date(date).cast("bigint") * NUM_KEY_GROUPS + hash_key_group([SCHOOL])


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Evaluate streamed forecasts against reported enrollments and return the metrics for each model type."""
    return replay(ForecastAccuracy(Workspace(spark, data_dir, work_dir)), batches)
