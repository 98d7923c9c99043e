"""Aggregates and features initialized from the stored terms and maintained incrementally from the update feed.

Both jobs keep the latest update for each key. This merge is order-independent and idempotent, so redelivered
rows need no separate deduplication state. The keyed tables are bucketed by school, and each batch reads only
the buckets for the schools it contains.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.values import differs
from termcast.operators.keyed import (
    UPDATE_ORDER,
    deduplicate_terms,
    last_per_key,
    winning_updates,
)
from termcast.operators.panel import lead_measure, with_lags
from termcast.schema import DATE, ENROLLMENT, NEXT_ENROLLMENT, SCHOOL, TERM_KEY
from termcast.sources.merging import BucketedMergeTable
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace
from termcast.streaming.job import StreamJob
from termcast.streaming.replay import replay

LAGS = ("lag1", "lag2", "trend")
START_TAG = "stored"

_REPORT_COLUMNS = (*TERM_KEY, ENROLLMENT, *UPDATE_ORDER)


def _read_terms_as_updates(workspace: Workspace) -> DataFrame:
    """Read the stored terms as updates with null ordering columns, so that any real update takes precedence."""
    null_order_cols = {
        "sent_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("bigint"),
    }
    return (
        deduplicate_terms(workspace.terms.read(), ENROLLMENT)
        .withColumns(null_order_cols)
        .select(*_REPORT_COLUMNS)
    )


class DashboardTotals(StreamJob):
    """Maintains `totals` per term. Each batch retracts the previous contributions of its keys and adds the new ones."""

    name = "dashboard_totals"
    feeds = ("term_updates",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.reports = BucketedMergeTable(
            self.table("reports"), winning_updates, [SCHOOL]
        )
        self.totals = self.table("totals")
        if not self.totals.has(START_TAG):
            self.reports.merge(_read_terms_as_updates(workspace), START_TAG)
            initial_df = self._contributions(self.reports.pile(), 1).withColumn(
                "change_from_stored", F.lit(0)
            )
            self.totals.replace(self._summed(initial_df), START_TAG)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_REPORT_COLUMNS)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        previous_df = materialize(
            self.reports.current(matching=batch_df.select(*TERM_KEY))
        )
        updated_df = winning_updates(previous_df.unionByName(batch_df))
        deltas_df = self._contributions(previous_df, -1).unionByName(
            self._contributions(updated_df, 1)
        )
        # Commit totals first. If only the reports were committed before a failure, the retry would compute zero deltas.
        self.totals.replace(
            self._summed(
                deltas_df.unionByName(self.totals.read().drop("mean_enrollment"))
            ),
            tag,
        )
        self.reports.merge(updated_df, tag)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            DATE,
            "n_schools",
            "total_enrollment",
            "mean_enrollment",
            "change_from_stored",
        )

    @staticmethod
    def _contributions(reports_df: DataFrame, sign: int) -> DataFrame:
        signed_enrollment = sign * F.zeroifnull(ENROLLMENT)
        return reports_df.select(
            DATE,
            F.lit(sign).alias("n_schools"),
            F.when(F.col(ENROLLMENT).isNull(), 0).otherwise(sign).alias("n_known"),
            signed_enrollment.alias("total_enrollment"),
            signed_enrollment.alias("change_from_stored"),
        )

    @staticmethod
    def _summed(contributions_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in contributions_df.columns if name != DATE
        ]
        mean = F.try_divide("total_enrollment", "n_known")
        return (
            contributions_df.groupBy(DATE)
            .agg(*sum_exprs)
            .withColumn("mean_enrollment", mean)
        )


class LagsAndTargets(StreamJob):
    """Maintains lags, trend and target per term in `features`.

    Each batch recomputes the features for its schools and upserts only the rows that changed: each updated
    term, the preceding term and the two following terms.
    """

    name = "lags_and_targets"
    feeds = ("term_updates",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        get_latest_revisions = partial(last_per_key, keys=TERM_KEY, order=["revision"])
        self.features = BucketedMergeTable(
            self.table("features"), get_latest_revisions, [SCHOOL]
        )
        initial_df = self._derived(_read_terms_as_updates(workspace))
        self.features.merge(initial_df.withColumn("revision", F.lit(0)), START_TAG)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_REPORT_COLUMNS)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        row_values = F.struct(ENROLLMENT, *UPDATE_ORDER, *LAGS, NEXT_ENROLLMENT)
        previous_df = self.features.current(matching=batch_df.select(SCHOOL)).select(
            *_REPORT_COLUMNS, row_values.alias("before")
        )
        merged_df = winning_updates(
            previous_df.unionByName(batch_df, allowMissingColumns=True),
            before=F.max("before"),
        )
        changed_df = (
            self._derived(merged_df)
            .filter(differs("before", row_values))
            .drop("before")
        )
        self.features.merge(
            changed_df.withColumn("revision", F.lit(self.features.table.version())), tag
        )

    def result(self) -> DataFrame:
        return self.features.current().select(
            *TERM_KEY, ENROLLMENT, *LAGS, NEXT_ENROLLMENT
        )

    @staticmethod
    def _derived(reports_df: DataFrame) -> DataFrame:
        return with_lags(reports_df, LAGS).withColumn(NEXT_ENROLLMENT, lead_measure())


def stream_dashboard_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stream the update feed into per-term totals and return them with their change from the stored table."""
    return replay(DashboardTotals(Workspace(spark, data_dir, work_dir)), batches)


def stream_lags_and_targets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stream the update feed into per-term lags, trend and target, recomputing terms adjacent to late arrivals."""
    return replay(LagsAndTargets(Workspace(spark, data_dir, work_dir)), batches)
