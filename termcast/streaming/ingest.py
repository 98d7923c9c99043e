"""Streaming ingestion of CSV files and term updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.sums import POPULATION_SUM, REASON_SUM, STUDY_YEAR_SUM
from termcast.functions.values import any_of
from termcast.operators.keyed import filter_null_keys, winning_updates
from termcast.plans.ingest.file_loads import (
    REJECTED_LINES,
    TERM_LINEAGE_SCHEMA,
    load_lines,
)
from termcast.runtime import run_concurrently
from termcast.schema import SCHOOL
from termcast.sources.deliveries import explode_file_lines
from termcast.sources.merging import BucketedMergeTable
from termcast.sources.workspace import Workspace
from termcast.streaming.job import StreamJob
from termcast.streaming.redelivery import deduplicate_by_id
from termcast.streaming.replay import replay

VIOLATION_COUNTS = {
    "population_violations": POPULATION_SUM,
    "study_year_violations": STUDY_YEAR_SUM,
    "reason_violations": REASON_SUM,
}


class FileIngest(StreamJob):
    """Appends valid lines from incoming CSV files to `terms` with increasing IDs and quarantines the rest."""

    name = "file_ingest"
    feeds = ("term_files",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.terms = self.table("terms", TERM_LINEAGE_SCHEMA)
        self.quarantine = self.table(REJECTED_LINES)
        self.terms.create_if_absent()

    def process(self, batch_df: DataFrame, tag: str) -> None:
        load_lines(explode_file_lines(batch_df), self.terms, self.quarantine, tag)

    def result(self) -> DataFrame:
        return self.terms.read()


class TermUpserts(StreamJob):
    """Upserts the most recently sent update for each school and date into `current`, with a running update count."""

    name = "term_upserts"
    feeds = ("term_updates",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        merge_updates = partial(winning_updates, n_updates=F.sum("n_updates"))
        self.current = BucketedMergeTable(
            self.table("current"), merge_updates, [SCHOOL]
        )
        self.quarantine = self.table("unkeyed_updates")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_by_id(stream_df, "update_id")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(filter_null_keys(batch_df), tag),
            lambda: self.current.merge(
                winning_updates(batch_df, n_updates=F.count("*")), tag
            ),
        )

    def result(self) -> DataFrame:
        return self.current.current()


class SumRuleMonitor(StreamJob):
    """Counts sum rule violations by send date in `daily` and appends the violating updates to `alerts`."""

    name = "sum_rule_monitor"
    feeds = ("term_updates",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("n_updates", *VIOLATION_COUNTS, "n_bad")
        ]
        self.daily = BucketedMergeTable(
            self.table("daily"), lambda df: df.groupBy("sent_day").agg(*sum_exprs)
        )
        self.alerts = self.table("alerts")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        violation_flags = {
            f"breaks_{rule.name}": rule.is_broken()
            for rule in VIOLATION_COUNTS.values()
        }
        return deduplicate_by_id(stream_df, "update_id").withColumns(violation_flags)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        violation_flags = {
            count_col: F.col(f"breaks_{rule.name}")
            for count_col, rule in VIOLATION_COUNTS.items()
        }
        has_violation = any_of(violation_flags.values())
        counts_df = batch_df.groupBy(
            F.col("sent_at").cast("date").alias("sent_day")
        ).agg(
            F.count("*").alias("n_updates"),
            *[
                F.count_if(flag).alias(count_col)
                for count_col, flag in violation_flags.items()
            ],
            F.count_if(has_violation).alias("n_bad"),
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(batch_df.filter(has_violation), tag),
            lambda: self.daily.merge(counts_df, tag),
        )

    def result(self) -> DataFrame:
        return self.daily.current()


def stream_file_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stream the delivered CSV files into an empty table and return its rows with their source file and line."""
    return replay(FileIngest(Workspace(spark, data_dir, work_dir)), batches)


def stream_upsert_terms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Upsert the update feed by school and date. A late-arriving update never overwrites a newer one."""
    return replay(TermUpserts(Workspace(spark, data_dir, work_dir)), batches)


def stream_sum_rule_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Validate the update feed against the sum rules and return violation counts by send date."""
    return replay(SumRuleMonitor(Workspace(spark, data_dir, work_dir)), batches)
