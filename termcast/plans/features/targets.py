"""Prediction targets for the models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.calendar import TERM_LABELS, quarter_number
from termcast.functions.values import differs
from termcast.operators.features import build_modelling_table
from termcast.operators.keyed import (
    UPDATE_ORDER,
    deduplicate_terms,
    last_per_key,
    winning_updates,
)
from termcast.operators.panel import (
    lead_measure,
    build_entity_window,
    with_next_row_value,
)
from termcast.schema import DATE, ENROLLMENT, FEATURES, SCHOOL, TERM_KEY
from termcast.sources.merging import BucketedMergeTable
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace

log = logging.getLogger(__name__)


def preprocess_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return `modelling_table`: each row's features with the school's next enrolment as its target.

    Columns that would leak the target are dropped. The target comes from the next stored row, so it can span a gap
    or come from a duplicate of the same term; `calendar_targets` avoids both.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    modelling_df = workspace.table("modelling_table").replace(
        build_modelling_table(workspace.terms.read())
    )
    log.info(
        "The modelling table has %d rows and %d features",
        modelling_df.count(),
        len(FEATURES),
    )
    return modelling_df


def target_alignment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the modelling table's targets per school by their term offset from the feature row.

    Only `next_term` matches the forecast horizon. `same_term` targets come from duplicate rows and `after_gap` targets
    from missing terms. If `aligned_share` is low, compact the table before training.
    """
    terms = Workspace(spark, data_dir, work_dir).terms.read()
    reports = terms.withColumn("report", F.struct(DATE, ENROLLMENT))
    rows_with_target = with_next_row_value(reports, "report", "next").filter(
        F.col(f"next.{ENROLLMENT}").isNotNull()
    )
    term_offset = quarter_number(f"next.{DATE}") - quarter_number(DATE)
    categories = {
        "next_term": term_offset == 1,
        "same_term": term_offset == 0,
        "after_gap": term_offset > 1,
    }
    return rows_with_target.groupBy(SCHOOL).agg(
        F.count("*").alias("n_targets"),
        *[
            F.count_if(condition).alias(category)
            for category, condition in categories.items()
        ],
        F.count_if(term_offset.isNull()).alias("undated"),
        (F.count_if(categories["next_term"]) / F.count("*")).alias("aligned_share"),
    )


def calendar_targets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    horizons: int = len(TERM_LABELS),
) -> DataFrame:
    """Pair each term with the same school's enrolment exactly 1 to `horizons` terms later, where available."""
    terms = Workspace(spark, data_dir, work_dir).terms.read()
    aligned_terms = deduplicate_terms(
        terms.filter(F.col(DATE) == F.trunc(DATE, "quarter")), ENROLLMENT
    )

    # Each school has at most one row per quarter, so the term k quarters ahead is within the next k rows.
    target_struct = F.struct(
        F.col(DATE).alias("target_date"), F.col(ENROLLMENT).alias("target")
    )
    leads = F.array(
        *[
            F.lead(target_struct, offset + 1).over(build_entity_window())
            for offset in range(horizons)
        ]
    )
    return (
        aligned_terms.withColumn("following", leads)
        .select("id", *TERM_KEY, F.inline("following"))
        .withColumn("horizon", quarter_number("target_date") - quarter_number(DATE))
        .filter((F.col("horizon") <= horizons) & F.col("target").isNotNull())
        .select("id", *TERM_KEY, "horizon", "target_date", "target")
    )


def get_target_table(workspace: Workspace) -> BucketedMergeTable:
    """Return the merge table of enrolments and targets, which keeps the highest revision per term key."""
    table = workspace.table("term_targets")
    return BucketedMergeTable(
        table, lambda df: last_per_key(df, TERM_KEY, ["revision"]), [SCHOOL]
    )


def refresh_targets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build `term_targets` from the stored terms, apply the update feed and return the targets that changed.

    A late-arriving or updated term also changes the previous term's target. Only schools with updates are recomputed,
    and only affected rows are written.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    targets = get_target_table(workspace)
    stored = deduplicate_terms(workspace.terms.read(), ENROLLMENT)
    targets.reset(
        stored.select(
            *TERM_KEY,
            ENROLLMENT,
            lead_measure().alias("target"),
            F.lit(0).alias("revision"),
        )
    )

    feed = workspace.source("term_updates").select(
        *TERM_KEY, *UPDATE_ORDER, F.col(ENROLLMENT).alias("restated")
    )
    updates = materialize(winning_updates(feed))
    is_updated = F.col("update_id").isNotNull()
    revised = materialize(
        targets.pile(around=updates)
        .join(updates, SCHOOL, "left_semi")
        .withColumnRenamed("target", "old_target")
        .join(updates, list(TERM_KEY), "full")
        .withColumn(
            ENROLLMENT,
            F.when(is_updated, F.col("restated")).otherwise(F.col(ENROLLMENT)),
        )
        .withColumn("new_target", lead_measure())
        .filter(is_updated | differs("old_target", "new_target"))
        .select(*TERM_KEY, ENROLLMENT, "old_target", "new_target")
    )
    targets.merge(
        revised.drop("old_target")
        .withColumnRenamed("new_target", "target")
        .withColumn("revision", F.lit(1))
    )

    change_type = (
        F.when(F.isnull("old_target"), "added")
        .when(F.isnull("new_target"), "removed")
        .otherwise("changed")
    )
    return (
        revised.filter(differs("old_target", "new_target"))
        .drop(ENROLLMENT)
        .withColumn("change", change_type)
    )
