"""Incremental appends, upserts and deduplication for the terms table."""

import posixpath
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.values import differs
from termcast.operators.keyed import (
    first_per_key,
    get_max_id,
    filter_non_null_keys,
    last_per_key,
    filter_null_keys,
    winning_updates,
    with_sequential_ids,
)
from termcast.runtime import run_concurrently
from termcast.schema import TERM_COLUMNS, TERM_KEY
from termcast.sources.scratch import leaves_no_scratch, materialize
from termcast.sources.workspace import Workspace

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@leaves_no_scratch
def append_new_terms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the first update for each school and date not yet in the table, and return the new rows.

    Existing terms are not modified, so the job is idempotent. Updates with a null key are quarantined in
    `unkeyed_updates`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    workspace.terms.create_if_absent()
    stored = workspace.terms.read()
    updates = workspace.source("term_updates")
    first_updates = first_per_key(
        filter_non_null_keys(updates), TERM_KEY, ["update_id"]
    )
    new_terms, _ = run_concurrently(
        spark,
        lambda: _assign_new_term_ids(first_updates, stored),
        lambda: _quarantine_null_keys(workspace, updates),
    )
    return workspace.terms.append(new_terms).select("id", "update_id", *TERM_COLUMNS)


@leaves_no_scratch
def upsert_terms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the terms table and return the result, with one row per school and date.

    `action` is 'inserted', 'updated', 'unchanged' (identical update) or 'untouched' (no update). Existing keys
    keep their ids. Rows with a null key are quarantined in `unkeyed_terms` and `unkeyed_updates`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    merge_actions = upsert_term_updates(workspace)
    return (
        workspace.terms.read()
        .join(merge_actions, "id", "left")
        .fillna("untouched", ["action"])
    )


def upsert_term_updates(workspace: Workspace, tag: str | None = None) -> DataFrame:
    """Upsert the deduplicated updates and return their id, update_id and action, also written to `merge_decisions`.

    Matched, duplicate and null-key rows are identified from the key columns alone. Only academic year partitions with
    updated or deleted rows are rewritten, along with any unpartitioned rows; other partitions are left in place.
    """
    spark, terms = workspace.spark, workspace.terms
    terms.create_if_absent()
    stored = terms.read()
    updates = workspace.source("term_updates")
    latest_updates = materialize(winning_updates(updates))
    inserted, row_actions, _, _ = run_concurrently(
        spark,
        lambda: _assign_new_term_ids(latest_updates, stored).withColumn(
            "action", F.lit("inserted")
        ),
        lambda: materialize(_classify_stored_rows(stored, latest_updates)),
        lambda: _quarantine_null_keys(workspace, updates),
        lambda: workspace.table("unkeyed_terms").append(
            filter_null_keys(stored), _get_state_tag(workspace)
        ),
    )
    matched = row_actions.filter("update_id IS NOT NULL").select(
        "id", "new_row.*", "update_id", "action"
    )
    upserts = matched.unionByName(inserted)
    stale_rows = row_actions.filter("action != 'unchanged'")

    def rewrite_partitions() -> None:
        retained_partitions = terms.partitions()
        if retained_partitions:
            stale_partitions = _list_year_partitions(stale_rows)
            retained_partitions = [
                name
                for name in retained_partitions
                if posixpath.basename(name) not in stale_partitions
            ]
        retained_rows = terms.read(skip=retained_partitions).join(
            stale_rows.select("id"), "id", "left_anti"
        )
        changed_rows = upserts.filter("action != 'unchanged'").drop(
            "update_id", "action"
        )
        terms.replace_partitions(
            retained_rows.unionByName(changed_rows.hint("rebalance", "year"), True),
            "year",
            retained_partitions,
            tag,
        )

    write_actions = partial(
        workspace.table("merge_decisions").replace,
        upserts.select("id", "update_id", "action"),
    )
    return run_concurrently(spark, write_actions, rewrite_partitions)[0]


def compact_terms_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the terms table to the latest row per school and date, and rewrite it partitioned by academic year.

    Returns the retained rows with the number of duplicates removed for each. All rows with a null key are retained.
    Removed rows are archived in `archived_terms` before the table is overwritten.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stored = workspace.terms.read()
    latest_ids = (
        filter_non_null_keys(stored).groupBy(*TERM_KEY).agg(F.max("id").alias("id"))
    )
    duplicates = filter_non_null_keys(stored).join(
        latest_ids.select("id"), "id", "left_anti"
    )
    workspace.table("archived_terms").append(duplicates, _get_state_tag(workspace))

    deduplicated = last_per_key(
        filter_non_null_keys(stored), TERM_KEY, ["id"], rows_removed=F.count("*") - 1
    )
    deduplicated = deduplicated.unionByName(
        filter_null_keys(stored).withColumn("rows_removed", F.lit(0))
    )
    # Rebalancing produces well-sized files per year and, unlike repartitioning, splits skewed partitions.
    return workspace.terms.replace(
        deduplicated.hint("rebalance", "year"), partition_by="year"
    )


def _classify_stored_rows(stored: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return id, year and action for each 'updated', 'unchanged' or 'dropped' stored row, with its update if any."""
    key_cols = list(TERM_KEY)
    row_struct = F.struct(*TERM_COLUMNS)
    key_stats = (
        filter_non_null_keys(stored)
        .groupBy(key_cols)
        .agg(F.max("id").alias("last_id"), F.count("*").alias("n_rows"))
    )
    key_updates = key_stats.join(
        latest_updates.select(*key_cols, "update_id", row_struct.alias("new_row")),
        key_cols,
        "left",
    )
    affected = stored.select("id", "year", *key_cols).join(
        key_updates.filter("n_rows > 1 OR update_id IS NOT NULL"), key_cols
    )
    affected = materialize(affected.drop(*key_cols))

    dropped = (
        affected.filter("id != last_id")
        .select("id", "year")
        .union(filter_null_keys(stored).select("id", "year"))
    )
    matched = affected.filter("id = last_id AND update_id IS NOT NULL")
    old_rows = stored.filter(
        _year_partition_name().isin(_list_year_partitions(matched))
    )
    action = (
        F.when(differs(row_struct, "new_row"), "updated")
        .otherwise("unchanged")
        .alias("action")
    )
    compared = old_rows.join(matched.drop("year"), "id").select(
        "id", "year", "update_id", "new_row", action
    )
    return compared.unionByName(
        dropped.withColumn("action", F.lit("dropped")), allowMissingColumns=True
    )


def _year_partition_name() -> Column:
    return F.concat(
        F.lit("year="), F.coalesce(F.col("year").cast("string"), F.lit(_NULL_PARTITION))
    )


def _list_year_partitions(df: DataFrame) -> list[str]:
    return [name for (name,) in df.select(_year_partition_name()).distinct().collect()]


def _assign_new_term_ids(
    deduplicated_updates: DataFrame, stored: DataFrame
) -> DataFrame:
    stored_keys = filter_non_null_keys(stored).select(*TERM_KEY).distinct()
    new_terms = deduplicated_updates.join(
        stored_keys, list(TERM_KEY), "left_anti"
    ).select("update_id", *TERM_COLUMNS)
    return with_sequential_ids(
        materialize(new_terms), ["update_id"], after=get_max_id(stored)
    )


def _quarantine_null_keys(workspace: Workspace, updates: DataFrame) -> None:
    quarantine = workspace.table("unkeyed_updates")
    null_key_updates = filter_null_keys(updates).distinct()
    if quarantine.exists():
        null_key_updates = null_key_updates.join(
            quarantine.read(), "update_id", "left_anti"
        )
    quarantine.append(null_key_updates)


def _get_state_tag(workspace: Workspace) -> str:
    """Return a tag for the current table version, so a retried rewrite does not archive or quarantine rows twice."""
    return f"state-{workspace.terms.version()}"
