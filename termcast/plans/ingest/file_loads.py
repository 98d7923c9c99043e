"""Ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from termcast.operators.keyed import get_max_id, with_sequential_ids
from termcast.runtime import run_concurrently
from termcast.schema import TERM_SCHEMA
from termcast.sources.deliveries import (
    filter_accepted_lines,
    explode_file_lines,
    read_folder_lines,
    parse_lines,
    rejected_lines,
)
from termcast.sources.scratch import leaves_no_scratch, materialize
from termcast.sources.table import Table
from termcast.sources.workspace import Workspace

REJECTED_LINES = "rejected_lines"

# Terms schema with lineage columns identifying each row's source file and line.
TERM_LINEAGE_SCHEMA = StructType(
    [
        *[StructField(name, LongType()) for name in ("id", "file_id", "line_no")],
        *TERM_SCHEMA,
    ]
)


def read_delivery_lines(workspace: Workspace, folder: str | None = None) -> DataFrame:
    """Read data lines from the CSV files under `folder`, or from the `term_files` table if no folder is given."""
    return (
        read_folder_lines(workspace.spark, folder)
        if folder
        else explode_file_lines(workspace.source("term_files"))
    )


def load_lines(
    lines: DataFrame, table: Table, quarantine: Table, tag: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append valid lines with new ids in file and line order, and quarantine rejected lines in the same commit."""
    parsed, max_id = run_concurrently(
        table.spark,
        lambda: materialize(parse_lines(lines)),
        lambda: get_max_id(table.read()),
    )
    new_rows = with_sequential_ids(
        filter_accepted_lines(parsed), ["file_id", "line_no"], after=max_id
    )
    return table.append_jointly(new_rows, quarantine, rejected_lines(parsed), tag)


@leaves_no_scratch
def load_term_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    folder: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Append all valid lines from the delivered files to the terms table and return the new rows.

    The tables are created if absent. Ids continue from the maximum stored id, and invalid lines are written
    to `rejected_lines`. Lines are not deduplicated; pass a `tag` to make reruns idempotent.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    workspace.create_tables()
    appended, _ = load_lines(
        read_delivery_lines(workspace, folder),
        workspace.terms,
        workspace.table(REJECTED_LINES),
        tag,
    )
    return appended.select(*workspace.terms.schema.names)


@leaves_no_scratch
def csv_reject_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Report the delivered lines that a load would reject, with rejection reasons, without loading any terms."""
    workspace = Workspace(spark, data_dir, work_dir)
    rejected = rejected_lines(parse_lines(read_delivery_lines(workspace, folder)))
    return workspace.table("unloadable_lines").replace(rejected).drop("file_name")
