"""Tests for atomic table writes, bucketed merges and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from termcast.runtime import run_concurrently
from termcast.schema import HISTORY_SCHEMA, STORED_TERM_SCHEMA, MissingColumnsError
from termcast.sources import files
from termcast.sources.merging import BucketedMergeTable
from termcast.sources.scratch import materialize, scratch_scope, get_shared_folder
from termcast.sources.table import Table
from termcast.sources.workspace import Workspace
from termcast.sources.write_log import WriteLog
from tests.stopping import stopped_before_finishing
from tests.tables import add_sequential_ids, make_term


@pytest.fixture
def table(spark, work):
    return Table(
        spark, f"{work}/numbers", StructType.fromDDL("id bigint, double bigint")
    )


def make_doubled_range(spark, *bounds):
    return spark.range(*bounds).select((F.col("id") * 2).alias("double"), "id")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_append_matches_columns_by_name(spark, table):
    table.append(make_doubled_range(spark, 2))
    assert collect_sorted_rows(table.append(make_doubled_range(spark, 2, 3))) == [
        (2, 4)
    ]
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 2), (2, 4)]
    with pytest.raises(MissingColumnsError, match="double"):
        table.append(spark.range(1))


def test_replace_can_read_same_table_and_preserves_earlier_snapshots(spark, table):
    table.append(make_doubled_range(spark, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 0"), partition_by="id")
    table.append(make_doubled_range(spark, 5, 6))
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 4), (5, 10)]
    assert snapshot_df.count() == 3


def test_tagged_write_is_idempotent(spark, table):
    table.append(make_doubled_range(spark, 1), "first")
    assert collect_sorted_rows(table.append(make_doubled_range(spark, 7), "first")) == [
        (0, 0)
    ]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.written("first"))
        == [(0, 0)]
    )
    with pytest.raises(ValueError, match="tag"):
        table.append(make_doubled_range(spark, 1), "../elsewhere")


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_uncommitted_write_is_not_visible(spark, table, write):
    table.append(make_doubled_range(spark, 1))
    with stopped_before_finishing("numbers"):
        write(table, make_doubled_range(spark, 9), "lost")
    assert collect_sorted_rows(table.read()) == [(0, 0)]
    assert not table.has("lost")


def test_read_includes_provenance_columns_only_when_requested(spark, table):
    table.append(make_doubled_range(spark, 1))
    table.append(make_doubled_range(spark, 1, 2).withColumn("origin", F.col("id") + 8))
    assert table.read().columns == ["id", "double"]
    assert collect_sorted_rows(table.read([StructField("origin", LongType())])) == [
        (0, 0, None),
        (1, 2, 9),
    ]


def test_merge_table_compacts_accumulated_parts(spark, table):
    totals = BucketedMergeTable(
        table,
        lambda df: df.groupBy("id").agg(F.sum("double").alias("double")),
        max_parts=2,
    )
    for tag in ["a", "b", "c", "c", "a", "d"]:
        totals.merge(make_doubled_range(spark, 3), tag)
    assert len(table.partitions()) == 2
    assert collect_sorted_rows(totals.current()) == [(0, 0), (1, 8), (2, 16)]
    assert collect_sorted_rows(totals.current(matching=spark.range(2, 9))) == [(2, 16)]


def test_lookup_and_compaction_touch_only_matching_bucket(spark, table):
    totals = BucketedMergeTable(
        table,
        lambda df: df.groupBy("id").agg(F.sum("double").alias("double")),
        ["id"],
        2,
    )
    totals.merge(make_doubled_range(spark, 100))
    other_bucket_files = set(table.read().inputFiles()) - set(
        totals.pile(around=spark.range(7, 8)).inputFiles()
    )
    assert len(other_bucket_files) == 7
    for _ in range(3):
        totals.merge(make_doubled_range(spark, 7, 8))
    assert (
        other_bucket_files < set(table.read().inputFiles())
        and len(table.partitions()) == 7 + 2
    )
    assert collect_sorted_rows(totals.current(matching=spark.range(6, 8))) == [
        (6, 12),
        (7, 56),
    ]
    assert table.obsolete_folders() == [table.folder(table.parts()[1])]


def test_append_lists_few_files_despite_long_write_log(spark, table, monkeypatch):
    log = WriteLog(spark, table.path)
    template_part = log.next_part("append", None)
    for number in range(1, 3000):
        entry = Path(log.entry_for(template_part._replace(number=f"{number:09d}")))
        entry.parent.mkdir(parents=True, exist_ok=True)
        entry.touch()
    listings, list_names = [], files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listings.append(list_names(*args)) or listings[-1],
    )
    table.append(make_doubled_range(spark, 1), "late")
    assert sum(map(len, listings)) < 100
    assert table.has("late") and table.version() == len(table.parts()) == 3000


@pytest.mark.parametrize("stop_at", ["numbers", "rejects"])
def test_joint_append_is_atomic_across_both_tables(spark, table, work, stop_at):
    rejects = Table(spark, f"{work}/rejects")
    with stopped_before_finishing(stop_at):
        table.append_jointly(make_doubled_range(spark, 1), rejects, spark.range(5, 6))
    assert not table.exists() and not rejects.exists()
    table.append_jointly(make_doubled_range(spark, 1), rejects, spark.range(5, 6))
    assert (collect_sorted_rows(table.read()), collect_sorted_rows(rejects.read())) == (
        [(0, 0)],
        [(5,)],
    )


def test_create_tables_applies_schemas_and_preserves_existing_data(
    spark, make_data, work
):
    workspace = Workspace(
        spark, make_data(terms_enrollment=add_sequential_ids([make_term("A", 0)])), work
    )
    with pytest.raises(FileNotFoundError, match="model_history"):
        workspace.history.read()
    workspace.create_tables()
    workspace.create_tables()
    assert (workspace.terms.read().schema, workspace.terms.read().count()) == (
        STORED_TERM_SCHEMA,
        1,
    )
    assert (workspace.history.read().schema, workspace.history.read().count()) == (
        HISTORY_SCHEMA,
        0,
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        paths = scoped_df.inputFiles()
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert outer_df.count() == 3


def make_unconfigured_session(master):
    """Return a stub SparkSession with no checkpoint directory configured."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_shared_folder(make_unconfigured_session("local[2]"))).parent
        == tmp_path
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_unconfigured_session("yarn"))


def test_replace_splits_valid_and_rejected_rows_even_if_either_is_empty(spark, work):
    valid_table = Table(spark, f"{work}/kept")
    rejects_table = Table(spark, f"{work}/aside")
    for n_invalid in (2, 0, 5):
        df = spark.range(5).selectExpr(
            "id", f"IF(id < {n_invalid}, 'low', NULL) AS why"
        )
        rejected_df = valid_table.replace_setting_aside(df, "why", rejects_table)
        assert (
            sorted(rejected_df.collect())
            == sorted(rejects_table.read().collect())
            == [(n, "low") for n in range(n_invalid)]
        )
        assert sorted(valid_table.read().collect()) == [
            (n,) for n in range(n_invalid, 5)
        ]
