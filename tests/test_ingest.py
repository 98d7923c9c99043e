"""Tests for table state after loads and rewrites, including reruns and interrupted jobs."""

import math
from pathlib import Path

import pytest

from termcast import jobs
from termcast.operators.sum_rules import SumRuleError
from termcast.plans.ingest import interchange
from termcast.schema import TERM_COLUMNS
from termcast.sources.workspace import Workspace
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import stopped_before_finishing
from tests.tables import (
    NOON,
    to_csv,
    make_file_records,
    add_sequential_ids,
    read_records,
    make_term,
)


def read_null_key_records(data_dir, table_name):
    return [
        row
        for row in read_records(data_dir, table_name)
        if row["school"] is None or row["term_start_date"] is None
    ]


def test_load_preserves_existing_rows_and_quarantines_rejected_lines(
    spark, awkward_data, work
):
    workspace = Workspace(spark, awkward_data, work)
    existing_df = workspace.terms.read()
    with stopped_before_finishing("terms_enrollment"):
        jobs.load_term_files(spark, awkward_data, work, tag="monday")
    assert_same_rows(workspace.terms.read(), existing_df)

    appended_df = jobs.load_term_files(spark, awkward_data, work, tag="monday")
    assert_same_rows(workspace.terms.read(), existing_df.unionByName(appended_df))
    rejected_df = workspace.table("rejected_lines").read().drop("file_name")
    assert_same_rows(rejected_df, run_reference_sql("csv_reject_report", awkward_data))


def test_retrying_untagged_load_does_not_duplicate_quarantined_rows(
    spark, make_data, work
):
    data_dir = make_data(
        terms_enrollment=[], term_files=make_file_records("year\n2020\nnot a year")
    )
    quarantine = Workspace(spark, data_dir, work).table("rejected_lines")
    with stopped_before_finishing("terms_enrollment"):
        jobs.load_term_files(spark, data_dir, work)
    assert not quarantine.exists()
    assert (
        jobs.load_term_files(spark, data_dir, work).count()
        == quarantine.read().count()
        == 1
    )


def test_hidden_files_skipped_by_spark_are_reported(spark, make_data, tmp_path, work):
    for name in ("a.csv", "_b.csv", "deeper/.c.csv", "_folder/d.csv"):
        (tmp_path / "inbox" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "inbox" / name).write_text("year\n2020\n")
    (tmp_path / "inbox/_SUCCESS").touch()
    assert (
        jobs.load_term_files(
            spark, make_data(), work, folder=f"{tmp_path}/inbox"
        ).count()
        == 1
    )
    rejected_rows = Workspace(spark, "", work).table("rejected_lines").read().collect()
    assert {
        Path(row.file_name).name: row.reason for row in rejected_rows
    } == dict.fromkeys(["_b.csv", ".c.csv", "_folder"], "hidden_file")


def test_load_leaves_no_scratch_tables(spark, awkward_data):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "termcast-scratch")
    paths_before = set(scratch_dir.glob("*"))
    assert (
        jobs.load_term_files(spark, awkward_data).count() > 0
        and set(scratch_dir.glob("*")) == paths_before
    )


def test_ids_start_at_one_and_increment_across_loads(spark, make_data, work):
    data_dir = make_data(
        term_files=make_file_records(to_csv([make_term("A", 0), make_term("A", 0)]))
    )
    assert sorted(
        row.id for row in jobs.load_term_files(spark, data_dir, work).collect()
    ) == [1, 2]
    assert sorted(
        row.id for row in jobs.load_term_files(spark, data_dir, work).collect()
    ) == [3, 4]


def test_built_dataset_loads_from_its_output_directory(spark, small_data, work):
    jobs.build_term_dataset(spark, small_data, work, first_year=2018)
    dataset_df = jobs.build_term_dataset(spark, small_data, work)
    csv_table = Workspace(spark, small_data, work).csv_table("term_dataset")
    assert_same_rows(csv_table.read(), dataset_df)
    loaded_df = jobs.load_term_files(
        spark, small_data, work, folder=csv_table.folder(*csv_table.live_parts())
    )
    assert_same_rows(loaded_df.drop("id"), dataset_df)


def test_nothing_is_published_if_repair_fails(spark, awkward_data, work, monkeypatch):
    monkeypatch.setattr(
        interchange,
        "repair_sums",
        lambda df: df.selectExpr("*", "0L AS total_students_in_school"),
    )
    with pytest.raises(SumRuleError, match="population_sum"):
        jobs.build_term_dataset(spark, awkward_data, work)
    assert not Path(work).exists()


def test_csv_export_preserves_special_characters_and_numeric_precision(
    spark, make_data, work
):
    names = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        " a ",
        "\t",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#",
    ]
    names += ["null", "\u2028", "\x00a"]
    credits = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, math.nan]
    rows = [make_term(name, 0, term_label=name) for name in names]
    rows += [
        make_term("A", 1, 2**63 - 1, avg_remaining_credits=value) for value in credits
    ]
    data_dir = make_data(
        terms_enrollment=add_sequential_ids([*rows, make_term("", 2), {}])
    )
    assert_same_rows(
        jobs.export_terms_csv(spark, data_dir, work),
        run_reference_sql("export_terms_csv", data_dir),
        tolerance=0,
    )
    (text,) = [path.read_bytes().decode() for path in Path(work).rglob("*.csv")]
    assert text.startswith(",".join(TERM_COLUMNS) + "\n2018-07-01,2018,")
    assert text.endswith("\n" + "," * 21 + "\n")


def test_append_is_idempotent(spark, awkward_data, work):
    workspace = Workspace(spark, awkward_data, work)
    jobs.append_new_terms(spark, awkward_data, work)
    first_run_df = workspace.terms.read()
    assert jobs.append_new_terms(spark, awkward_data, work).isEmpty()
    assert_same_rows(workspace.terms.read(), first_run_df)
    null_key_ids = sorted(
        row.update_id for row in workspace.table("unkeyed_updates").read().collect()
    )
    assert null_key_ids == sorted(
        {
            row["update_id"]
            for row in read_null_key_records(awkward_data, "term_updates")
        }
    )


def test_incremental_appends_match_single_batch(spark, awkward_data, make_data, work):
    existing_rows, updates = (
        read_records(awkward_data, name)
        for name in ("terms_enrollment", "term_updates")
    )
    first_batch_df, second_batch_df = (
        jobs.append_new_terms(
            spark, make_data(terms_enrollment=existing_rows, term_updates=batch), work
        )
        for batch in (
            [row for row in updates if (row["update_id"] > 50) == is_second_batch]
            for is_second_batch in (False, True)
        )
    )
    assert_same_rows(
        first_batch_df.union(second_batch_df),
        run_reference_sql("append_new_terms", awkward_data),
    )


def test_upsert_is_atomic_and_idempotent(spark, awkward_data, work):
    workspace = Workspace(spark, awkward_data, work)
    with stopped_before_finishing("terms_enrollment"):
        jobs.upsert_terms(spark, awkward_data, work)
    assert_same_rows(workspace.terms.read(), workspace.source("terms_enrollment"))

    merged_df = jobs.upsert_terms(spark, awkward_data, work)
    rerun_df = jobs.upsert_terms(spark, awkward_data, work)
    assert_same_rows(workspace.terms.read(), merged_df.drop("update_id", "action"))
    assert {row.action for row in rerun_df.collect()} == {"unchanged", "untouched"}
    assert workspace.table("unkeyed_terms").read().count() == len(
        read_null_key_records(awkward_data, "terms_enrollment")
    )


def test_upsert_does_not_rewrite_unchanged_year_partitions(spark, make_data, work):
    existing_rows = add_sequential_ids(
        [make_term("A", number) for number in range(12)]
        + [make_term("B", 0, year=None)]
    )
    incoming_rows = [
        make_term("A", 9, 77),
        make_term("A", 12, 5),
        make_term("B", 0, 3),
        make_term("A", 4),
    ]
    updates = add_sequential_ids(
        [row | {"sent_at": NOON} for row in incoming_rows], "update_id"
    )
    data_dir = make_data(terms_enrollment=existing_rows, term_updates=updates)
    compacted_files = jobs.compact_terms_table(spark, data_dir, work).inputFiles()
    assert_same_rows(
        jobs.upsert_terms(spark, data_dir, work),
        run_reference_sql("upsert_terms", data_dir),
    )
    merged_files = Workspace(spark, data_dir, work).terms.read().inputFiles()
    assert all("/year=" in path for path in merged_files)
    assert {
        Path(path).parent.name for path in set(compacted_files) & set(merged_files)
    } == {"year=2018", "year=2019"}


def test_compaction_loses_no_rows(spark, awkward_data, work):
    workspace = Workspace(spark, awkward_data, work)
    original_df = workspace.terms.read()
    with stopped_before_finishing("terms_enrollment"):
        jobs.compact_terms_table(spark, awkward_data, work)
    assert_same_rows(workspace.terms.read(), original_df)

    jobs.compact_terms_table(spark, awkward_data, work)
    assert (
        jobs.compact_terms_table(spark, awkward_data, work)
        .filter("rows_removed > 0")
        .isEmpty()
    )
    assert_same_rows(
        workspace.terms.read().unionByName(workspace.table("archived_terms").read()),
        original_df,
    )
    assert all("/year=" in path for path in workspace.terms.read().inputFiles())


def test_history_backfill_rerun_adds_only_new_documents(
    spark, awkward_data, make_data, work
):
    history, documents = (
        read_records(awkward_data, name) for name in ("model_history", "registry_docs")
    )
    initial_data_dir = make_data(model_history=history, registry_docs=documents[:40])
    first_count = jobs.registry_to_history(spark, initial_data_dir, work).count()
    second_count = jobs.registry_to_history(spark, awkward_data, work).count()
    assert jobs.registry_to_history(spark, awkward_data, work).isEmpty()
    workspace = Workspace(spark, awkward_data, work)
    assert first_count + second_count + workspace.table(
        "unusable_documents"
    ).read().count() == len(documents)
    ids = sorted(row.id for row in workspace.history.read().collect())
    assert ids == list(range(1, len(history) + first_count + second_count + 1))
