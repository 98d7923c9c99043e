"""Tests for the data published to the fixed output paths."""

import json
from pathlib import Path

import pandas as pd
import pytest

from termcast import jobs
from termcast.models.store import ModelStore
from termcast.plans.insights.publishing import PATHS, REGISTRY_PATH
from termcast.sources import files
from termcast.sources.workspace import Workspace
from tests.stopping import stopped_before_finishing
from tests.tables import NOON, add_sequential_ids, make_term

LATEST_REGISTRY_JSON = '{\n "model_name": "café", "metrics": {"r2": 0.12345}}\n'


def collect_summary(summary_df) -> dict:
    return {row.path: tuple(row[1:]) for row in summary_df.collect()}


def test_publish_overwrites_all_paths_and_preserves_them_on_failure(
    spark, make_data, tmp_path, monkeypatch
):
    terms = add_sequential_ids(
        [
            make_term("A", 0, 10),
            make_term("A", 0, 20),
            make_term("B", 1, 6),
            make_term("C", 1, None),
        ]
    )
    bodies = [
        '{"model_name": "older"}',
        LATEST_REGISTRY_JSON,
        '{"model_name": "cut off',
    ]
    documents = add_sequential_ids(
        [{"saved_at": NOON, "body": body} for body in bodies], "registry_id"
    )
    data_dir = make_data(terms_enrollment=terms, registry_docs=documents)
    output_dir = str(tmp_path)
    first_summary = collect_summary(
        jobs.publish_dashboard_data(spark, data_dir, output=output_dir)
    )
    assert (
        list(first_summary) == list(PATHS)
        and first_summary["charts/correlation"][0] == 400
    )
    assert (first_summary["data/terms.csv"], first_summary[REGISTRY_PATH]) == (
        (4, 36, 0, None),
        (1, 0.12345, 0, None),
    )
    assert (
        first_summary["charts/by_school"]
        == first_summary["charts/trend"]
        == (3, 21, 1, 10)
    )
    by_term = pd.read_parquet(tmp_path / "charts/by_term").set_index("key_a")
    assert tuple(by_term.loc["independence"]) == ("", 2, 15, 10, 20)

    subset_dir = make_data(terms_enrollment=terms[:1], registry_docs=[])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        jobs.publish_dashboard_data(spark, subset_dir, output=output_dir)
    assert (tmp_path / REGISTRY_PATH).read_text(
        encoding="utf-8"
    ) == LATEST_REGISTRY_JSON

    second_summary = collect_summary(
        jobs.publish_dashboard_data(spark, subset_dir, output=output_dir)
    )
    assert (second_summary["charts/trend"], second_summary[REGISTRY_PATH]) == (
        (1, 10, 0, None),
        (0, 0, 0, None),
    )
    assert (
        sum(len(pd.read_csv(path)) for path in tmp_path.glob("data/terms.csv/*.csv"))
        == 1
    )


def test_only_committed_promotions_are_reported_and_published(spark, make_data, work):
    data_dir = make_data(terms_enrollment=[])
    store = ModelStore(Workspace(spark, data_dir, work))
    metrics = {"mae": 1.0, "rmse": 2.0, "r2": 0.5, "mape": 3.0, "n_test": 9}
    store.promote("somewhere", "v1", "Ridge Regression", metrics, [])
    with stopped_before_finishing("registry"):
        store.promote("elsewhere", "v2", "Ridge Regression", metrics, [])
    assert [
        row.version
        for row in jobs.registry_report(
            spark, data_dir, folder=store.registry.path
        ).collect()
    ] == ["v1"]
    jobs.publish_dashboard_data(spark, data_dir, work, registry=store.registry.path)
    assert (
        json.loads(Path(work, "published", REGISTRY_PATH).read_text())["version"]
        == "v1"
    )
