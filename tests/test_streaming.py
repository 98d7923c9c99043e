"""Streaming jobs reach the same final state regardless of batching, arrival order and restarts."""

import random
from pathlib import Path
from threading import Event

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termcast import jobs
from termcast.models.settings import RIDGE_ONLY
from termcast.models.store import ModelStore
from termcast.plans.scoring.model_choice import load_model_or_fit_ridge
from termcast.runtime import create_small_dataframe
from termcast.sources.table import Table
from termcast.sources.workspace import Workspace
from termcast.streaming.accuracy import ForecastAccuracy
from termcast.streaming.ingest import SumRuleMonitor, TermUpserts
from termcast.streaming.models import ScenarioScorer
from termcast.streaming.panel import DashboardTotals, LagsAndTargets
from termcast.streaming.replay import Inbox, await_pending_data
from termcast.streaming.retraining import Retrainer, HotSwapScorer
from tests import brute_force
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import stopped_before_finishing
from tests.tables import NOON, SCHEMAS, read_records, make_term


@pytest.fixture
def workspace(spark, awkward_data, work):
    return Workspace(spark, awkward_data, work)


def replay_with_failure(make_job, workspace, failing_table: str):
    """Replay the feeds in three batches, failing the second before it commits `failing_table`.

    Records are randomly ordered so that duplicates arrive separately.
    """
    feeds = {
        feed: read_records(workspace.data_dir, feed)
        for feed in make_job(workspace).feeds
    }
    for feed, records in feeds.items():
        random.Random(3).shuffle(records)
        Path(workspace.path(feed)).mkdir(parents=True)

    def run_job():
        reader = workspace.spark.readStream
        streams = [
            reader.schema(workspace.source(feed).schema).parquet(workspace.path(feed))
            for feed in feeds
        ]
        make_job(workspace).start(*streams).awaitTermination()

    for batch_id in range(3):
        for feed, records in feeds.items():
            batch_table = pa.Table.from_pylist(records[batch_id::3], SCHEMAS[feed])
            pq.write_table(batch_table, workspace.path(f"{feed}/{batch_id}.parquet"))
        if batch_id == 1:
            with stopped_before_finishing(failing_table):
                run_job()
        else:
            run_job()
    return make_job(workspace)


@pytest.mark.parametrize(
    "make_job", [DashboardTotals, LagsAndTargets, ForecastAccuracy]
)
def test_single_school_batch_reads_one_bucket(workspace, make_job, monkeypatch):
    job = make_job(workspace)
    *other_dfs, updates_df = map(workspace.source, job.feeds)
    job.process(job.transform(*other_dfs, updates_df), "everything")
    loaded_names, original_load = [], Table._load
    monkeypatch.setattr(
        Table,
        "_load",
        lambda table, names, *args: loaded_names.extend(names)
        or original_load(table, names, *args),
    )
    single_update_df = create_small_dataframe(
        workspace.spark,
        [make_term("Busy", 3, 99) | {"update_id": 10**6, "sent_at": NOON}],
        updates_df.schema,
    )
    job.process(
        job.transform(*[df.limit(0) for df in other_dfs], single_update_df),
        "one-school",
    )
    assert len({Path(name).name for name in loaded_names if "bucket" in name}) == 1


def test_upserts_process_each_update_exactly_once(workspace):
    job = replay_with_failure(TermUpserts, workspace, "unkeyed_updates")
    assert_same_rows(
        job.result(), run_reference_sql("stream_upsert_terms", workspace.data_dir)
    )
    n_merged = sum(row.n_updates for row in job.result().collect())
    assert (
        n_merged + job.quarantine.read().count()
        == workspace.source("term_updates").distinct().count()
    )
    assert (
        "RocksDB" in Path(workspace.path("term_upserts/progress/offsets/2")).read_text()
    )
    assert (
        workspace.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_each_violating_update_raises_one_alert(workspace):
    job = replay_with_failure(SumRuleMonitor, workspace, "daily")
    assert_same_rows(
        job.result(), run_reference_sql("stream_sum_rule_monitor", workspace.data_dir)
    )
    alerted_ids = [row.update_id for row in job.alerts.read().collect()]
    assert (
        len(alerted_ids)
        == len(set(alerted_ids))
        == sum(row.n_bad for row in job.result().collect())
    )


def test_each_request_is_scored_exactly_once(workspace):
    model = load_model_or_fit_ridge(workspace, None)
    job = replay_with_failure(
        lambda job_workspace: ScenarioScorer(job_workspace, model), workspace, "answers"
    )
    predictions = job.result().toPandas().set_index("request_id").sort_index()
    requests = brute_force.read_requests(workspace.data_dir)
    assert list(predictions.requested_at.items()) == list(requests.requested_at.items())
    expected = brute_force.Ridge.fit(brute_force.examples(workspace.data_dir)).predict(
        requests
    )
    np.testing.assert_allclose(predictions.prediction, expected, atol=1e-7)


def test_streaming_predictions_match_reference_ridge(spark, small_data):
    predictions = (
        jobs.stream_score_scenarios(spark, small_data)
        .toPandas()
        .set_index("request_id")
        .sort_index()
    )
    expected = brute_force.Ridge.fit(brute_force.examples(small_data)).predict(
        brute_force.read_requests(small_data)
    )
    np.testing.assert_allclose(predictions.prediction, expected, atol=1e-7)


def test_model_hot_swap_drops_no_requests(spark, workspace):
    def run_job():
        dirs = workspace.data_dir, workspace.work_dir
        return jobs.stream_retrain_and_swap(
            spark, *dirs, settings=RIDGE_ONLY, growth=0.2
        )

    with stopped_before_finishing("trainings", after_writes=1):
        run_job()
    predictions = run_job().toPandas().set_index("request_id").sort_index()
    assert list(predictions.index) == list(
        brute_force.read_requests(workspace.data_dir).index
    )
    assert predictions.model_version.is_monotonic_increasing and set(
        predictions.model_version
    ) == {"v1", "v2"}
    assert len(ModelStore(workspace).registry.parts()) == 2

    current_model_predictions = (
        jobs.score_scenarios(spark, workspace.data_dir, workspace.work_dir)
        .toPandas()
        .set_index("request_id")
    )
    matches_current_model = np.isclose(
        predictions.prediction,
        current_model_predictions.raw_prediction[predictions.index],
    )
    assert (matches_current_model == (predictions.model_version == "v2"))[
        predictions.prediction.notna()
    ].all()


def test_requests_are_scored_during_retraining_and_hot_swap(workspace, monkeypatch):
    retrainer = Retrainer(workspace, RIDGE_ONLY, growth=0.0)
    scorer = HotSwapScorer(workspace)
    updates = Inbox(retrainer, "term_updates", 1)
    requests = Inbox(scorer, "scenario_requests", 3)
    original_promote = ModelStore.promote
    original_append = scorer.answers.append
    in_flight = Event()
    swapped = Event()

    def append_after_swap(predictions_df, tag):
        in_flight.set()
        assert swapped.wait(120)
        original_append(predictions_df, tag)

    def promote_during_scoring(*args):
        requests.receive(0)
        await_pending_data(scoring_query)
        monkeypatch.setattr(scorer.answers, "append", append_after_swap)
        requests.receive(1)
        assert in_flight.wait(120)
        original_promote(*args)
        requests.receive(2)
        swapped.set()

    monkeypatch.setattr(ModelStore, "promote", promote_during_scoring)
    scoring_query = scorer.start(requests.stream(), processingTime="250 milliseconds")
    try:
        updates.receive(0)
        retrainer.start(updates.stream()).awaitTermination()
        await_pending_data(scoring_query)
    finally:
        scoring_query.stop()
    batches = [
        scorer.answers.written(f"batch-{batch_id}").collect() for batch_id in range(3)
    ]
    assert [{row.model_version for row in batch} for batch in batches] == [
        {"v1"},
        {"v1"},
        {"v2"},
    ]
    scored_ids = sorted(row.request_id for batch in batches for row in batch)
    assert scored_ids == list(brute_force.read_requests(workspace.data_dir).index)
