"""Tests for the retraining input rows and the physical plan that selects them."""

from termcast.models.settings import RIDGE_ONLY
from termcast.schema import DATE, ENROLLMENT
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace
from termcast.streaming import retraining
from tests.tables import NOON, add_sequential_ids, make_term


def test_retraining_deduplicates_terms_in_one_shuffle_with_column_pruning(
    spark, make_data, work, monkeypatch
):
    stored_terms = add_sequential_ids(
        [
            make_term("A", 0, 1),
            make_term("A", 0, 2),
            make_term("A", 1, 3),
            make_term("A", 1, 4),
            make_term(None, 1, 5),
        ]
    )
    updates = [
        make_term("A", 1, 6, sent_at=NOON),
        make_term("A", 1, 7, sent_at=NOON.replace(hour=9)),
    ]
    updates += [make_term("A", 2, 8, sent_at=NOON), make_term("A", 2, 9, sent_at=NOON)]
    workspace = Workspace(
        spark,
        make_data(
            terms_enrollment=stored_terms,
            term_updates=add_sequential_ids(updates, "update_id"),
        ),
        work,
    )
    monkeypatch.setattr(retraining, "select_model", lambda *_: None)
    retrainer = retraining.Retrainer(workspace, RIDGE_ONLY, growth=0.0)
    captured_dfs = []

    def capture_and_materialize(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(retraining, "materialize", capture_and_materialize)
    retrainer.process(workspace.source("term_updates"), "batch-0")
    plan = captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert [row[ENROLLMENT] for row in captured_dfs[0].orderBy(DATE).collect()] == [
        2,
        6,
        9,
    ]
    assert plan.count("Exchange") == 1
    assert "num_elective" not in plan
