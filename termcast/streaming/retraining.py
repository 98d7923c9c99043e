"""Streaming model retraining with hot-swapping into a running scorer.

Two streaming queries share only the model registry: one retrains, the other scores requests with the
currently registered model. Long-running training therefore never blocks scoring.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.models.settings import DEFAULT_SETTINGS, TrainingSettings
from termcast.models.store import ModelStore, load_model
from termcast.operators.features import build_training_examples, with_derived_features
from termcast.operators.keyed import (
    UPDATE_ORDER,
    filter_non_null_keys,
    last_per_key,
    winning_updates,
    with_sequential_ids,
)
from termcast.plans.training.selection import select_model
from termcast.runtime import create_small_dataframe
from termcast.schema import DATE, ENROLLMENT, FEATURES, SCHOOL, TERM_KEY
from termcast.sources.merging import BucketedMergeTable
from termcast.sources.scratch import materialize
from termcast.sources.workspace import Workspace
from termcast.streaming.job import StreamJob
from termcast.streaming.redelivery import deduplicate_by_id
from termcast.streaming.replay import Inbox, await_pending_data

_TRAINING_RUNS_SCHEMA = "version int, updates_seen bigint, terms_used bigint"


class Retrainer(StreamJob):
    """Reruns model selection once the number of new updates exceeds `growth` times the last run's term count.

    The training data has one row per school and date: the stored terms, upserted with all updates received so far.
    """

    name = "retrainer"
    feeds = ("term_updates",)

    def __init__(self, workspace: Workspace, settings: TrainingSettings, growth: float):
        super().__init__(workspace)
        self.settings = settings
        self.growth = growth
        merge_fn = partial(winning_updates, n_updates=F.sum("n_updates"))
        self.updates = BucketedMergeTable(self.table("updates"), merge_fn, [SCHOOL])
        self.trainings = self.table("trainings")
        if not self.trainings.exists():
            self._train(workspace.terms.read(), ["id"], version=1, updates_seen=0)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_by_id(stream_df, "update_id")

    def process(self, batch_df: DataFrame, tag: str) -> None:
        self.updates.merge(winning_updates(batch_df, n_updates=F.count("*")), tag)
        updates_seen = self.updates.pile().agg(F.sum("n_updates")).first()[0] or 0
        last_run = self.trainings.read().orderBy(F.desc("version")).first()
        if updates_seen - last_run.updates_seen > self.growth * last_run.terms_used:
            records_df = self.workspace.terms.read().unionByName(
                self.updates.pile(), allowMissingColumns=True
            )
            self._train(
                records_df, [*UPDATE_ORDER, "id"], last_run.version + 1, updates_seen
            )

    def result(self) -> DataFrame:
        return self.trainings.read()

    def _train(
        self, records_df: DataFrame, order: list[str], version: int, updates_seen: int
    ) -> None:
        """Train on the latest record per term by `order`. Nulls sort first, so updates override stored rows."""
        features = self.settings.features
        columns = list(dict.fromkeys([DATE, ENROLLMENT, *FEATURES, *features]))
        records_df = filter_non_null_keys(
            records_df.select(*dict.fromkeys([*order, *columns]))
        )
        latest_df = materialize(
            last_per_key(records_df, TERM_KEY, order).select(*columns)
        )
        terms_df = materialize(with_sequential_ids(latest_df, TERM_KEY, after=0))
        tag = f"{self.name}-v{version}"
        if not ModelStore(self.workspace).registry.has(tag):
            select_model(
                self.workspace,
                materialize(build_training_examples(terms_df, features)),
                self.settings,
                f"v{version}",
                tag,
            )
        run_record = {
            "version": version,
            "updates_seen": updates_seen,
            "terms_used": terms_df.count(),
        }
        self.trainings.append(
            create_small_dataframe(self.spark, [run_record], _TRAINING_RUNS_SCHEMA), tag
        )


class HotSwapScorer(StreamJob):
    """Appends one prediction per request to `answers`, using the model registered at the start of each micro-batch."""

    name = "swapping_scorer"
    feeds = ("scenario_requests",)

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.answers = self.table("answers")
        self._loaded_path = self._model = None

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_derived_features(deduplicate_by_id(stream_df, "request_id"))

    def process(self, batch_df: DataFrame, tag: str) -> None:
        entry = ModelStore(self.workspace).current()
        if entry.model_path != self._loaded_path:
            self._loaded_path, self._model = entry.model_path, load_model(
                self.spark, entry.model_path
            )
        model_columns = [
            F.lit(entry.version).alias("model_version"),
            F.lit(entry.best_model).alias("model_type"),
        ]
        self.answers.append(
            self._model.predict(batch_df).select(
                "request_id", "requested_at", *model_columns, "prediction"
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.answers.read()


def stream_retrain_and_swap(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    growth: float = 0.075,
    batches: int = 3,
) -> DataFrame:
    """Score scenario requests while retraining on the update feed; each prediction records the model that made it.

    The scorer runs continuously, and model selection reruns whenever the number of updates since the last run
    exceeds `growth` times that run's term count. Requests keep arriving while a model is trained and swapped in.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    retrainer = Retrainer(workspace, settings, growth)
    scorer = HotSwapScorer(workspace)
    update_inbox = Inbox(retrainer, "term_updates", batches)
    request_inbox = Inbox(scorer, "scenario_requests", 2 * batches)
    scoring_query = scorer.start(
        request_inbox.stream(), processingTime="250 milliseconds"
    )
    try:
        for batch_index in range(batches):
            update_inbox.receive(batch_index)
            training_query = retrainer.start(update_inbox.stream())
            request_inbox.receive(2 * batch_index)
            training_query.awaitTermination()
            request_inbox.receive(2 * batch_index + 1)
        await_pending_data(scoring_query)
    finally:
        scoring_query.stop()
    return scorer.result()
