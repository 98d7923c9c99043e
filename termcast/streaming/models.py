"""Streaming model scoring and incremental retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.models.base import Model
from termcast.models.settings import DEFAULT_SETTINGS
from termcast.operators.features import with_derived_features
from termcast.operators.keyed import filter_non_null_keys
from termcast.plans.scoring.model_choice import load_model_or_fit_ridge
from termcast.schema import ENROLLMENT, LABEL, LAG1, STUDENTS
from termcast.sources.workspace import Workspace
from termcast.streaming.job import StreamJob
from termcast.streaming.redelivery import deduplicate_by_id
from termcast.streaming.replay import replay


class ScenarioScorer(StreamJob):
    """Appends one prediction per what-if request to `answers`."""

    name = "scenario_scorer"
    feeds = ("scenario_requests",)

    def __init__(self, workspace: Workspace, model: Model):
        super().__init__(workspace)
        self.model = model
        self.answers = self.table("answers")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_derived_features(deduplicate_by_id(stream_df, "request_id"))

    def process(self, batch_df: DataFrame, tag: str) -> None:
        self.answers.append(
            self.model.predict(batch_df).select(
                "request_id", "requested_at", "prediction"
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class ModelRefresh(StreamJob):
    """Publishes `weights` per term label for a ridge regression of enrollment on school size and previous enrollment.

    The state holds only each label's count, means and covariances, from which the weights are solved in closed form.
    """

    name = "model_refresh"
    feeds = ("term_updates",)
    output_mode = "complete"

    def __init__(
        self, workspace: Workspace, penalty: float = DEFAULT_SETTINGS.ridge_penalty
    ):
        super().__init__(workspace)
        self.penalty = penalty
        self.weights = self.table("weights")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = [LABEL, ENROLLMENT, STUDENTS, LAG1]
        train_df = deduplicate_by_id(
            filter_non_null_keys(stream_df, columns).select("update_id", *columns),
            "update_id",
        )
        n = F.count("*")
        xtx_students, xtx_prev = (
            n * F.var_pop(name) + self.penalty for name in (STUDENTS, LAG1)
        )
        xtx_cross = n * F.covar_pop(STUDENTS, LAG1)
        xty_students, xty_prev = (
            n * F.covar_pop(name, ENROLLMENT) for name in (STUDENTS, LAG1)
        )
        determinant = xtx_students * xtx_prev - xtx_cross * xtx_cross
        w_students = (xtx_prev * xty_students - xtx_cross * xty_prev) / determinant
        w_prev = (xtx_students * xty_prev - xtx_cross * xty_students) / determinant
        intercept = (
            F.avg(ENROLLMENT) - w_students * F.avg(STUDENTS) - w_prev * F.avg(LAG1)
        )
        return train_df.groupBy(LABEL).agg(
            n.alias("n"),
            intercept.alias("intercept"),
            w_students.alias("w_students"),
            w_prev.alias("w_prev"),
        )

    def process(self, batch_df: DataFrame, tag: str) -> None:
        self.weights.replace(batch_df, tag)

    def result(self) -> DataFrame:
        return self.weights.read()


def stream_score_scenarios(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_path: str | None = None,
    batches: int = 3
) -> DataFrame:
    """Score streamed what-if requests with a saved model and return one prediction per request."""
    workspace = Workspace(spark, data_dir, work_dir)
    return replay(
        ScenarioScorer(workspace, load_model_or_fit_ridge(workspace, model_path)),
        batches,
    )


def stream_model_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Incrementally fit one small ridge model per term label from the update feed and return the latest weights."""
    return replay(ModelRefresh(Workspace(spark, data_dir, work_dir)), batches)
