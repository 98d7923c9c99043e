"""Publishing of plain files to fixed paths, for dashboards and other consumers that do not use workspaces."""

import posixpath
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.plans.ingest.interchange import to_csv_rows
from termcast.plans.insights.charts import CHARTS, chart_points
from termcast.plans.monitoring.registries import SAVE_ORDER
from termcast.runtime import run_concurrently, create_small_dataframe
from termcast.schema import ENROLLMENT, TERM_SCHEMA
from termcast.sources import files
from termcast.sources.registry_documents import read_registry_documents, parse_documents
from termcast.sources.scratch import leaves_no_scratch
from termcast.sources.workspace import CSV_OPTIONS, Workspace

TERMS_PATH = "data/terms.csv"
CHART_PATHS = {chart: f"charts/{chart}" for chart in CHARTS}
REGISTRY_PATH = "models/saved_models/model_registry.json"
PATHS = (TERMS_PATH, *CHART_PATHS.values(), REGISTRY_PATH)


@leaves_no_scratch
def publish_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    output: str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Publish the terms as CSV, the charts with their error bars as Parquet, and the latest registry document.

    Artifacts are written to PATHS under `output`, by default `published` in the workspace. The document is read from
    the `registry_docs` table or from the `registry` directory, such as a workspace's own registry. Returns a summary
    of each artifact as read back from its path.

    All artifacts are staged under `_drafts` and then renamed into place, so readers never see a partial write.
    Previous versions are archived under `_previous`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    output, publish_id = output or workspace.path("published"), uuid4().hex
    staging_dir = f"{output}/_drafts/{publish_id}"
    terms = workspace.terms.read()
    documents = (
        read_registry_documents(spark, registry)
        if registry
        else workspace.source("registry_docs")
    )

    def write_chart(chart: str) -> None:
        chart_points(terms, chart).write.parquet(f"{staging_dir}/{CHART_PATHS[chart]}")

    def write_registry() -> None:
        latest_body = (
            parse_documents(documents)
            .filter("usable")
            .agg(F.max_by("body", F.struct(*SAVE_ORDER)))
            .first()[0]
        )
        if latest_body is not None:
            files.write_text(spark, f"{staging_dir}/{REGISTRY_PATH}", latest_body)

    write_terms = partial(
        to_csv_rows(terms).write.options(**CSV_OPTIONS).csv,
        f"{staging_dir}/{TERMS_PATH}",
    )
    run_concurrently(
        spark,
        write_terms,
        write_registry,
        *[partial(write_chart, chart) for chart in CHARTS],
    )
    for path in PATHS:
        _move_if_present(
            spark, f"{output}/{path}", f"{output}/_previous/{publish_id}/{path}"
        )
        _move_if_present(spark, f"{staging_dir}/{path}", f"{output}/{path}")
    summaries = run_concurrently(
        spark, *[partial(_summarize_artifact, spark, output, path) for path in PATHS]
    )
    return create_small_dataframe(
        spark,
        summaries,
        "path string, n_rows bigint, total double, n_bars bigint, mean_width double",
    )


def _move_if_present(spark: SparkSession, source: str, destination: str) -> None:
    if files.exists(spark, source):
        files.make_folder(spark, posixpath.dirname(destination))
        files.rename(spark, source, destination)


def _summarize_artifact(spark: SparkSession, output: str, path: str) -> dict:
    location = f"{output}/{path}"
    if path == TERMS_PATH:
        df = (
            spark.read.options(**CSV_OPTIONS)
            .csv(location, TERM_SCHEMA)
            .withColumnRenamed(ENROLLMENT, "value")
        )
    elif path == REGISTRY_PATH:
        documents = (
            [{"body": files.read_text(spark, location)}]
            if files.exists(spark, location)
            else []
        )
        df = parse_documents(
            create_small_dataframe(spark, documents, "body string")
        ).select(F.col("metrics.r2").alias("value"))
    else:
        df = spark.read.parquet(location)
    ci_width = (
        F.col("ci_high") - F.col("ci_low")
        if "ci_low" in df.columns
        else F.lit(None).cast("double")
    )
    total = F.zeroifnull(F.sum(F.col("value").cast("double")))
    summary = df.agg(
        F.lit(path), F.count("*"), total, F.count(ci_width), F.avg(ci_width)
    )
    return (
        summary.toDF("path", "n_rows", "total", "n_bars", "mean_width").first().asDict()
    )
