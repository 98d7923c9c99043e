"""Input and output locations for jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termcast.schema import (
    FORECAST_SCHEMA,
    HISTORY_SCHEMA,
    STORED_TERM_SCHEMA,
    TERM_SCHEMA,
)
from termcast.sources.scratch import new_scratch_path
from termcast.sources.table import Table

# CSV interchange format: UTF-8 with a header row and quotes escaped by doubling. Strings round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class Workspace:
    """Provides read-only input tables (NAME.parquet) in `data_dir` and writable tables in `work_dir`.

    Jobs with the same `work_dir` share loaded data, models and history. If `work_dir` is omitted, a new
    directory under the cluster's shared directory is used.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.work_dir = (
            str(work_dir).rstrip("/") if work_dir else new_scratch_path(spark, "work")
        )
        self.terms = self._working_copy("terms_enrollment", STORED_TERM_SCHEMA)
        self.history = self._working_copy("model_history", HISTORY_SCHEMA)
        self.forecast_log = self._working_copy("forecast_log", FORECAST_SCHEMA)

    def create_tables(self) -> None:
        """Create the terms and metric history tables if they do not exist, preserving any existing rows."""
        self.terms.create_if_absent()
        self.history.create_if_absent()

    def source(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._source_path(name))

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def table(self, name: str, schema: StructType | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def csv_table(self, name: str) -> Table:
        """Return a table that uses the term schema and the CSV interchange format."""
        return Table(
            self.spark,
            self.path(name),
            TERM_SCHEMA,
            file_format="csv",
            options=CSV_OPTIONS,
        )

    def _source_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _working_copy(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, self.path(name), schema, base=self._source_path(name))
