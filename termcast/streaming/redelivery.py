"""Deduplication of redelivered rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READER_GROUPS = 256


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each ID, no matter how late its duplicates arrive.

    Streaming `dropDuplicates` has no partial aggregation and would shuffle all duplicates of a row to one task. To
    limit skew, a first pass salted by input partition leaves at most READER_GROUPS rows per ID for the final pass.
    """
    salted_df = stream_df.withColumn("_reader", F.spark_partition_id() % READER_GROUPS)
    return (
        salted_df.dropDuplicates([id_column, "_reader"])
        .drop("_reader")
        .dropDuplicates([id_column])
    )
