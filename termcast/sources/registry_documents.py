"""Reading and parsing of model registry JSON documents, which may be truncated or have fields of the wrong type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from termcast.functions.values import finite_or_null
from termcast.schema import REGISTRY_SCHEMA
from termcast.sources.table import Table
from termcast.sources.write_log import PART_PATTERN

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def read_registry_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read every JSON file under `folder` as (registry_id, saved_at, body). A file's id is stable until it is rewritten.

    In a workspace's registry, documents from uncommitted writes are excluded.
    """
    raw_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    part_name = F.regexp_extract("_metadata.file_path", f"/({PART_PATTERN})/[^/]*$", 1)
    raw_df = raw_df.filter(
        part_name.isin(
            "", *[part.name for part in Table(spark, folder.rstrip("/")).parts()]
        )
    )
    saved_at = F.col("_metadata.file_modification_time")
    return raw_df.select(
        F.xxhash64("_metadata.file_path", saved_at).alias("registry_id"),
        saved_at.cast("timestamp_ntz").alias("saved_at"),
        F.col("value").alias("body"),
    )


def parse_documents(documents_df: DataFrame, body_column: str = "body") -> DataFrame:
    """Add the registry schema fields and a `usable` flag: the body is one complete JSON object with a model name.

    A field that is missing, non-finite or of the wrong type becomes null without affecting the other fields.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, append a sentinel that the body
    # cannot contain (its own hash) and check that it is parsed directly after the object.
    sentinel = F.md5(body_column)
    wrapped_json = F.concat(
        F.lit("["), F.col(body_column), F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    json_schema = ArrayType(
        _to_variant_schema(REGISTRY_SCHEMA).add("seal", StringType())
    )
    values = F.col("_values")
    is_single_object = (F.array_size(values) == 2) & (
        F.get(values, 1)["seal"] == sentinel
    )
    fields = {
        field.name: _cast_variant(F.col("_document")[field.name], field.dataType)
        for field in REGISTRY_SCHEMA
    }
    return (
        documents_df.withColumn(
            "_values", F.from_json(wrapped_json, json_schema, _JSON_OPTIONS)
        )
        .withColumn("_document", F.when(is_single_object, F.get(values, 0)))
        .withColumns(fields)
        .withColumn("usable", F.col("model_name").isNotNull())
        .drop("_values", "_document")
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace leaf types with variants, which preserve the JSON type, whereas a string would accept any value."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    return VariantType()


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.struct(
            *[
                _cast_variant(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
        )
    actual_type = F.schema_of_variant(value)
    cast_value = value.try_cast(data_type)
    if data_type == DoubleType():
        return F.when(
            actual_type.rlike(r"\A(BIGINT|DOUBLE|DECIMAL)"), finite_or_null(cast_value)
        )
    if data_type == StringType():
        return F.when(actual_type == "STRING", cast_value)
    return F.when(
        actual_type.isin("ARRAY<STRING>", "ARRAY<VOID>")
        & F.forall(cast_value, F.isnotnull),
        cast_value,
    )
