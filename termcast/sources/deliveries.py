"""Line-level parsing and validation of delivered CSV files against the term schema.

Spark's CSV source assumes one column order for all files, accepts unclosed quotes and loses line numbers.
Each delivered file has its own header, and every malformed line must be reported, so files are split into
numbered lines first and then validated with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType

from termcast.functions.calendar import DATE_PATTERN
from termcast.functions.values import (
    prevent_inlining,
    count_true,
    differs,
    finite_or_null,
)
from termcast.operators.ordered import with_global_row_number
from termcast.runtime import create_small_dataframe, compute_scan_task_count
from termcast.schema import TERM_COLUMNS, TERM_SCHEMA
from termcast.sources.files import list_hidden_paths
from termcast.sources.scratch import materialize

LINES_PER_CHUNK = 1024

# A field is either quoted, with inner quotes escaped by doubling, or unquoted and extends to the next comma.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def explode_file_lines(
    deliveries_df: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Explode file rows (file_id, file_name, content) into data lines, optionally limited to the files in `only`.

    Lines are repartitioned in chunks before parsing, so that a very large file is spread across many tasks.
    """
    selected_df = (
        deliveries_df
        if only is None
        else deliveries_df.join(only, "file_id", "left_semi")
    )
    text = F.replace("content", F.lit("\r\n"), F.lit("\n"))
    split_df = selected_df.select(
        "file_id", "file_name", F.split(text, "\n").alias("lines")
    )
    lines_df = (
        _with_header_layout(split_df, F.col("lines")[0])
        .select(
            "file_id",
            "file_name",
            "n_fields",
            "places",
            F.posexplode_outer("lines").alias("index", "line"),
        )
        .withColumn("line_no", F.col("index").cast("bigint") + 1)
    )
    chunk_id = F.floor(F.col("line_no") / LINES_PER_CHUNK)
    return _filter_data_lines(lines_df).repartition(
        compute_scan_task_count(deliveries_df), "file_id", chunk_id
    )


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data lines of all files under `folder`, assigning file_id in path order.

    Spark reads large files in blocks. The first pass counts the lines per block and extracts the headers; the
    second adds each line's offset within its block to the line count of the preceding blocks. Spark skips names
    that start with '_' or '.'; each such file or folder yields a placeholder row with line_no 0, rejected later.
    """
    block_key = ["file_name", "block"]
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    raw_df = materialize(
        text_df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    block_stats_df = materialize(
        raw_df.groupBy(*block_key).agg(
            F.count("*").alias("n_lines"),
            F.min("serial").alias("first_serial"),
            F.min_by("line", "serial").alias("first_line"),
        )
    )
    headers_df = with_global_row_number(
        block_stats_df.filter(F.col("block") == 0), ["file_name"], "file_id"
    )
    layouts_df = _with_header_layout(headers_df, F.col("first_line")).select(
        "file_name", "file_id", "n_fields", "places"
    )
    n_preceding_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("n_lines")
    offsets_df = block_stats_df.select(
        *block_key, (n_preceding_lines + 1 - F.col("first_serial")).alias("shift")
    )
    lines_df = raw_df.join(
        materialize(offsets_df.join(layouts_df, "file_name")), block_key
    )
    lines_df = _filter_data_lines(
        lines_df.withColumn("line_no", F.col("serial") + F.col("shift"))
    )
    hidden_rows = [
        {"file_name": path, "line_no": 0} for path in list_hidden_paths(spark, folder)
    ]
    return lines_df.unionByName(
        create_small_dataframe(spark, hidden_rows, "file_name string, line_no bigint"),
        allowMissingColumns=True,
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into typed term columns. Invalid lines get a rejection `reason` and keep their raw text.

    The reason is the first that applies of 'hidden_file', 'header' (an unknown or duplicate column name),
    'field_count' and 'value'.
    """
    fields = F.col("fields")
    typed_columns = [
        _cast_strict(F.get(fields, F.col("places")[index]), column.dataType).alias(
            column.name
        )
        for index, column in enumerate(TERM_SCHEMA)
    ]
    # The lambda also keeps this step out of whole-stage code generation, which would put all 22 casts
    # into one method, too large for the JVM to compile.
    n_non_empty = F.array_size(F.filter(fields, lambda field: field != "")).alias(
        "n_filled"
    )
    typed_df = lines_df.withColumn("fields", _split_csv_fields(F.col("line"))).select(
        *lines_df.columns,
        F.array_size(fields).alias("n_found"),
        n_non_empty,
        *typed_columns,
    )
    n_parsed = count_true(F.col(name).isNotNull() for name in TERM_COLUMNS)
    reason = (
        F.when(F.col("line_no") == 0, "hidden_file")
        .when(F.col("n_fields").isNull(), "header")
        .when(differs("n_found", "n_fields"), "field_count")
        .when(n_parsed < F.col("n_filled"), "value")
    )
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return typed_df.withColumn("reason", prevent_inlining(reason)).select(
        "file_id", "file_name", "line_no", "reason", rejected_text, *TERM_COLUMNS
    )


def filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).select(
        "file_id", "line_no", *TERM_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "file_name", "line_no", "reason", "line"
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    data_lines_df = lines_df.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return data_lines_df.select(
        "file_id", "file_name", "n_fields", "places", "line_no", "line"
    )


def _with_header_layout(df: DataFrame, header: Column) -> DataFrame:
    """Add the header's field count (null if the header is invalid) and each term column's index (-1 if absent)."""
    names = F.col("names")
    is_valid_header = F.array_size(
        F.array_intersect(names, F.lit(list(TERM_COLUMNS)))
    ) == F.array_size(names)
    column_indices = F.transform(
        F.lit(list(TERM_COLUMNS)),
        lambda name: F.array_position(names, name).cast("int") - 1,
    )
    return df.withColumn("names", _split_csv_fields(header)).withColumns(
        {
            "n_fields": F.when(is_valid_header, F.array_size(names)),
            "places": column_indices,
        }
    )


def _split_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if a quoted field is unclosed or has trailing text."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, unquote)
    )


def _cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, or null if empty or invalid. The patterns are stricter than Spark's casts."""
    if data_type == LongType():
        return F.when(
            text.rlike(_INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
    if data_type == DoubleType():
        return F.when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
        )
    if data_type == DateType():
        return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))
    return F.when(text != "", text)
