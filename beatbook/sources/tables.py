"""Batch and streaming readers for the Parquet input tables."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from beatbook.functions.csv_fields import parse_field
from beatbook.functions.times import MONTH_FIRST, parse_time, validate_time_format
from beatbook.schema import ENTRY, TABLE_SCHEMAS, TIME_COLUMNS, to_ddl, require_columns

# Maximum input size per micro-batch, so a backlog is processed incrementally.
BATCH_BYTES = 256 * 2**30


def _conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    require_columns(df, columns)
    source_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    return df.select(
        *(_cast_column(*source_columns[name], dtype) for name, dtype in columns.items())
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column | str:
    """Cast a column to `target_type` and lowercase its name. Unparseable numbers and fractional IDs fail the query."""
    if source_type == target_type and name.islower():
        return name
    column = col(name)
    if source_type == "string" and target_type.startswith(("bigint", "decimal")):
        value = parse_field(column, target_type)
        is_invalid = value.isNull() & (column != "")
    else:
        value = column.cast(target_type)
        is_invalid = value != column if target_type == "bigint" else lit(False)
    error_message = concat(
        lit(f"{name} is not a {target_type}: "), column.cast("string")
    )
    return (
        when(is_invalid, raise_error(error_message))
        .otherwise(value)
        .alias(name.lower())
    )


def conform_entries(df: DataFrame, time_format: str = MONTH_FIRST) -> DataFrame:
    """Select the eleven entry columns by name and cast them to the entry schema.

    Month-first time strings are left for downstream operators to parse as needed. Strings in any other
    `time_format` are parsed to timestamps here.
    """
    string_time_columns = {
        name.lower() for name, dtype in df.dtypes if dtype == "string"
    } & set(TIME_COLUMNS)
    entries_df = _conform_to_schema(
        df, ENTRY | dict.fromkeys(string_time_columns, "string")
    )
    if validate_time_format(time_format) == MONTH_FIRST:
        return entries_df
    return entries_df.withColumns(
        {name: parse_time(col(name), time_format) for name in string_time_columns}
    )


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet file or directory and conform it to `columns`. Raise if the path or any column is missing."""
    return _conform_to_schema(spark.read.parquet(path), columns)


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern as they arrive."""
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def read_entries(
    spark: SparkSession, data_dir: str, name: str = "visit_entries"
) -> DataFrame:
    """Read an entry table from `data_dir`. Time columns may be strings, or timestamps as written by `ingest`."""
    return conform_entries(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table. Raise if the table or any required column is missing."""
    require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_SCHEMAS[name]
    )
    # The file source requires a directory or a glob; using a glob also supports single-file tables.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    return stream_parquet(
        spark, f"{escaped_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
    )
