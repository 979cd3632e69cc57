"""Ingest CSV exports with header rows into one typed table and quarantine invalid records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.functions.times import MONTH_FIRST
from beatbook.schema import ENTRY, to_ddl
from beatbook.sources.csv_exports import (
    LOADED_ENTRY_SCHEMA,
    QUARANTINE_SCHEMA,
    ParsedRecords,
    checked_records,
    read_export_lines,
)
from beatbook.sources.storage import materialize, move, publishing
from beatbook.sources.tables import conform_entries

INPUT_FORMATS = ("csv", "parquet", "table")


class InvalidExportError(ValueError):
    """Raised when a file or record fails validation in strict mode."""


def ingest(
    spark: SparkSession,
    exports: str,
    out: str,
    strict: bool = False,
    time_format: str = MONTH_FIRST,
) -> DataFrame:
    """Load CSV exports into `<out>/entries` and `<out>/quarantine`, and return the valid entries.

    Columns are mapped using each file's header. Duplicates are kept, and records with a timestamp that
    doesn't match `time_format` are rejected. With `strict`, any validation failure raises InvalidExportError
    and leaves existing outputs unchanged.
    """
    return ingest_sources(spark, {exports: time_format}, out, strict)


def ingest_sources(
    spark: SparkSession, sources: Mapping[str, str], out: str, strict: bool = False
) -> DataFrame:
    """Ingest multiple paths, as in `ingest`. `sources` maps each path to its time format."""
    source_dfs = (
        read_export_lines(spark, path, time_format)
        for path, time_format in sources.items()
    )
    lines = reduce(lambda acc, df: acc.union(df), source_dfs)
    with publishing(spark, out) as staging_dir, checked_records(
        lines, beside=staging_dir
    ) as records:
        if strict:
            _raise_on_invalid_records(records)
        records.rejected.write.parquet(f"{staging_dir}/quarantine")
        move(spark, records.accepted_folder, f"{staging_dir}/entries")
    return read_loaded_entries(spark, out)


def read_loaded_entries(spark: SparkSession, out: str) -> DataFrame:
    """Read the valid entries written by `ingest`, each with its source file."""
    return spark.read.schema(to_ddl(LOADED_ENTRY_SCHEMA)).parquet(f"{out}/entries")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Read the records quarantined by `ingest`, each with its source file, raw text and rejection reason."""
    return spark.read.schema(to_ddl(QUARANTINE_SCHEMA)).parquet(f"{out}/quarantine")


def load_entries(
    spark: SparkSession,
    source: str,
    input_format: str = "parquet",
    time_format: str = MONTH_FIRST,
) -> DataFrame:
    """Load entries from CSV files with header rows, Parquet files or a catalog table.

    Raises if the source or a required column is missing. CSV is read in strict mode, since there is no quarantine.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"the input format is one of {', '.join(INPUT_FORMATS)}, not {input_format!r}"
        )
    if input_format != "csv":
        df = (
            spark.table(source)
            if input_format == "table"
            else spark.read.parquet(source)
        )
        return conform_entries(df, time_format)
    with checked_records(read_export_lines(spark, source, time_format)) as records:
        _raise_on_invalid_records(records)
        return materialize(records.accepted.select(*ENTRY))


def _raise_on_invalid_records(records: ParsedRecords) -> None:
    if (
        invalid_file := records.layouts.filter(col("missing_columns") != "")
        .orderBy("source_file")
        .first()
    ):
        raise InvalidExportError(
            f"{invalid_file.source_file}: missing_columns ({invalid_file.missing_columns})"
        )
    if record := records.rejected.orderBy("source_file", "line_text").first():
        raise InvalidExportError(
            f"{record.source_file}: {record.reason} ({record.detail}) in {record.line_text!r}"
        )
