"""Batch and streaming readers for directories of CSV exports with header rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substring_index,
    when,
    xxhash64,
)

from beatbook.functions.times import MONTH_FIRST, validate_time_format
from beatbook.operators.csv_records import (
    extract_archive_headers,
    parse_and_validate_records,
    parse_headers,
)
from beatbook.operators.skew import join_on, top_per_group
from beatbook.schema import ENTRY
from beatbook.sources.storage import exists, scratch_folder, staged
from beatbook.sources.tables import BATCH_BYTES

LOADED_ENTRY_SCHEMA = {"source_file": "string"} | ENTRY
QUARANTINE_SCHEMA = {
    "source_file": "string",
    "line_text": "string",
    "reason": "string",
    "detail": "string",
}

# An archived export with more lines than this is restored as several files, each with the header.
LINES_PER_FILE = 100_000

# The layout join key is salted per file chunk of this size, so a large file does not become a hot key.
CHUNK_BYTES = 64 * 2**20

# An explicit line separator prevents a carriage return inside a field from ending the line.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


class ParsedRecords(NamedTuple):
    """Parsed export records, split into `accepted` entries and `rejected` lines with a rejection reason.

    Accepted records are stored as a standalone Parquet table in `accepted_folder`, ready to be moved into place.
    """

    accepted: DataFrame
    rejected: DataFrame
    layouts: DataFrame
    accepted_folder: str


def _select_lines_with_metadata(text_df: DataFrame, time_format: str) -> DataFrame:
    line = col("value")
    return text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
        lit(validate_time_format(time_format)).alias("time_format"),
    )


def read_export_lines(
    spark: SparkSession, path: str, time_format: str = MONTH_FIRST
) -> DataFrame:
    """Read lines from a file, or recursively from a directory. Raise if the path does not exist."""
    return _select_lines_with_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(path), time_format
    )


def stream_export_lines(
    spark: SparkSession,
    folder: str,
    batch_bytes: int = BATCH_BYTES,
    time_format: str = MONTH_FIRST,
) -> DataFrame:
    """Stream lines from files as they arrive under `folder`. A file never spans micro-batches."""
    return _select_lines_with_metadata(
        spark.readStream.options(**_TEXT_OPTIONS, maxBytesPerTrigger=batch_bytes).text(
            folder
        ),
        time_format,
    )


@contextmanager
def checked_records(
    lines: DataFrame, beside: str | None = None
) -> Iterator[ParsedRecords]:
    """Parse and validate each line against its file's header. Results are available until the context exits.

    Lines are validated in the task that reads them and written once, partitioned by validation result, to scratch
    space or a hidden directory under `beside`. Spark broadcasts the layouts table if it is small enough.
    """
    spark = lines.sparkSession
    indexed_df = lines.withColumns(
        {"position": monotonically_increasing_id(), "line_hash": xxhash64("line_text")}
    )
    with staged(_detect_file_layouts(indexed_df)) as layouts_df, scratch_folder(
        spark, beside
    ) as folder:
        chunk_id = explode(sequence(lit(0), expr(f"file_size div {CHUNK_BYTES}")))
        joined_df = indexed_df.withColumn(
            "stretch", expr(f"split_start div {CHUNK_BYTES}")
        ).join(
            layouts_df.withColumn("stretch", chunk_id).drop("file_size"),
            ["source_file", "stretch"],
        )
        header_position = when(
            col("line_hash") == col("header_hash"), col("position")
        ).alias("header_copy")
        is_accepted = col("fault").isNull()
        validated_df = parse_and_validate_records(joined_df).select(
            *LOADED_ENTRY_SCHEMA,
            when(~is_accepted, struct("line_text", "fault", header_position)).alias(
                "rejection"
            ),
            is_accepted.alias("accepted"),
        )
        validated_df.write.partitionBy("accepted").parquet(f"{folder}/records")

        staged_df = spark.read.schema(validated_df.schema).parquet(f"{folder}/records")
        accepted_df = staged_df.filter("accepted").select(*LOADED_ENTRY_SCHEMA)
        accepted_folder = f"{folder}/records/accepted=true"
        if not exists(spark, accepted_folder):
            accepted_df.write.parquet(accepted_folder)
        rejected_df = staged_df.filter("not accepted").select(
            "source_file", "rejection.*"
        )
        yield ParsedRecords(
            accepted_df, _build_quarantine(rejected_df), layouts_df, accepted_folder
        )


def _detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's column layout and first-line hash, without sorting or shuffling its lines.

    Text is retained only for the few lines that contain an entry column name; any other first line is missing every
    column. All of these names contain an underscore, which serves as a cheap pre-filter for the regex.
    """
    line = col("line_text")
    candidate_header = when(
        line.contains("_") & line.rlike(f"(?i){'|'.join(ENTRY)}"), line
    ).alias("header")
    first_split_groups = lines.filter(col("split_start") == 0).groupBy(
        "source_file", "file_size", candidate_header
    )
    candidates_df = first_split_groups.agg(
        F.min("position").alias("first"),
        min_by("line_hash", "position").alias("header_hash"),
    )
    return parse_headers(
        top_per_group(candidates_df, ["source_file"], ["first"], 1)
    ).drop("header", "first", "rank")


def _build_quarantine(rejected_df: DataFrame) -> DataFrame:
    """Build quarantine records from the rejected lines, excluding each file's header row.

    Line numbers are not available within an input split, so headers are validated and rejected like any other line.
    One occurrence of the header per file is dropped; any duplicates are quarantined.
    """
    headers_df = rejected_df.filter(col("header_copy").isNotNull())
    first_headers_df = headers_df.groupBy("source_file").agg(
        F.min("header_copy").alias("header_copy")
    )
    duplicate_headers_df = headers_df.join(
        first_headers_df, ["source_file", "header_copy"], "left_anti"
    )
    records_df = rejected_df.filter(col("header_copy").isNull()).unionByName(
        duplicate_headers_df
    )
    error_columns = {
        "reason": substring_index("fault", ": ", 1),
        "detail": substring_index("fault", ": ", -1),
    }
    return records_df.withColumns(error_columns).select(*QUARANTINE_SCHEMA)


def restore_exports(
    archive_df: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Restore an archive table of (file_id, line_no, line_text) to CSV files in a new directory."""
    with staged(extract_archive_headers(archive_df)) as headers_df:
        part_index = expr(f"(line_no - header_no) div {int(lines_per_file)}")
        lines = join_on(archive_df, headers_df, ["file_id"]).withColumn(
            "piece", part_index
        )
        extra_headers_df = lines.filter(col("piece") > 0).select(
            "file_id", "piece", "header_no", "header"
        )
        (
            lines.select("file_id", "piece", "line_no", "line_text")
            .union(extra_headers_df.distinct())
            .withColumn("export", concat_ws("_", "file_id", "piece"))
            .repartition("export")
            .sortWithinPartitions("export", "line_no")
            .select("export", "line_text")
            .write.partitionBy("export")
            .text(folder, compression="none", lineSep="\r\n")
        )


def restored_file_id() -> Column:
    """Extract the archive file ID from the `source_file` of an entry loaded from `restore_exports` output."""
    return substring_index(substring_index("source_file", "/export=", -1), "_", 1).cast(
        "bigint"
    )
