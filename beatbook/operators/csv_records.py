"""Parse lines of CSV exports into typed entries and validate each record.

Every line is joined to its file's header, so a file of any size can be validated in parallel.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

from beatbook.functions.amounts import zero_if_null
from beatbook.functions.csv_fields import parse_field, split_fields
from beatbook.functions.times import (
    MONTH_FIRST,
    TIME_FORMATS,
    parse_time,
    validate_time_format,
)
from beatbook.operators.skew import join_on, top_per_group
from beatbook.schema import ENTRY, TIME_COLUMNS
from beatbook.sources.storage import materialize

NUMBER_COLUMNS = [
    name
    for name, dtype in ENTRY.items()
    if dtype != "string" and name not in TIME_COLUMNS
]
RECORD_ERROR_TYPES = ("bad_shape", "bad_number", "bad_time")


def parse_headers(headers: DataFrame) -> DataFrame:
    """Parse each `header` line, adding its field count, the index of each entry column, and any missing columns."""
    # Strip the byte order mark (BOM) that spreadsheets prepend to their exports.
    header = regexp_replace("header", r"\A\uFEFF", "")
    # Lowercase with `translate`: column names are ASCII, and Spark's Unicode case mapping takes seconds to initialize.
    names = split_fields(translate(header, ascii_uppercase, ascii_lowercase))
    missing = array_except(lit(sorted(ENTRY)), coalesce("names", array()))
    return headers.withColumn("names", names).select(
        *headers.columns,
        array_size("names").alias("field_count"),
        transform(
            lit(list(ENTRY)), lambda name: array_position("names", name) - 1
        ).alias("places"),
        array_join(missing, ",").alias("missing_columns"),
    )


def parse_and_validate_records(lines: DataFrame) -> DataFrame:
    """Parse each non-empty `line_text`, already joined to its `parse_headers` row, into the eleven entry columns.

    Timestamps are parsed with the line's `time_format`. Adds `fault`, which is null for a valid record. Otherwise
    it is the first applicable error type of `missing_columns`, `bad_shape`, `bad_number` and `bad_time`, followed
    by a colon and the error details.
    """
    fields = col("fields")
    missing = col("missing_columns")
    raw_fields = {
        f"{name}_text": expr(f"get(fields, int(places[{i}]))")
        for i, name in enumerate(ENTRY)
    }
    error = (
        when(missing != "", concat(lit("missing_columns: "), missing))
        .when(fields.isNull(), "bad_shape: stray or unclosed quote")
        .when(
            size(fields) < col("field_count"), "bad_shape: fewer fields than the header"
        )
        .when(
            size(fields) > col("field_count"), "bad_shape: more fields than the header"
        )
    )
    for error_type, names in (
        ("bad_number", NUMBER_COLUMNS),
        ("bad_time", TIME_COLUMNS),
    ):
        for name in names:
            error = error.when(
                expr(f"{name} is null and {name}_text != ''"), f"{error_type}: {name}"
            )
    return (
        lines.filter(col("line_text") != "")
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns(raw_fields)
        .withColumns(
            {
                name: _parse_typed_field(col(f"{name}_text"), dtype)
                for name, dtype in ENTRY.items()
            }
        )
        .select(*lines.columns, *ENTRY, error.alias("fault"))
    )


def _parse_typed_field(text: Column, dtype: str) -> Column:
    if dtype != "timestamp_ntz":
        return parse_field(text, dtype)
    return coalesce(
        *(
            when(col("time_format") == fmt, parse_time(text, fmt))
            for fmt in TIME_FORMATS
        )
    )


def extract_archive_headers(archive: DataFrame) -> DataFrame:
    """Return each file's first line and its line number from a table of (file_id, line_no, line_text)."""
    first_lines = top_per_group(archive, ["file_id"], ["line_no"], 1)
    return first_lines.select(
        "file_id", col("line_no").alias("header_no"), col("line_text").alias("header")
    )


def validate_entry_files(
    archive: DataFrame, time_format: str = MONTH_FIRST
) -> DataFrame:
    """Report whether each archived export would pass a strict load, with its error counts by type."""
    headers = materialize(parse_headers(extract_archive_headers(archive)))
    lines = join_on(archive, headers, ["file_id"]).filter(
        col("line_no") > col("header_no")
    )
    records = parse_and_validate_records(
        lines.withColumn("time_format", lit(validate_time_format(time_format)))
    )
    counts = records.groupBy("file_id").agg(
        count("*").alias("records"),
        count("fault").alias("rejected"),
        *(
            count_if(col("fault").startswith(error_type)).alias(error_type)
            for error_type in RECORD_ERROR_TYPES
        ),
    )
    has_all_columns = col("missing_columns") == ""
    return headers.join(counts, "file_id", "left").select(
        "file_id",
        "missing_columns",
        zero_if_null("records").alias("records"),
        *(
            when(has_all_columns, zero_if_null(error_type)).alias(error_type)
            for error_type in RECORD_ERROR_TYPES
        ),
        (has_all_columns & (zero_if_null("rejected") == 0)).alias("passes"),
    )
