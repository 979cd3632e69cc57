"""Strict CSV field parsing.

Spark's CSV reader maps columns by position and silently repairs stray quotes. Exports vary in column
order and malformed records must be reported, so lines are parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
VALID_LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

INTEGER_PATTERN = r"\A-?\d++(?:\.0++)?\z"
DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def split_raw_fields(line: Column) -> Column:
    """Split a well-formed line into raw fields, preserving quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))


def split_fields(line: Column) -> Column:
    """The texts of a line's fields; null if it has a stray or unclosed quote."""
    plain_fields = split(line, ",")
    unquoted_fields = transform(split_raw_fields(line), _unquote)
    return when(~line.contains('"'), plain_fields).when(
        line.rlike(VALID_LINE_PATTERN), unquoted_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_field(text: Column, dtype: str) -> Column:
    """Parse a field as a string or numeric type, or null if empty or invalid. Integers may be written as `7.0`."""
    if dtype == "string":
        return when(text != "", text)
    if dtype == "bigint":
        return when(
            text.rlike(INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(dtype)
        )
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
