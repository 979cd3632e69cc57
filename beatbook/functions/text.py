"""Validation and normalization of manually entered names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, regexp_replace, trim


def is_not_blank(column: str) -> Column:
    """Return true unless the value is null, empty or all spaces. Tabs are not considered blank."""
    return col(column).isNotNull() & (trim(column) != "")


def fold(text: Column | str) -> Column:
    """Lowercase the text, collapse runs of spaces, tabs and line breaks to a single space, and trim."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))
