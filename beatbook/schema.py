"""Column names and types of the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

TIME_COLUMNS = ("checkin_time", "checkout_time")

# An entry is one product sold during a visit, or a placeholder row for a visit without a sale.
ENTRY = {
    "entry_id": "bigint",
    "sales_rep_id": "bigint",
    "sales_rep": "string",
    "customer_id": "bigint",
    "customer_code": "string",
    "customer_name": "string",
    "sku_name": "string",
    "unit_sold": "decimal(18,3)",
    "total_value_sold": "decimal(18,2)",
    "checkin_time": "timestamp_ntz",
    "checkout_time": "timestamp_ntz",
}

# A raw entry as recorded by the devices, with timestamps as unparsed strings.
RAW_ENTRY_SCHEMA = ENTRY | dict.fromkeys(TIME_COLUMNS, "string")

# One change event from a device's sync log: the full entry after an edit, or a delete marker.
UPDATE_SCHEMA = {
    "update_id": "bigint",
    "edited_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "is_void": "boolean",
} | RAW_ENTRY_SCHEMA

TABLE_SCHEMAS = {
    "visit_entries": RAW_ENTRY_SCHEMA,
    "region_entries": RAW_ENTRY_SCHEMA,
    "entry_updates": UPDATE_SCHEMA,
    "entry_csv_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "report_requests": {
        "request_id": "bigint",
        "sales_rep_id": "bigint",
        "requested_at": "timestamp_ntz",
    },
}

# Visits have no id in the source, so this composite key identifies them. Nulls compare as equal.
VISIT_KEY = ("sales_rep_id", "customer_id", *TIME_COLUMNS)

REP_DAY_KEY = ("sales_rep_id", "date")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ValueError listing any `required_columns` missing from `df`, ignoring the case of its column names."""
    missing = set(required_columns) - {name.lower() for name in df.columns}
    if missing:
        raise ValueError(f"missing required columns: {', '.join(sorted(missing))}")
