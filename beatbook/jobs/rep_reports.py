"""Export daily ledgers and daily summaries for the top reps, requested reps or all reps.

Each sheet is a single write partitioned by rep, regardless of the number of reps. A large partition
contains multiple files, and reading them in file name order preserves the sort order.
"""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    left,
    lit,
    octet_length,
    regexp_count,
    replace,
    translate,
    when,
)

from beatbook.operators.daily import (
    LEDGER,
    SUMMARY,
    rep_daily_ledger,
    rep_daily_summary,
)
from beatbook.operators.entries import filter_with_checkin, filter_by_reps
from beatbook.operators.overview import dataset_overview
from beatbook.operators.rankings import rep_ranking
from beatbook.schema import REP_DAY_KEY
from beatbook.session import run_concurrently
from beatbook.sources.report_files import read_files, write_files
from beatbook.sources.storage import publishing, staged
from beatbook.sources.tables import conform_entries

log = logging.getLogger(__name__)


class Sheet(NamedTuple):
    """A report table's directory name, header row and schema. The first schema column is the rep id."""

    name: str
    header: str
    columns: Mapping[str, str]


# Downstream consumers depend on these exact sheet names and headers.
LEDGER_SHEET = Sheet(
    "Day_wise_Transactions",
    "Date,SKU_Index,SKU_Sold,Price_per_SKU,Quantity_Sold,Value_Sold",
    LEDGER,
)
SUMMARY_SHEET = Sheet(
    "Summary_Report",
    "Date,Total_Quantity_Sold,Total_Value_Sold,Number_of_Unique_SKUs_Sold,Count_of_Unique_Customers_Served,"
    "Number_of_Visits_Made,Conversion_Percentage,Total_Time_Spent_Minutes",
    SUMMARY,
)
SHEETS = (LEDGER_SHEET, SUMMARY_SHEET)

FULL_LEDGER = "full_ledger"
INDEX = "report_index"
_INDEX_COLUMNS = {"sales_rep_id": "bigint", "title": "string", "report": "string"}

# File systems limit names to 255 bytes. Spark escapes each of these characters to three bytes in partition paths.
_NAME_BYTES = 255
_ESCAPED = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def export_rep_reports(
    entries: DataFrame, out: str, n: int = 3, file_format: str = "csv"
) -> Row:
    """Publish `<out>/<sheet>/report=SalesRep_<rank>_<name>_Report` for the top n reps by sales value.

    The ranking is written to `<out>/report_index`. If a title is not a valid directory name, the index keeps
    the full title, the directory name is sanitized or truncated, and a warning is logged. Logs and returns
    the counts of entries with a sales value, reps and customers.
    """
    spark, entries = entries.sparkSession, conform_entries(entries)
    title = format_string(
        "SalesRep_%d_%s_Report", "rank", translate("sales_rep", " /", "__")
    )

    def write_reports(draft: str) -> None:
        ranking = rep_ranking(entries, n).withColumns(
            {"title": title, "report": _folder_name(title)}
        )
        write_files(ranking, f"{draft}/{INDEX}", "parquet")
        index = _read_index(spark, draft)
        write_sheets = partial(
            _write_sheets, entries, index, draft, "report", file_format
        )
        renamed_count, _ = run_concurrently(
            spark, index.filter(col("report") != col("title")).count, write_sheets
        )
        if renamed_count:
            log.warning(
                "%d titles can't be folder names; %s gives their folders",
                renamed_count,
                INDEX,
            )

    with publishing(spark, out) as staging_dir:
        overview, _ = run_concurrently(
            spark, dataset_overview(entries).first, partial(write_reports, staging_dir)
        )
    log.info("%d valued entries, %d reps, %d customers", *overview)
    return overview


def _folder_name(title: Column) -> Column:
    max_bytes = _NAME_BYTES - len("report=")
    sanitized = replace(title, lit("\0"), lit("_"))
    within_limit = (
        octet_length(title) + 2 * regexp_count(title, lit(_ESCAPED)) <= max_bytes
    )
    return when(within_limit, sanitized).otherwise(left(sanitized, lit(max_bytes // 4)))


def export_requested_rep_reports(
    entries: DataFrame, requests: DataFrame, out: str, file_format: str = "csv"
) -> None:
    """Publish `<out>/<sheet>/sales_rep_id=<id>` for each `sales_rep_id` in `requests`."""
    spark = entries.sparkSession
    entries = conform_entries(entries)
    with staged(requests.select("sales_rep_id").distinct()) as reps, publishing(
        spark, out
    ) as staging_dir:
        _write_sheets(entries, reps, staging_dir, "sales_rep_id", file_format)


def export_full_ledger(entries: DataFrame, out: str) -> None:
    """Publish every rep's ledger as CSV files in `<out>/full_ledger`, sorted by rep, date and SKU index."""
    ledger = rep_daily_ledger(conform_entries(entries)).sortWithinPartitions(
        *REP_DAY_KEY, "sku_index"
    )
    with publishing(entries.sparkSession, out) as staging_dir:
        write_files(
            ledger.toDF("SALES_REP_ID", *LEDGER_SHEET.header.split(",")),
            f"{staging_dir}/{FULL_LEDGER}",
        )


def _write_sheets(
    entries: DataFrame, reps: DataFrame, draft: str, by: str, file_format: str
) -> None:
    """Write both sheets for `reps` to the staging directory `draft`, partitioned by the `by` column of `reps`."""

    def write_sheet(
        sheet: Sheet, range_partitioned: DataFrame, *sort_cols: str
    ) -> None:
        df = (
            range_partitioned
            if by in sheet.columns
            else range_partitioned.join(reps, "sales_rep_id")
        )
        output_cols = (
            col(name.lower()).alias(name) for name in sheet.header.split(",")
        )
        sorted_df = df.sortWithinPartitions(by, *sort_cols).select(by, *output_cols)
        write_files(sorted_df, f"{draft}/{sheet.name}", file_format, partition_by=by)

    # Stage the selected reps' entries so both sheets share a single scan of the full input.
    with staged(
        filter_with_checkin(filter_by_reps(entries, reps)).drop(
            "sales_rep", "customer_code", "customer_name"
        )
    ) as rep_entries:
        run_concurrently(
            entries.sparkSession,
            lambda: write_sheet(
                LEDGER_SHEET, rep_daily_ledger(rep_entries), "date", "sku_index"
            ),
            lambda: write_sheet(
                SUMMARY_SHEET,
                rep_daily_summary(rep_entries).repartitionByRange(*REP_DAY_KEY),
                "date",
            ),
        )


def _read_index(spark: SparkSession, out: str) -> DataFrame:
    # Safe to broadcast: the ranking's size is bounded by a validated top-N limit.
    return broadcast(read_files(spark, f"{out}/{INDEX}", _INDEX_COLUMNS, "parquet"))


def read_top_rep_sheet(
    spark: SparkSession, out: str, sheet: Sheet, file_format: str = "csv"
) -> DataFrame:
    """Read a sheet written by `export_rep_reports`, with each row's `report` partition, file path and file size.

    Only titles that were sanitized or truncated are looked up in the index.
    """
    columns = {
        name: dtype for name, dtype in sheet.columns.items() if name != "sales_rep_id"
    }
    df = read_files(
        spark, f"{out}/{sheet.name}", columns | {"report": "string"}, file_format
    )
    with_metadata = df.select("*", "_metadata.file_path", "_metadata.file_size")
    with_titles = with_metadata.join(
        _read_index(spark, out).filter(col("report") != col("title")), "report", "left"
    )
    return with_titles.select(
        coalesce("title", "report").alias("report"), *columns, "file_path", "file_size"
    )


def read_requested_sheet(
    spark: SparkSession, out: str, sheet: Sheet, file_format: str = "csv"
) -> DataFrame:
    """Read a sheet written by `export_requested_rep_reports`."""
    return read_files(spark, f"{out}/{sheet.name}", sheet.columns, file_format).select(
        *sheet.columns
    )


def read_full_ledger(spark: SparkSession, out: str) -> DataFrame:
    """Read the ledger written by `export_full_ledger`."""
    return read_files(spark, f"{out}/{FULL_LEDGER}", LEDGER)


def read_rep_reports(
    spark: SparkSession, out: str, file_format: str = "csv"
) -> DataFrame:
    """Read the top reps' daily summaries, joined with each day's ledger row count and total value."""
    ledger, summary = (
        read_top_rep_sheet(spark, out, sheet, file_format) for sheet in SHEETS
    )
    ledger_totals = ledger.groupBy("report", "date").agg(
        count("*").alias("ledger_rows"), F.sum("value_sold").alias("ledger_value")
    )
    joined = summary.drop("file_path", "file_size").join(
        ledger_totals, ["report", "date"], "left"
    )
    return joined.fillna(0, ["ledger_rows", "ledger_value"])


def build_export_manifest(
    spark: SparkSession, out: str, file_format: str = "csv"
) -> DataFrame:
    """Compute the row count, file count and byte size of each top-rep report sheet from the published files."""
    ledger, summary = (
        read_top_rep_sheet(spark, out, sheet, file_format).select(
            lit(sheet.name).alias("sheet"), "report", "file_path", "file_size"
        )
        for sheet in SHEETS
    )
    file_stats = ledger.union(summary).groupBy(*ledger.columns).count()
    return file_stats.groupBy("sheet", "report").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("size_bytes"),
    )
