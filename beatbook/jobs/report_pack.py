"""Export the report pack: nine top-N reports on SKUs, customers and reps, one CSV file each."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from beatbook.operators import rankings
from beatbook.operators.entries import with_timestamps
from beatbook.operators.profiles import (
    Duration,
    filter_by_top_reps,
    compute_time_profile,
    compute_value_profile,
)
from beatbook.session import run_concurrently
from beatbook.sources.report_files import publish_reports, read_files
from beatbook.sources.storage import Stage, workspace
from beatbook.sources.tables import conform_entries

SUBJECT_COLUMNS = {
    "sku_name": "string",
    "customer_id": "bigint",
    "sales_rep_id": "bigint",
    "sales_rep": "string",
}


class ReportLayout(NamedTuple):
    """A report's file name and header row. The first column after the subject columns is the sort key."""

    file: str
    header: str


# Downstream consumers depend on these exact file names and headers, so they stay the same for any n.
REPORTS = {
    "sku_top_by_quantity": ReportLayout(
        "top_10_most_selling_skus_by_quantity_sold", "SKU_NAME,Total_unit_sold"
    ),
    "sku_top_by_value": ReportLayout(
        "top_10_most_selling_skus_by_value_sold", "SKU_NAME,Total_value_sold"
    ),
    "sku_bottom_by_quantity": ReportLayout(
        "top_10_least_selling_skus_by_quantity_sold", "SKU_NAME,Total_unit_sold"
    ),
    "sku_bottom_by_value": ReportLayout(
        "top_10_least_selling_skus_By_value_sold", "SKU_NAME,Total_value_sold"
    ),
    "customer_top_by_value": ReportLayout(
        "top_10_customers_by_total_value_purchased", "CUSTOMER_ID,total_value_purchased"
    ),
    "rep_top_by_value": ReportLayout(
        "top_10_sales_representatives_by_value_sold", "SALES_REP_ID,total_value_sold"
    ),
    "rep_top_by_time": ReportLayout(
        "top_10_sales_representatives_by_time_spent", "SALES_REP_ID,total_time_spent"
    ),
    "rep_daily_value_profile": ReportLayout(
        "top_10_sales_representatives_by_value_day_wise_average_value_sold",
        "SALES_REP_ID,SALES_REP,avg_daily_value_sold,total_days_worked,min_daily_value,max_daily_value",
    ),
    "rep_daily_time_profile": ReportLayout(
        "top_10_sales_representatives_by_value_day_wise_average_time_spent",
        "SALES_REP_ID,SALES_REP,avg_daily_minutes,avg_daily_hours,total_days_worked,"
        "min_daily_minutes,max_daily_minutes",
    ),
}


def export_report_pack(entries: DataFrame, out: str, n: int = 10) -> None:
    """Publish the nine top-N reports as `<out>/<file>.csv`. Nothing is published if any report fails."""
    with workspace(entries.sparkSession) as stage:
        reports = _build_top_lists(conform_entries(entries), n, stage)
        outputs = {
            layout.file: reports[name].toDF(*layout.header.split(","))
            for name, layout in REPORTS.items()
        }
        publish_reports(entries.sparkSession, outputs, out)


def _build_top_lists(entries: DataFrame, n: int, stage: Stage) -> dict[str, DataFrame]:
    """Build the nine reports in three scans of the entries, pre-aggregating by SKU, customer and rep-day."""
    total_quantity, total_value = (
        F.sum(name).alias(name) for name in ("unit_sold", "total_value_sold")
    )
    duration_aggs = [
        F.sum(duration.minutes()).alias(duration.value) for duration in Duration
    ]
    sku_totals, customer_totals, rep_day_totals = run_concurrently(
        entries.sparkSession,
        partial(stage, entries.groupBy("sku_name").agg(total_quantity, total_value)),
        partial(stage, entries.groupBy("customer_id").agg(total_value)),
        partial(
            stage,
            with_timestamps(entries)
            .groupBy(*rankings.REP_KEY, "date")
            .agg(total_value, *duration_aggs),
        ),
    )
    top_rep_days = filter_by_top_reps(rep_day_totals, n)
    return {
        "sku_top_by_quantity": rankings.sku_top_by_quantity(sku_totals, n),
        "sku_top_by_value": rankings.sku_top_by_value(sku_totals, n),
        "sku_bottom_by_quantity": rankings.sku_bottom_by_quantity(sku_totals, n),
        "sku_bottom_by_value": rankings.sku_bottom_by_value(sku_totals, n),
        "customer_top_by_value": rankings.customer_top_by_value(customer_totals, n),
        "rep_top_by_value": rankings.rep_top_by_value(rep_day_totals, n),
        "rep_top_by_time": rankings.rep_top_by_minutes(
            rep_day_totals, col(Duration.ELAPSED.value), n
        ),
        "rep_daily_value_profile": compute_value_profile(top_rep_days),
        "rep_daily_time_profile": compute_time_profile(
            top_rep_days, col(Duration.CALENDAR_DAYS.value)
        ),
    }


def read_report_pack(spark: SparkSession, out: str) -> DataFrame:
    """Read a published pack as one DataFrame of report name, row position, subject columns and ranking measure."""

    def read_report(name: str, layout: ReportLayout) -> DataFrame:
        schema = {
            column: SUBJECT_COLUMNS.get(column, "decimal(38,3)")
            for column in layout.header.lower().split(",")
        }
        measure_col = next(column for column in schema if column not in SUBJECT_COLUMNS)
        return read_files(spark, f"{out}/{layout.file}.csv", schema).selectExpr(
            f"'{name}' as report",
            "monotonically_increasing_id() as position",
            *(
                column if column in schema else f"null::{dtype} as {column}"
                for column, dtype in SUBJECT_COLUMNS.items()
            ),
            f"{measure_col} as measure",
        )

    combined = reduce(
        lambda acc, df: acc.union(df),
        (read_report(name, layout) for name, layout in REPORTS.items()),
    )
    return combined.withColumn(
        "position", row_number().over(Window.partitionBy("report").orderBy("position"))
    )
