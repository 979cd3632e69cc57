"""End-to-end pipeline: ingest raw CSV exports into a typed table, then write the report pack and rep reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit

from beatbook.functions.times import MONTH_FIRST
from beatbook.jobs.ingest import ingest, read_loaded_entries, read_quarantine
from beatbook.jobs.rep_reports import (
    LEDGER_SHEET,
    SUMMARY_SHEET,
    export_rep_reports,
    read_top_rep_sheet,
)
from beatbook.jobs.report_pack import REPORTS, export_report_pack, read_report_pack
from beatbook.session import run_concurrently
from beatbook.sources.storage import publishing


def run_all_reports(
    spark: SparkSession,
    exports: str,
    out: str,
    top: int = 10,
    top_reps: int = 3,
    strict: bool = False,
    file_format: str = "csv",
    time_format: str = MONTH_FIRST,
) -> None:
    """Ingest the exports and write every report to `out`.

    Outputs are published only after all writes succeed, so an interrupted run is safe to retry.
    """
    with publishing(spark, out) as staging_dir:
        entries = ingest(spark, exports, staging_dir, strict, time_format)
        run_concurrently(
            spark,
            lambda: export_report_pack(entries, staging_dir, top),
            lambda: export_rep_reports(entries, staging_dir, top_reps, file_format),
        )


def list_files(spark: SparkSession, out: str) -> DataFrame:
    """List the path and size of every published file without reading its contents."""
    files = spark.read.option("recursiveFileLookup", True).load(out, "binaryFile")
    return files.select("path", col("length").alias("size_bytes"))


def compute_control_totals(
    spark: SparkSession, out: str, file_format: str = "csv"
) -> DataFrame:
    """Compute each output's row count and the sum of its primary measure from the published files."""

    def select_measure(
        df: DataFrame, output_name: Column, measure: Column, weight: int = 1
    ) -> DataFrame:
        return df.select(output_name, lit(weight), measure.cast("decimal(38,3)")).toDF(
            "output", "rows", "figure"
        )

    null_measure = lit(None)
    required_outputs = explode(lit(["entries", "quarantine", *REPORTS]))
    output_dfs = [
        select_measure(
            spark.range(0, 1, 1, 1), required_outputs, null_measure, weight=0
        ),
        select_measure(
            read_loaded_entries(spark, out), lit("entries"), col("total_value_sold")
        ),
        select_measure(read_quarantine(spark, out), lit("quarantine"), null_measure),
        select_measure(read_report_pack(spark, out), col("report"), col("measure")),
    ]
    for sheet, measure_col in (
        (LEDGER_SHEET, "value_sold"),
        (SUMMARY_SHEET, "total_value_sold"),
    ):
        output_name = concat_ws("/", lit(sheet.name), "report")
        output_dfs.append(
            select_measure(
                read_top_rep_sheet(spark, out, sheet, file_format),
                output_name,
                col(measure_col),
            )
        )
    combined = reduce(lambda acc, df: acc.union(df), output_dfs)
    return combined.groupBy("output").agg(
        F.sum("rows").alias("row_count"), F.sum("figure").alias("total")
    )
