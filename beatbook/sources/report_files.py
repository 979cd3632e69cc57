"""Read and write reports as Parquet, or as CSV with a header row and lossless text escaping."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatbook.schema import to_ddl
from beatbook.session import run_concurrently
from beatbook.sources.storage import list_names, move, publishing

# Escape quotes by doubling them and preserve leading and trailing whitespace. Both override Spark's defaults.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}
FORMAT_OPTIONS = {"csv": _CSV_OPTIONS, "parquet": {}}


def _get_format_options(file_format: str) -> Mapping[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"the format is one of {', '.join(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    return FORMAT_OPTIONS[file_format]


def write_files(
    df: DataFrame,
    folder: str,
    file_format: str = "csv",
    partition_by: str | None = None,
) -> None:
    """Write `df` to a new directory with one file per partition, named in partition order."""
    df.write.options(**_get_format_options(file_format)).save(
        folder, file_format, partitionBy=partition_by
    )


def publish_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], out: str
) -> None:
    """Publish each small report as a single `<out>/<name>.csv`, preserving row order. All are published or none."""

    def write_report(staging_dir: str, name: str) -> None:
        parts_dir = f"{staging_dir}/_parts/{name}"
        write_files(reports[name].coalesce(1), parts_dir)
        (part_file,) = list_names(spark, parts_dir)
        move(spark, f"{parts_dir}/{part_file}", f"{staging_dir}/{name}.csv")

    with publishing(spark, out) as staging_dir:
        run_concurrently(
            spark, *(partial(write_report, staging_dir, name) for name in reports)
        )


def read_files(
    spark: SparkSession, path: str, columns: Mapping[str, str], file_format: str = "csv"
) -> DataFrame:
    """Read report files with the schema given by `columns`. In CSV, empty strings are read as null."""
    return spark.read.options(**_get_format_options(file_format)).load(
        path, file_format, to_ddl(columns)
    )
