"""Test ingestion of CSV exports. The invalid lines are synthetic."""

import gzip
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import lit

from beatbook.jobs.ingest import (
    InvalidExportError,
    ingest,
    load_entries,
    read_loaded_entries,
    read_quarantine,
)
from beatbook.operators.csv_records import validate_entry_files
from beatbook.operators.entries import with_timestamps
from beatbook.plans.loading import INGEST_ENTRY_FILES_SQL, REJECTED_RECORDS
from beatbook.schema import ENTRY, TABLE_SCHEMAS
from beatbook.sources.csv_exports import restore_exports, restored_file_id
from beatbook.sources.tables import conform_entries, read_table
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    make_entries_df,
    make_entry,
    make_df,
    rows,
    run_sql,
    settings,
    write_lines,
    written_plans,
)

VALID_LINE = '1,7.0, Ana ,10,0010,"","Gel, 5"" tube",2.0005,2.005,3/10/2024 2:30,'
EXPECTED_FIELDS = (
    1,
    7,
    " Ana ",
    10,
    "0010",
    None,
    'Gel, 5" tube',
    Decimal("2.001"),
    Decimal("2.01"),
)
EXPECTED_TIMES = (datetime(2024, 3, 10, 2, 30), None)

INVALID_LINES = {
    VALID_LINE + ",": ("bad_shape", "more fields than the header"),
    " ": ("bad_shape", "fewer fields than the header"),
    VALID_LINE + '"': ("bad_shape", "stray or unclosed quote"),
    VALID_LINE.replace("7.0", "7.5"): ("bad_number", "sales_rep_id"),
    CSV_HEADER: ("bad_number", "entry_id"),
    VALID_LINE + "3/10/2024 3:00:10": ("bad_time", "checkout_time"),
}


def test_every_record_is_accepted_or_quarantined(spark, tmp_path):
    write_lines(
        tmp_path / "in/a.csv", CSV_HEADER, VALID_LINE, "", *INVALID_LINES, VALID_LINE
    )
    write_lines(
        tmp_path / "in/deeper/b c.csv",
        "﻿note," + CSV_HEADER.lower(),
        "x," + VALID_LINE,
        end="\r\n",
    )
    write_lines(
        tmp_path / "in/short.csv", CSV_HEADER.replace("UNIT_SOLD", "UNITS"), VALID_LINE
    )
    write_lines(tmp_path / "in/only_header.csv", CSV_HEADER)
    (tmp_path / "in/packed.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n{VALID_LINE}".encode())
    )
    output_dir = str(tmp_path / "out")

    assert (
        rows(ingest(spark, str(tmp_path / "in"), output_dir).select(*ENTRY))
        == [EXPECTED_FIELDS + EXPECTED_TIMES] * 4
    )
    quarantined = [
        (file.rsplit("/", 1)[1], *rest)
        for file, *rest in rows(read_quarantine(spark, output_dir))
    ]
    expected = [("a.csv", line, *error) for line, error in INVALID_LINES.items()]
    assert_same_rows(
        quarantined,
        [*expected, ("short.csv", VALID_LINE, "missing_columns", "unit_sold")],
    )


def test_ingest_matches_reference_across_part_files_and_input_splits(
    scattered, awkward_dir, tmp_path
):
    input_dir = str(tmp_path / "exports")
    output_dir = str(tmp_path / "out")
    restore_exports(
        read_table(scattered, awkward_dir, "entry_csv_lines"),
        input_dir,
        lines_per_file=100,
    )
    with settings(scattered, {"spark.sql.files.maxPartitionBytes": "2000"}):
        entries = ingest(scattered, input_dir, output_dir)
    assert_same_rows(
        rows(entries.select(restored_file_id(), *ENTRY)),
        run_sql(awkward_dir, INGEST_ENTRY_FILES_SQL)[1],
    )
    quarantine = read_quarantine(scattered, output_dir).select(
        restored_file_id(), "line_text", "reason"
    )
    assert_same_rows(rows(quarantine), run_sql(awkward_dir, REJECTED_RECORDS)[1])


def test_rerun_overwrites_output_and_strict_failure_preserves_it(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_lines(tmp_path / "in/a.csv", CSV_HEADER, VALID_LINE)
    ingest(spark, input_dir, output_dir, strict=True)
    assert ingest(spark, input_dir, output_dir).count() == 1

    write_lines(
        tmp_path / "in/b.csv",
        CSV_HEADER,
        VALID_LINE,
        VALID_LINE.replace("2.0005", "two"),
    )
    with pytest.raises(
        InvalidExportError, match=r"b\.csv: bad_number \(unit_sold\) in .*two"
    ):
        ingest(spark, input_dir, output_dir, strict=True)
    assert read_loaded_entries(spark, output_dir).count() == 1


def test_missing_column_is_reported_for_header_only_file(spark, tmp_path):
    write_lines(tmp_path / "a.csv", CSV_HEADER.removeprefix("ENTRY_ID,"))
    with pytest.raises(InvalidExportError, match=r"missing_columns \(entry_id\)"):
        load_entries(spark, str(tmp_path / "a.csv"), "csv")


@pytest.mark.parametrize("input_format", ["csv", "parquet"])
def test_missing_path_raises(spark, tmp_path, input_format):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_entries(spark, str(tmp_path / "nowhere"), input_format)


def test_table_columns_are_resolved_by_name(spark):
    entries = make_entries_df(spark, [make_entry()])
    reordered_df = entries.selectExpr(
        "1 as extra", *(f"{name} as {name.upper()}" for name in reversed(ENTRY))
    )
    reordered_df.createOrReplaceTempView("shuffled_entries")
    assert rows(load_entries(spark, "shuffled_entries", "table")) == rows(entries)

    reordered_df.drop("SKU_NAME").createOrReplaceTempView("shuffled_entries")
    with pytest.raises(ValueError, match="sku_name"):
        load_entries(spark, "shuffled_entries", "table")


@pytest.mark.parametrize("kind", ["string", "double"])
def test_ids_stored_as_floats_must_be_integral(spark, kind):
    def conform_with_rep_id(rep_id):
        return conform_entries(
            make_entries_df(spark, [make_entry()]).withColumn(
                "sales_rep_id", lit(rep_id).cast(kind)
            )
        )

    assert conform_with_rep_id(7.0).first().sales_rep_id == 7
    with pytest.raises(
        SparkRuntimeException, match="sales_rep_id is not a bigint: 7.5"
    ):
        conform_with_rep_id(7.5).collect()


def test_validation_and_strict_ingest_accept_byte_order_mark(spark, tmp_path):
    archive = make_df(
        spark,
        [(1, 0, "\ufeff" + CSV_HEADER), (1, 1, VALID_LINE)],
        TABLE_SCHEMAS["entry_csv_lines"],
    )
    restore_exports(archive, str(tmp_path / "in"))
    assert rows(validate_entry_files(archive)) == [(1, "", 1, 0, 0, 0, True)]
    assert (
        ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"), strict=True).count()
        == 1
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_entries_are_written_once_without_shuffling_by_file(
    spark, tmp_path, broadcast_limit
):
    write_lines(tmp_path / "in/a.csv", CSV_HEADER, VALID_LINE)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), written_plans(spark) as plans:
        assert ingest(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 1
    (plan,) = (plan for plan in plans if "customer_name#" in plan)
    (join,) = (line for line in plan.splitlines() if "Join " in line)
    assert "stretch#" in join and ("BroadcastHashJoin" in join) == (
        broadcast_limit != "-1"
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("time_format", "expected"),
    [
        (
            "month_first",
            {
                "5/4/2024 9:05": datetime(2024, 5, 4, 9, 5),
                "4/15/2024 9:05": datetime(2024, 4, 15, 9, 5),
            },
        ),
        (
            "day_first",
            {
                "5/4/2024 9:05": datetime(2024, 4, 5, 9, 5),
                "15/04/2024 09:05": datetime(2024, 4, 15, 9, 5),
            },
        ),
        ("iso", {"2024-03-10T02:30:59": datetime(2024, 3, 10, 2, 30, 59)}),
    ],
)
def test_timestamps_are_parsed_only_in_declared_format(
    spark, tmp_path, time_format, expected
):
    texts = [
        "5/4/2024 9:05",
        "4/15/2024 9:05",
        "15/04/2024 09:05",
        "30/2/2024 9:05",
        "2024-03-10T02:30:59",
    ]
    texts += [
        "2024-3-10T02:30:00",
        "2024-03-10T02:30",
        "2024-03-10T02:30:00Z",
        "2024-03-10T24:00:00",
    ]
    write_lines(
        tmp_path / "in/a.csv",
        CSV_HEADER,
        *(f"{n},,,,,,,,,{text}," for n, text in enumerate(texts)),
    )
    ingested_df = ingest(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), time_format=time_format
    )
    assert {
        texts[row.entry_id]: row.checkin_time for row in ingested_df.collect()
    } == expected
    assert read_quarantine(spark, str(tmp_path / "out")).count() == len(texts) - len(
        expected
    )

    conformed_df = with_timestamps(
        conform_entries(
            make_entries_df(spark, [make_entry(checkin=text) for text in texts]),
            time_format,
        )
    )
    assert [row.checkin_time for row in conformed_df.collect()] == [
        expected.get(text) for text in texts
    ]
