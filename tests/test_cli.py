"""End-to-end CLI tests, from input files to output files. The malformed record is synthetic test data."""

import pytest

from beatbook.cli import main
from beatbook.jobs import run_all, sync
from beatbook.plans.catalog import QUERIES
from tests.support import CSV_HEADER, read_csv, rows, write_lines

RECORDS = [
    f"{n},{n}.0,Rep {n},10,0010,Shop,Soap,1,{n}00,3/10/2024 2:30,3/10/2024 2:45"
    for n in (1, 2, 3)
]


@pytest.fixture
def exports(spark, tmp_path):
    write_lines(tmp_path / "in/day.csv", CSV_HEADER, *RECORDS)
    return str(tmp_path / "in")


def test_failed_run_leaves_no_output_and_reruns_are_idempotent(
    spark, exports, tmp_path, monkeypatch, capsys
):
    write_lines(tmp_path / "in/late.csv", CSV_HEADER, RECORDS[0], "unreadable")
    output_dir = tmp_path / "out"
    command = ["run", exports, str(output_dir), "--top", "2", "--top-reps", "1"]
    with monkeypatch.context() as patcher, pytest.raises(TypeError):
        patcher.setattr(run_all, "export_rep_reports", None)
        main(command)
    assert not list(output_dir.iterdir())

    assert main(command) == 0
    report_path = output_dir / "top_10_sales_representatives_by_value_sold.csv"
    assert read_csv(report_path) == [
        ["SALES_REP_ID", "total_value_sold"],
        ["3", "300.00"],
        ["1", "200.00"],
    ]
    assert (
        f"{report_path.stat().st_size}  file:{report_path}" in capsys.readouterr().out
    )
    totals = set(rows(run_all.compute_control_totals(spark, str(output_dir))))
    assert {
        ("entries", 4, 700),
        ("quarantine", 1, None),
        ("Summary_Report/SalesRep_1_Rep_3_Report", 1, 300),
    } < totals

    assert main(command) == 0
    assert set(rows(run_all.compute_control_totals(spark, str(output_dir)))) == totals
    assert "_replaced" not in capsys.readouterr().out


def test_missing_input_exits_with_error(spark, tmp_path, capsys):
    assert main(["run", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1
    assert "nowhere" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("report-pack", "top_10_customers_by_total_value_purchased.csv"),
        ("rep-reports", "Day_wise_Transactions/report=SalesRep_3_Rep_1_Report"),
        ("ledger", "full_ledger"),
    ],
)
def test_report_commands_accept_csv_input(exports, tmp_path, command, written):
    assert main([command, exports, str(tmp_path / "out"), "--input-format", "csv"]) == 0
    assert (tmp_path / "out" / written).exists()


def test_ingested_entries_can_be_stored_and_synced(
    spark, exports, awkward_dir, tmp_path
):
    ingest_dir = str(tmp_path / "loaded")
    store_dir = str(tmp_path / "store")
    assert main(["ingest", exports, ingest_dir, "--strict"]) == 0
    assert main(["init-store", f"{ingest_dir}/entries", store_dir]) == 0
    assert (
        sync.EntryStore(spark, store_dir).read().first().checkin_time
        == "3/10/2024 2:30"
    )
    assert (
        main(
            [
                "sync",
                f"{awkward_dir}/entry_updates.parquet",
                store_dir,
                "--batch",
                "2024-04-14",
            ]
        )
        == 0
    )
    assert sync.summary_table(spark, store_dir).has("2024-04-14")


def test_stream_processes_available_data_and_prints_result(
    spark, awkward_dir, tmp_path, capsys
):
    assert (
        main(["stream", "upload-lag", f"{awkward_dir}/entry_up*", str(tmp_path)]) == 0
    )
    assert "2024-03" in capsys.readouterr().out


def test_queries_are_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        main(
            [
                "query",
                "customer_rfm_scores",
                awkward_dir,
                "--as-of",
                "2023-10-25",
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert {
        row.recency_days
        for row in spark.read.parquet(str(tmp_path / "customer_rfm_scores")).collect()
    } == {1, 2}
    assert main(["query", "rep_ranking", awkward_dir, "--as-of", "2024-01-01"]) == 1


def test_writes_requested_reports_as_parquet(spark, awkward_dir, tmp_path):
    options = [
        "--requests",
        f"{awkward_dir}/report_requests.parquet",
        "--format",
        "parquet",
    ]
    assert (
        main(
            [
                "rep-reports",
                f"{awkward_dir}/visit_entries.parquet",
                str(tmp_path),
                *options,
            ]
        )
        == 0
    )
    assert {
        row.sales_rep_id
        for row in spark.read.parquet(str(tmp_path / "Summary_Report")).collect()
    } == {-6, 1, 3}


def test_sources_with_different_time_formats_load_into_one_table(
    spark, exports, tmp_path
):
    write_lines(
        tmp_path / "abroad/day.csv", CSV_HEADER, "9,,,,,,,,,2024-10-03T02:30:00,"
    )
    options = [
        "--time-format",
        "day_first",
        "--also",
        str(tmp_path / "abroad"),
        "iso",
        "--strict",
    ]
    assert main(["ingest", exports, str(tmp_path / "out"), *options]) == 0
    entries_df = spark.read.parquet(str(tmp_path / "out/entries"))
    assert [str(row.checkin_time) for row in entries_df.collect()] == [
        "2024-10-03 02:30:00"
    ] * 4


def test_streaming_ingest_accepts_time_format(spark, exports, tmp_path, capsys):
    assert (
        main(
            [
                "stream",
                "load-entries",
                exports,
                str(tmp_path / "job"),
                "--time-format",
                "day_first",
            ]
        )
        == 0
    )
    assert "2024-10-03 02:30" in capsys.readouterr().out
    assert (
        main(
            [
                "stream",
                "upload-lag",
                exports,
                str(tmp_path / "other"),
                "--time-format",
                "iso",
            ]
        )
        == 1
    )


def test_report_pack_accepts_cleaned_entries(spark, awkward_dir, tmp_path, capsys):
    table_paths = (
        f"{awkward_dir}/{table_name}.parquet"
        for table_name in ("visit_entries", "entry_updates")
    )
    assert main(["clean", *table_paths, str(tmp_path)]) == 0
    assert "price_outlier" in capsys.readouterr().out
    assert (
        main(
            ["report-pack", str(tmp_path / "clean_entries"), str(tmp_path / "reports")]
        )
        == 0
    )
