"""Test the export jobs by reading their output with Python's CSV reader."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from beatbook.jobs import rep_reports
from beatbook.jobs.report_pack import REPORTS, export_report_pack, read_report_pack
from beatbook.plans.exports import EXPORT_FULL_LEDGER_SQL
from beatbook.sources.storage import scratch_path
from beatbook.sources.tables import read_entries, read_table
from tests.support import make_entries_df, make_entry, read_csv, rows, run_sql


def read_csv_folder(folder):
    """Return the data rows of a folder's CSV files in filename order, and the set of their headers."""
    files = [read_csv(path) for path in sorted(folder.glob("*.csv"))]
    return [record for file in files for record in file[1:]], {
        ",".join(file[0]) for file in files
    }


def list_visible_names(folder):
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith(("_", "."))
    )


def test_report_pack_writes_one_csv_per_report(spark, tmp_path):
    special_char_sku = ' a "b",\r\nc\\ '
    export_report_pack(
        make_entries_df(
            spark,
            [make_entry(sku=special_char_sku, value=123456789012), make_entry(sku="")],
        ),
        str(tmp_path),
    )
    assert list_visible_names(tmp_path) == sorted(
        f"{layout.file}.csv" for layout in REPORTS.values()
    )
    assert read_csv(tmp_path / "top_10_most_selling_skus_by_value_sold.csv") == [
        ["SKU_NAME", "Total_value_sold"],
        [special_char_sku, "123456789012.00"],
        ["", "5.00"],
    ]

    export_report_pack(make_entries_df(spark, []), str(tmp_path))
    for layout in REPORTS.values():
        assert read_csv(tmp_path / f"{layout.file}.csv") == [layout.header.split(",")]


def test_failed_export_preserves_previous_report_pack(spark, tmp_path):
    entries = make_entries_df(spark, [make_entry()])
    export_report_pack(entries, str(tmp_path))
    previous_rows = rows(read_report_pack(spark, str(tmp_path)))

    failing_column = when(col("entry_id") > 0, raise_error("disk on fire")).otherwise(1)
    with pytest.raises(Exception, match="disk on fire"):
        export_report_pack(
            entries.repartition(2).withColumn("customer_id", failing_column),
            str(tmp_path),
        )
    assert rows(read_report_pack(spark, str(tmp_path))) == previous_rows
    assert not list(tmp_path.glob("_draft*"))


@pytest.mark.parametrize("export", [export_report_pack, rep_reports.export_rep_reports])
def test_export_error_names_missing_column(spark, tmp_path, export):
    with pytest.raises(ValueError, match="checkout_time"):
        export(
            make_entries_df(spark, [make_entry()]).drop("checkout_time"), str(tmp_path)
        )


def test_full_ledger_is_sorted_across_files(scattered, awkward_dir, tmp_path):
    rep_reports.export_full_ledger(read_entries(scattered, awkward_dir), str(tmp_path))
    records, headers = read_csv_folder(tmp_path / "full_ledger")
    expected = sorted(run_sql(awkward_dir, EXPORT_FULL_LEDGER_SQL)[1])
    assert len(list_visible_names(tmp_path / "full_ledger")) > 1
    assert headers == {"SALES_REP_ID," + rep_reports.LEDGER_SHEET.header}
    assert [record[:4] for record in records] == [
        [str(r), str(d), str(i), sku or ""] for r, d, i, sku, *_ in expected
    ]


def test_report_partitions_are_sorted_and_match_manifest(
    scattered, awkward_dir, tmp_path
):
    rep_reports.export_rep_reports(read_entries(scattered, awkward_dir), str(tmp_path))
    expected = []
    for sheet in rep_reports.SHEETS:
        for folder in (tmp_path / sheet.name).glob("report=*"):
            records, headers = read_csv_folder(folder)
            sort_keys = [
                (day, int(field) if sheet is rep_reports.LEDGER_SHEET else 0)
                for day, field, *_ in records
            ]
            assert headers == {sheet.header} and sort_keys == sorted(set(sort_keys))
            sizes = [path.stat().st_size for path in folder.glob("*.csv")]
            report = unquote(folder.name.removeprefix("report="))
            expected.append((sheet.name, report, len(records), len(sizes), sum(sizes)))
    assert len(expected) == 6
    assert sorted(
        rows(rep_reports.build_export_manifest(scattered, str(tmp_path)))
    ) == sorted(expected)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_rep_reports_handle_special_names_and_overwrite_on_rerun(
    spark, tmp_path, file_format
):
    names = ["../a b", "50%=x:*?\n\0", "😀" * 3000]
    entries = make_entries_df(
        spark,
        [make_entry(n, value=9 - n, sales_rep=name) for n, name in enumerate(names)],
    )

    def read_report_titles():
        return sorted(
            row.report
            for row in rep_reports.read_rep_reports(
                spark, str(tmp_path), file_format
            ).collect()
        )

    assert rep_reports.export_rep_reports(
        entries, str(tmp_path), file_format=file_format
    ) == (3, 3, 1)
    assert read_report_titles() == [
        "SalesRep_1_.._a_b_Report",
        f"SalesRep_2_{names[1]}_Report",
        f"SalesRep_3_{names[2]}_Report",
    ]
    rep_reports.export_rep_reports(
        make_entries_df(spark, [make_entry(4)]), str(tmp_path), file_format=file_format
    )
    assert read_report_titles() == ["SalesRep_1_Rep_4_Report"]
    assert list_visible_names(tmp_path / "Summary_Report") == [
        "report=SalesRep_1_Rep_4_Report"
    ]


def test_writes_one_sorted_partition_per_requested_rep(
    scattered, awkward_dir, tmp_path
):
    requests = read_table(scattered, awkward_dir, "report_requests")
    rep_reports.export_requested_rep_reports(
        read_entries(scattered, awkward_dir), requests, str(tmp_path)
    )
    for sheet in rep_reports.SHEETS:
        assert list_visible_names(tmp_path / sheet.name) == [
            "sales_rep_id=-6",
            "sales_rep_id=1",
            "sales_rep_id=3",
        ]
    records, _ = read_csv_folder(tmp_path / "Day_wise_Transactions/sales_rep_id=1")
    expected = sorted(run_sql(awkward_dir, EXPORT_FULL_LEDGER_SQL)[1])
    assert [record[:2] for record in records] == [
        [str(day), str(i)] for rep, day, i, *_ in expected if rep == 1
    ]


def test_partition_names_are_truncated_only_above_filesystem_limit(
    spark, tmp_path, caplog
):
    names = ["Maria de los Angeles Fernandez de Cordoba y Alvarez", "é" * 115, "?" * 77]
    entries = make_entries_df(
        spark,
        [make_entry(n, value=9 - n, sales_rep=name) for n, name in enumerate(names)],
    )
    rep_reports.export_rep_reports(entries, str(tmp_path))
    titles = [
        f"SalesRep_{rank}_{name.replace(' ', '_')}_Report"
        for rank, name in enumerate(names, 1)
    ]
    folders = [
        unquote(name).removeprefix("report=")
        for name in list_visible_names(tmp_path / "Summary_Report")
    ]
    assert folders == [*titles[:2], titles[2][:62]] and "1 titles" in caplog.text
    assert (
        sorted(
            {
                row.report
                for row in rep_reports.build_export_manifest(
                    spark, str(tmp_path)
                ).collect()
            }
        )
        == titles
    )


def test_report_pack_cleans_up_scratch_tables(spark, tmp_path):
    scratch_dir = Path(urlparse(scratch_path(spark, "unused")).path).parent
    paths_before = set(scratch_dir.iterdir())
    export_report_pack(make_entries_df(spark, [make_entry()]), str(tmp_path))
    assert set(scratch_dir.iterdir()) == paths_before
