"""Tests that jobs limit their table scans and that sharing a scan does not change results."""

from collections import Counter
from datetime import datetime

from beatbook.jobs import cleaning, sync
from beatbook.operators.directories import (
    rep_directory,
    sku_spelling_groups,
    aggregate_by_names,
)
from beatbook.operators.identity import customer_identity_groups
from beatbook.schema import UPDATE_SCHEMA
from beatbook.sources.storage import materialize
from beatbook.sources.tables import read_entries
from tests.support import make_entries_df, make_entry, finished_stages, make_df, rows


def count_scanned_rows(stages):
    return sum(stage.inputRecords() for stage in stages)


def make_updates_df(spark, *updates):
    """Build an updates DataFrame from (entry_id, update_id, is_void) tuples."""
    defaults = make_entry() | dict.fromkeys(
        ("edited_at", "received_at"), datetime(2024, 4, 1)
    )
    return make_df(
        spark,
        [
            defaults | dict(zip(("entry_id", "update_id", "is_void"), row))
            for row in updates
        ],
        UPDATE_SCHEMA,
    )


def test_cleaning_scans_entries_at_most_eight_times(spark, tmp_path):
    sales = [make_entry(checkout=f"3/4/{2024 + n} 9:00") for n in range(998)]
    # Include a duplicate and an outlier; without both, Spark would skip some of the scans.
    entries = materialize(
        make_entries_df(spark, [*sales, sales[0], make_entry(value=500)])
    )
    with finished_stages(spark) as stages:
        cleaning.build_clean_entries(
            entries, make_df(spark, [], UPDATE_SCHEMA), str(tmp_path)
        )
    assert 1000 < count_scanned_rows(stages) < 9 * 1000


def test_preaggregated_entries_produce_same_directories(spark, awkward_dir):
    entries = read_entries(spark, awkward_dir)
    aggregated = materialize(aggregate_by_names(entries))
    for build_directory in (rep_directory, sku_spelling_groups):
        assert Counter(rows(build_directory(aggregated, tallied=True))) == Counter(
            rows(build_directory(entries))
        )
    assert Counter(rows(customer_identity_groups(aggregated))) == Counter(
        rows(customer_identity_groups(entries))
    )


def test_cleaning_flags_all_rows_sharing_an_id_but_not_null_ids(spark, tmp_path):
    checkin_time = datetime(2024, 3, 4, 9)
    dirty_entry = make_entry(customer=20, sku="SOAP", sales_rep="")
    cases = [
        (n, make_entry(customer=n), ("clean", "Rep 1", "Soap", checkin_time))
        for n in range(1, 9)
    ]
    cases += [
        (
            9,
            make_entry(customer=1, checkin="03/04/2024 09:00"),
            ("clean", "Rep 1", "Soap", checkin_time),
        ),
        (10, dirty_entry, ("clean", "Rep 1", "Soap", checkin_time)),
        *[(11, dirty_entry, ("copy", "", "SOAP", checkin_time))] * 2,
        (
            11,
            make_entry(sku="soap", value=900),
            ("copy", "Rep 1", "soap", checkin_time),
        ),
        *[
            (
                12,
                make_entry(sku="SOAP", value=500, sales_rep=None),
                ("price_outlier", "Rep 1", "Soap", checkin_time),
            )
        ]
        * 2,
        (12, make_entry(checkin="soon"), ("price_outlier", "Rep 1", "Soap", None)),
        (13, {}, ("clean", None, None, None)),
        (None, dirty_entry, ("clean", "Rep 1", "Soap", checkin_time)),
        (None, make_entry(value=700), ("clean", "Rep 1", "Soap", checkin_time)),
    ]
    entries = make_entries_df(
        spark, [row | {"entry_id": entry_id} for entry_id, row, _ in cases]
    )
    cleaning.build_clean_entries(
        entries, make_df(spark, [], UPDATE_SCHEMA), str(tmp_path)
    )
    entries_with_status = cleaning.read_entries_with_status(spark, str(tmp_path))
    actual = rows(
        entries_with_status.select(
            "entry_id", "status", "sales_rep", "sku_name", "checkin_time"
        )
    )
    assert Counter(actual) == Counter(
        (entry_id, *expected) for entry_id, _, expected in cases
    )


def test_first_update_batch_is_scanned_once(spark, tmp_path):
    store = sync.EntryStore(spark, str(tmp_path))
    store.load(make_entries_df(spark, [make_entry()] * 100))
    updates = materialize(
        make_updates_df(spark, *((n, n, False) for n in range(90, 110)))
    )
    with finished_stages(spark) as stages:
        store.apply(updates, "one")
    assert count_scanned_rows(stages) == 20


def test_stale_updates_are_ignored_across_compaction_with_duplicate_and_null_ids(
    spark, tmp_path
):
    store = sync.EntryStore(spark, str(tmp_path))
    store.load(
        make_entries_df(
            spark,
            [make_entry(entry_id=entry_id) for entry_id in (1, 1, 2, 3, 3, 4, None)],
        )
    )
    store.apply(
        make_updates_df(
            spark, (1, 20, False), (1, 20, False), (2, 21, True), (None, 22, False)
        ),
        "created_1",
    )
    store.apply(
        make_updates_df(
            spark, (1, 10, True), (2, 11, False), (4, 12, False), (None, 13, False)
        ),
        "late",
    )
    store.table.compact(force=True)
    store.apply(make_updates_df(spark), "empty")
    store.apply(
        make_updates_df(spark, (2, 1, False), (4, 2, True), (5, 3, False)), "later"
    )
    actual = rows(store.read().select("entry_id", "update_id"))
    assert Counter(actual) == Counter(
        [(1, 20), (3, None), (3, None), (4, 12), (5, 3), (None, 13)]
    )
