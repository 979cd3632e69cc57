"""Tests for shuffle volume when tables are too large to broadcast."""

from collections import Counter
from datetime import datetime
from random import Random

import pytest

from beatbook.jobs import cleaning, sync
from beatbook.operators import overview, skew
from beatbook.operators.daily import rep_daily_summary
from beatbook.plans import field_force
from beatbook.schema import UPDATE_SCHEMA
from tests.support import (
    assert_same_rows,
    make_entries_df,
    make_entry,
    make_df,
    rows,
    run_sql,
    count_shuffled_rows,
    collect_shuffle_metrics,
    write_tables,
    written_shuffles,
)


@pytest.fixture
def short_broadcasts(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)


def update(update_id, entry_id, is_void=False, **overrides):
    timestamps = dict.fromkeys(("edited_at", "received_at"), datetime(2024, 4, 1))
    return (
        make_entry(**overrides)
        | timestamps
        | {"update_id": update_id, "entry_id": entry_id, "is_void": is_void}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_is_exact_with_saturated_filter(scattered, short_broadcasts, how):
    left = scattered.range(3000).selectExpr("id", "nullif(id % 2000, 7) as key")
    right = scattered.range(500).selectExpr(
        "int(nullif(id % 450 * 5, 10)) as key", "id as note"
    )
    actual, expected = (
        Counter(rows(join(left, right, ["key"], how)))
        for join in (skew.sparse_join, skew.join_on)
    )
    assert actual == expected


def test_cleaning_shuffles_only_potentially_affected_entries(
    scattered, short_broadcasts, tmp_path
):
    entries = [
        make_entry(
            customer=n, customer_code=f"{n % 595}", value=500 if 20 <= n < 25 else 5
        )
        for n in range(600)
    ]
    updates = make_df(
        scattered,
        [update(n, n, n > 55, customer=1000 + n) for n in range(50, 60)],
        UPDATE_SCHEMA,
    )
    with written_shuffles(scattered, "checkout_time") as shuffled_row_counts:
        cleaning.build_clean_entries(
            make_entries_df(scattered, entries + entries[100:106]),
            updates,
            str(tmp_path),
        )
    entries_with_status = cleaning.read_entries_with_status(
        scattered, str(tmp_path)
    ).collect()
    assert Counter(row.status for row in entries_with_status) == {
        "clean": 591,
        "copy": 6,
        "price_outlier": 5,
    }
    assert sorted(
        row.customer_id for row in entries_with_status if 595 < row.entry_id <= 600
    ) == [0, 1, 2, 3, 4]
    assert 0 < sum(shuffled_row_counts) < len(entries) / 4


def test_store_read_shuffles_only_potentially_updated_entries(
    scattered, short_broadcasts, tmp_path
):
    store = sync.EntryStore(scattered, str(tmp_path))
    store.load(make_entries_df(scattered, [make_entry()] * 600))
    store.apply(
        make_df(
            scattered, [update(n, n, n == 598) for n in range(596, 604)], UPDATE_SCHEMA
        ),
        "one",
    )
    store.apply(make_df(scattered, [update(700, 597)], UPDATE_SCHEMA), "two")
    applied_update_ids = {596: 596, 597: 700} | {n: n for n in range(599, 604)}
    entries = store.read()
    assert sorted(rows(entries.select("entry_id", "update_id"))) == [
        *(dict.fromkeys(range(1, 596)) | applied_update_ids).items()
    ]
    assert 0 < count_shuffled_rows(entries, "sku_name") < 30


@pytest.mark.parametrize(
    ("grain", "visits", "busy"), [("visit", 2, 0), ("visit", 2, 90), ("entry", 4, 90)]
)
def test_summary_limits_rows_per_task_without_repartitioning_skewed_day(
    scattered, monkeypatch, grain, visits, busy
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20, raising=False)
    entries = [
        make_entry(
            rep=n // 4, customer=n % 2, sku=f"sku {n % 4}", checkout="3/4/2024 9:10"
        )
        for n in range(400)
    ]
    entries += [make_entry(rep=100, customer=n) for n in range(busy)]
    summary = rep_daily_summary(make_entries_df(scattered, entries), grain=grain)
    expected = [(rep, 4, 20, 4, 2, visits, 100, 10 * visits) for rep in range(100)]
    expected += [(100, busy, 5 * busy, 1, busy, busy, 100, 0)] if busy else []
    assert sorted((rep, *metrics) for rep, _, *metrics in rows(summary)) == expected
    entry_shuffles = [
        (row_count, row_count / task_count <= 20)
        for columns, row_count, task_count in collect_shuffle_metrics(summary)
        if "unit_sold" in columns
    ]
    assert entry_shuffles == [(400, True)]


def test_cube_shuffles_customer_level_rows_once(scattered):
    entries = [make_entry(customer=n // 2, sku=f"sku {n % 2}") for n in range(2000)]
    cube = overview.sales_cube(make_entries_df(scattered, entries))
    assert (
        sum(
            row_count >= len(entries) / 2
            for _, row_count, _ in collect_shuffle_metrics(cube)
        )
        == 1
    )


def test_cube_limits_rows_per_task_with_skewed_customer(scattered, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 400)
    entries = [make_entry(customer=n) for n in range(1000)] + [
        make_entry(customer=7),
        make_entry(customer=None),
    ] * 500
    cube = overview.sales_cube(make_entries_df(scattered, entries))
    assert {(row.entries, row.customers) for row in cube.collect()} == {(2000, 1000)}
    entry_shuffles = [
        (row_count, row_count / task_count <= 100)
        for columns, row_count, task_count in collect_shuffle_metrics(cube)
        if "quantity" in columns
    ]
    assert entry_shuffles == [(999, True)]


@pytest.mark.parametrize("rows_per_task", [20, 100, 500, 10_000])
def test_cube_is_exact_across_skew_thresholds(
    scattered, short_broadcasts, monkeypatch, tmp_path, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    choices = {
        "entry_id": [None, *range(40)],
        "rep": [None, 1, 2],
        "customer": [None] * 5 + [0] * 12 + [*range(1, 20)],
        "sku": [None, "", "Soap", "soap"],
        "units": [None, -1, 2.5],
        "value": [None, None, 0, 7],
        "checkin": [None, "soon", "3/4/2024 9:00", "4/4/2024 9:00"],
    }
    rng = Random(5)
    entries = [
        make_entry(**{name: rng.choice(values) for name, values in choices.items()})
        for _ in range(90)
    ]
    data_dir = write_tables(tmp_path, visit_entries=[*entries, *entries[:10], {}])
    assert_same_rows(
        rows(field_force.sales_cube(scattered, data_dir)),
        run_sql(data_dir, field_force.SALES_CUBE_SQL)[1],
    )
