"""Small test cases with hand-calculated expected results. Names and malformed lines are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.jobs import cleaning
from beatbook.operators import (
    beats,
    customers,
    daily,
    directories,
    overview,
    quality,
    reps,
    returns,
    skus,
    trade,
)
from beatbook.operators.csv_records import validate_entry_files
from beatbook.operators.updates import restated_monthly_totals
from beatbook.operators.visits import conversion_by_weekday_hour
from beatbook.schema import TABLE_SCHEMAS, UPDATE_SCHEMA
from beatbook.streaming.leaderboards import LeaderboardJob
from beatbook.streaming.upload_lag import UploadLagJob
from tests.support import CSV_HEADER, make_entries_df, make_entry, make_df, rows

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
NOON = datetime(2024, 4, 2, 12)


def make_entry_on(day, time_of_day="9:00", **fields):
    """Build an entry with a check-in on the given month/day in 2024."""
    return make_entry(checkin=f"{day}/2024 {time_of_day}", **fields)


def update(update_id, entry_id, fields=None, **overrides):
    """Build an update that upserts an entry, or voids it if no fields are given. edited_at increases with update_id."""
    timestamps = {"edited_at": NOON + timedelta(seconds=update_id), "received_at": NOON}
    return (
        {"update_id": update_id, "entry_id": entry_id, "is_void": not fields}
        | timestamps
        | (fields or {})
        | overrides
    )


def assert_rows(df, *expected):
    actual = rows(normalize_numeric_types(df))
    assert len(actual) == len(expected) and set(actual) == set(expected)


@pytest.fixture
def given(spark):
    return lambda *entries: make_entries_df(spark, entries)


def test_invalid_records_are_counted_by_first_validation_error(spark):
    valid_line = "1,7.0,,,,,,1,2,3/4/2024 9:05,"
    files = {
        1: [CSV_HEADER, valid_line, "", valid_line],
        2: [
            CSV_HEADER,
            valid_line + ",x",
            valid_line.replace("7.0", "7.5") + "soon",
            valid_line + "soon",
            valid_line + "2/30/2024 9:05",
        ],
        3: [CSV_HEADER.replace("UNIT_SOLD", "x").replace("ENTRY_ID", "y"), valid_line],
    }
    lines = [
        (file_id, line_number, line)
        for file_id, lines in files.items()
        for line_number, line in enumerate(lines)
    ]
    assert_rows(
        validate_entry_files(make_df(spark, lines, TABLE_SCHEMAS["entry_csv_lines"])),
        (1, "", 2, 0, 0, 0, True),
        (2, "", 4, 1, 1, 2, False),
        (3, "entry_id,unit_sold", 1, None, None, None, False),
    )


def test_only_changed_months_are_restated(spark, given):
    entries = given(
        make_entry_on("1/5", value=10),
        make_entry_on("1/6", value=20),
        make_entry_on("2/5", value=30),
        make_entry_on("3/5", value=40),
    )
    updates = [
        update(1, 1, make_entry_on("1/5", value=99)),
        update(2, 1, make_entry_on("1/5", rep=2, value=11)),
        update(3, 3),
    ]
    updates += [update(4, 4, make_entry_on("3/9", value=40)), update(5, 77)]
    assert_rows(
        restated_monthly_totals(entries, make_df(spark, updates, UPDATE_SCHEMA)),
        (1, JANUARY, 2, 1, 30, 20, -10),
        (2, JANUARY, 0, 1, 0, 11, 11),
        (1, FEBRUARY, 1, 0, 30, 0, -30),
    )


def test_quality_audit_counts_issues_by_type(given):
    entries = given(
        make_entry_on("3/4", checkout="3/4/2024 8:59", sales_rep=" ", customer=None),
        make_entry_on("3/4", checkout="3/5/2024 0:00", units=-1),
        make_entry(checkin="soon", sku=None),
        make_entry(
            rep=None, checkin=None, sku=None, units=None, value=None, sales_rep="\t"
        ),
    )
    audit = quality.entry_quality_audit(entries)
    assert_rows(
        audit, (1, 3, 1, 1, 0, 1, 1, 1, 1, 1, 1), (None, 1, 0, 0, 1, 1, *[0] * 5)
    )


def test_reconciliation_splits_daily_value_into_listed_negative_and_unlisted(given):
    excluded_entries = [
        make_entry(units=-1, value=-3),
        make_entry(sku=None, value=4),
        make_entry(value=0),
    ]
    entries = given(make_entry(value=10), make_entry(value=None), *excluded_entries)
    assert_rows(
        daily.ledger_summary_reconciliation(entries),
        (1, date(2024, 3, 4), 11, 10, -3, 4, 3),
    )


def test_rep_directory_marks_latest_name_as_current(given):
    name_history = [
        ("1/5", 1, "Ana"),
        ("1/6", 1, "Ana"),
        ("2/5", 1, "Ana Lee"),
        ("3/5", 1, " "),
        ("1/7", 2, "Ana"),
    ]
    assert_rows(
        directories.rep_directory(
            given(
                *(
                    make_entry_on(day, rep=rep, sales_rep=name)
                    for day, rep, name in name_history
                )
            )
        ),
        (1, "Ana", 2, datetime(2024, 1, 5, 9), datetime(2024, 1, 6, 9), 2, 2, False),
        (1, "Ana Lee", 1, datetime(2024, 2, 5, 9), datetime(2024, 2, 5, 9), 2, 1, True),
        (2, "Ana", 1, datetime(2024, 1, 7, 9), datetime(2024, 1, 7, 9), 1, 2, True),
    )


def test_customer_directory_selects_main_rep_by_visits_not_entries(given):
    entries = [make_entry_on("1/5", customer_code="007", customer_name="Old")] * 3
    entries += [
        make_entry_on("2/5", rep=2, customer_name="New"),
        make_entry_on("3/5", rep=2, customer_name=" "),
    ]
    directory = directories.customer_directory(given(*entries))
    assert_rows(
        directory, (10, "007", "New", 3, 2, date(2024, 1, 5), date(2024, 3, 5), 25)
    )


def test_most_frequent_sku_spelling_is_preferred(given):
    names = ["Fig Jam", "Fig Jam", "FIG  JAM ", "\t"]
    assert_rows(
        directories.sku_spelling_groups(
            given(*(make_entry(sku=name) for name in names))
        ),
        ("Fig Jam", "fig jam", "Fig Jam", 2, 2, 15),
        ("FIG  JAM ", "fig jam", "Fig Jam", 1, 2, 15),
    )


def test_cube_distinguishes_nulls_from_subtotals(given):
    cube = overview.sales_cube(
        given(
            make_entry(),
            make_entry(customer=11, units=2),
            make_entry(sku=None, units=None, value=None),
        )
    )
    by_sku = [
        (False, None, 3, 3, 10, 2),
        (True, "Soap", 2, 3, 10, 2),
        (True, None, 1, None, None, 1),
    ]
    expected = [
        (month is not None, rep is not None, is_grouped_by_sku, month, rep, *values)
        for month in (MARCH, None)
        for rep in (1, None)
        for is_grouped_by_sku, *values in by_sku
    ]
    assert_rows(cube, *expected)


def test_rank_change_compares_only_consecutive_months(given):
    sales = [
        ("1/5", 1, 30),
        ("1/5", 2, 10),
        ("2/5", 1, 10),
        ("2/5", 2, 20),
        ("2/5", 3, 10),
        ("4/5", 1, -5),
    ]
    assert_rows(
        reps.monthly_rep_leaderboard(
            given(
                *(make_entry_on(day, rep=rep, value=value) for day, rep, value in sales)
            )
        ),
        (JANUARY, 1, 30, 1, 0.75, None, None),
        (JANUARY, 2, 10, 2, 0.25, None, None),
        (FEBRUARY, 2, 20, 1, 0.5, 2, 1),
        (FEBRUARY, 1, 10, 2, 0.25, 1, -1),
        (FEBRUARY, 3, 10, 3, 0.25, None, None),
        (APRIL, 1, -5, 1, None, None, None),
    )


def test_sku_share_is_relative_to_rep_total_value(given):
    entries = [
        make_entry(sku="b", value=12),
        make_entry(sku="b", customer=11, units=-1, value=-2),
    ]
    entries += [make_entry(sku="c"), make_entry(sku="a")]
    assert_rows(
        reps.top_skus_per_rep(given(*entries), n=2),
        (1, 1, "b", 10, 0, 1, 0.5),
        (1, 2, "a", 5, 1, 1, 0.25),
    )


def test_rolling_windows_use_calendar_days(given):
    assert_rows(
        reps.rep_rolling_value(
            given(
                make_entry_on("1/26", value=1),
                make_entry_on("2/1", value=2),
                make_entry_on("2/2", value=6),
                make_entry_on("2/23", value=1),
            )
        ),
        (1, date(2024, 1, 26), 1, 1, 1, 1, 1, 1),
        (1, date(2024, 2, 1), 2, 3, 3, 2, 1.5, 2),
        (1, date(2024, 2, 2), 6, 8, 9, 3, 3, 8),
        (1, date(2024, 2, 23), 1, 1, 9, 3, 3, 9),
    )


def test_scorecard_and_hourly_conversion_count_each_visit_once(given):
    half_hour_visit = make_entry_on("3/4", checkout="3/4/2024 9:30")
    no_sale_visit = make_entry_on(
        "3/4", "9:45", customer=11, checkout="3/4/2024 9:00", value=None
    )
    entries = given(
        half_hour_visit,
        half_hour_visit,
        no_sale_visit,
        make_entry_on("3/10", "2:30", value=-4),
        make_entry_on("3/11", value=None),
    )
    assert_rows(
        reps.rep_monthly_scorecard(entries), (1, MARCH, 3, 4, 2, 1, 0.25, 6, 30, 6, 12)
    )
    assert_rows(
        conversion_by_weekday_hour(entries),
        (1, 9, 3, 1, 1 / 3, 10, 30),
        (7, 2, 1, 0, 0, -4, None),
    )


def test_returning_customers_are_counted_after_inactive_month(given):
    visits = [
        ("1/5", 1, 5),
        ("1/6", 2, 5),
        ("2/5", 1, 5),
        ("2/5", 3, None),
        ("3/5", 2, 5),
        ("3/6", 3, 7),
    ]
    entries = given(
        *(
            make_entry_on(day, customer=customer, value=value)
            for day, customer, value in visits
        )
    )
    assert_rows(
        beats.rep_monthly_coverage(entries),
        (1, JANUARY, 0, 0, 2, None),
        (1, FEBRUARY, 2, 1, 1, 0.5),
        (1, MARCH, 3, 2, 0, 2 / 3),
    )
    assert_rows(
        customers.customer_cohort_retention(entries),
        (JANUARY, 0, 2, 2, 1, 10),
        (JANUARY, 1, 2, 1, 0.5, 5),
        (JANUARY, 2, 2, 1, 0.5, 5),
        (MARCH, 0, 1, 1, 1, 7),
    )
    assert_rows(
        skus.sku_monthly_reach(entries),
        ("Soap", JANUARY, 2, 2, 0, 2, 1),
        ("Soap", FEBRUARY, 1, 0, 1, 2, 0.5),
        ("Soap", MARCH, 2, 1, 0, 2, 1),
    )


def test_customer_is_overdue_after_twice_the_median_gap(given):
    overdue_entries = [make_entry_on(day) for day in ("3/1", "3/2", "3/8")] + [
        make_entry_on("3/15", rep=2),
        make_entry_on("3/20", value=None),
        make_entry_on("4/1"),
    ]
    boundary_entries = [
        make_entry_on(day, customer=11) for day in ("3/2", "3/8", "3/14", "3/20")
    ]
    assert_rows(
        customers.overdue_customers(given(*overdue_entries, *boundary_entries), APRIL),
        (10, 4, 6, date(2024, 3, 15), 17, 2, 1),
    )


def test_rfm_scores_count_only_strictly_lower_ranked_customers(given):
    purchases = [
        ("3/31", 1, 1),
        ("3/30", 1, 1),
        ("3/31", 2, 9),
        ("3/1", 3, 2),
        ("4/1", 3, 99),
    ]
    entries = given(
        *(
            make_entry_on(day, customer=customer, value=value)
            for day, customer, value in purchases
        )
    )
    assert_rows(
        customers.customer_rfm_scores(entries, APRIL),
        (1, 1, 2, 2, 2, 4, 1),
        (2, 1, 1, 9, 2, 1, 4),
        (3, 31, 1, 2, 1, 1, 1),
    )


def test_next_visit_is_due_one_median_gap_after_last_visit(given):
    entries = given(
        *(make_entry_on(day) for day in ("3/4", "3/4", "3/11", "3/19", "3/25", "4/8")),
        make_entry_on("3/4", customer=11),
    )
    assert_rows(
        beats.rep_beat_plan(entries),
        (1, 10, 5, 1, 0.8, 7.5, date(2024, 4, 8), date(2024, 4, 16)),
    )


def test_weeks_without_sales_are_zero_filled(given):
    assert_rows(
        skus.sku_weekly_trend(
            given(
                make_entry_on("3/4", value=4),
                make_entry_on("3/10", value=8),
                make_entry_on("3/18", units=3, value=6),
            )
        ),
        ("Soap", date(2024, 3, 4), 2, 12, None, 12),
        ("Soap", date(2024, 3, 11), 0, 0, 0, 6),
        ("Soap", date(2024, 3, 18), 3, 6, None, 6),
    )


def test_value_change_decomposes_into_price_and_volume_factors(given):
    assert_rows(
        skus.sku_price_volume_bridge(
            given(
                make_entry_on("1/5", units=4, value=8),
                make_entry_on("2/5", units=2, value=6),
                make_entry_on("4/5"),
            )
        ),
        ("Soap", JANUARY, 4, 8, 2, None, None, None),
        ("Soap", FEBRUARY, 2, 6, 3, 1.5, 0.5, 4),
        ("Soap", APRIL, 1, 5, 5, None, None, None),
    )


def test_return_is_charged_back_to_seller_regardless_of_value_sign(given):
    entries = given(
        make_entry_on("3/1", units=10, value=100),
        make_entry_on("3/2", units=-2, value=20),
        make_entry_on("3/3", rep=2, units=-1, value=-10),
        make_entry_on("3/4", units=1, value=-50),
        make_entry_on("3/5", customer=11, units=-1, value=-7),
    )
    assert_rows(
        returns.rep_return_chargebacks(entries),
        (1, 100, 2, 1, 30, 70, 0.3),
        (None, 0, 1, 0, 7, -7, None),
    )


def test_brands_are_inferred_from_all_sku_names(given):
    expected_by_sku = {
        "Acme Hand gel 48 * 30 ml": ("acme", "acme hand gel", "30 ml", False),
        "Acme Hand gel 6 x 750 ml BOGH OFFER": (
            "acme",
            "acme hand gel",
            "750 ml",
            True,
        ),
        "Acme Hand Soap 1kg": ("acme", "acme hand soap", "1000 g", False),
        "New Acme Soap 100GMx9x4": ("acme", "acme soap", "100 g", False),
        "Blue Hill Jam 1kg": ("blue hill", "blue hill jam", "1000 g", False),
        "Blue Hill Gold Tea 50g": ("blue hill", "blue hill gold tea", "50 g", False),
        "Blue Sky Soap": ("blue sky", "blue sky soap", None, False),
        "1L Blue Sky Bleach": ("blue sky", "blue sky bleach", "1000 ml", False),
        "Brio Gold Oil 5L": ("brio", "brio gold oil", "5000 ml", False),
        "Brio Gold Fat 1kg": ("brio", "brio gold fat", "1000 g", False),
        "12x1kg": (None, None, "1000 g", False),
    }
    catalog = skus.sku_catalog(
        given(*(make_entry(sku=name) for name in [*expected_by_sku, None]))
    )
    assert_rows(
        catalog,
        *((name, *attributes, 1, 1, 5) for name, attributes in expected_by_sku.items()),
    )


def test_stockout_runs_exclude_non_trading_days(given):
    sale_days_by_sku = {
        "Tea": [1, 2, 3, 4, 6, 7, 8, 9, 10],
        "Jam": [1, 3, 7, 8],
        "Oil": [1, 2, 8],
        "Salt": [3, 9],
    }
    entries = given(
        *(
            make_entry_on(f"3/{day}", sku=sku, value=6)
            for sku, days in sale_days_by_sku.items()
            for day in days
        )
    )
    assert_rows(
        trade.sku_stockout_runs(entries, min_days=2, lead_in=3, min_days_sold=2),
        ("Jam", date(2024, 3, 4), date(2024, 3, 6), 2, 2, date(2024, 3, 7), 8),
        ("Jam", date(2024, 3, 9), date(2024, 3, 10), 2, 2, None, 8),
    )


def test_offer_uplift_accounts_for_cannibalization(given):
    sales = [
        ("3/4", "Fig Jam 1kg", 10),
        ("3/11", "Fig Jam 2kg", 4),
        ("3/17", "FIG  JAM 1kg (Deal 3) note", 9),
    ]
    sales += [
        ("3/18", "Fig Jam (deal 4)", 21),
        ("3/4", "Tea 5g (deal 1)", 2),
        ("3/4", "Oil 1L (lot 1)", 2),
    ]
    assert_rows(
        trade.offer_uplift(
            given(
                *(make_entry_on(day, sku=sku, value=value) for day, sku, value in sales)
            )
        ),
        ("fig jam", 2, 1, 10, 15, 2, 8, 7),
        ("tea", 1, 0, None, 2, 0, None, None),
    )


def test_each_cleaning_step_uses_previous_step_output(spark, given, tmp_path):
    customer_fields = {"customer_code": "007"}
    entries = [make_entry_on(f"3/{day}", **customer_fields) for day in (1, 2, 3, 4)]
    entries += [
        make_entry_on("3/1", sku="SOAP ", customer=11, **customer_fields),
        make_entry_on("3/6", sku="soap", value=50, sales_rep="Ana"),
        make_entry(),
    ]
    updates = [update(1, 8, make_entry_on("3/2", **customer_fields)), update(2, 7)]
    cleaning.build_clean_entries(
        given(*entries), make_df(spark, updates, UPDATE_SCHEMA), str(tmp_path)
    )
    entries_with_status = cleaning.read_entries_with_status(spark, str(tmp_path))
    assert_rows(
        entries_with_status.select(
            "entry_id", "status", "sales_rep", "customer_id", "sku_name"
        ),
        *((entry_id, "clean", "Ana", 10, "Soap") for entry_id in range(1, 6)),
        (6, "price_outlier", "Ana", 10, "Soap"),
        (8, "copy", "Rep 1", 10, "Soap"),
    )


def test_void_promotes_leaderboard_member_absent_from_batch(spark, tmp_path):
    job = LeaderboardJob(spark, str(tmp_path), n=1)

    def process_and_read_leaders(*updates):
        job.process(
            make_df(spark, updates, UPDATE_SCHEMA), f"batch_{updates[0]['update_id']}"
        )
        return job.read().drop("rank")

    first = process_and_read_leaders(
        update(1, 1, make_entry(value=9)),
        update(2, 2, make_entry(2, None, "Tea", value=7)),
    )
    assert_rows(
        first,
        ("sku", "Soap", None, 9, 1),
        ("customer", None, 10, 9, 1),
        ("rep", None, 1, 9, 1),
    )
    second = process_and_read_leaders(update(3, 3, make_entry(3, 12, "Tea", value=3)))
    assert_rows(
        second,
        ("sku", "Tea", None, 10, 2),
        ("customer", None, 10, 9, 1),
        ("rep", None, 1, 9, 1),
    )
    third = process_and_read_leaders(update(4, 1))
    assert_rows(
        third,
        ("sku", "Tea", None, 10, 2),
        ("customer", None, None, 7, 1),
        ("rep", None, 2, 7, 1),
    )


def test_update_falls_in_four_sliding_windows_and_is_late_after_24_hours(
    spark, tmp_path
):
    updates = [
        update(n, n, make_entry(), edited_at=NOON - timedelta(hours=hours))
        for n, hours in enumerate([24, 24.5, -1])
    ]
    job = UploadLagJob(spark, str(tmp_path))
    job.process(make_df(spark, updates + updates[:2], UPDATE_SCHEMA), "batch_0")
    assert_rows(
        job.read(),
        *((NOON - timedelta(hours=hours), 1, 3, 1, 24.5) for hours in (0, 6, 12, 18)),
    )
