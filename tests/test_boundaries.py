"""Tests for values exactly on a threshold, where floating-point rounding could change the result."""

from datetime import date
from decimal import Decimal

import pytest

from beatbook.models.demand import sku_demand_forecast, sku_price_elasticity
from beatbook.operators import beats, customers, pricing, quality, returns, skus, visits
from tests.support import make_entries_df, make_entry, rows


def test_price_exactly_three_times_median_is_not_an_outlier(spark):
    entries = []
    for cents in range(1, 40):
        base_value = Decimal(cents) / 100
        sales = [(7, base_value)] * 3 + [
            (7, 3 * base_value),
            (21, base_value),
            (7, 3 * base_value + Decimal("0.01")),
            ("21.001", base_value),
        ]
        entries += [
            make_entry(sku=f"sku {cents}", units=units, value=value)
            for units, value in sales
        ]
    outlier_ids = sorted(
        row.entry_id
        for row in pricing.sku_price_outliers(make_entries_df(spark, entries)).collect()
    )
    assert outlier_ids == [
        entry_id for entry_id in range(1, len(entries) + 1) if entry_id % 7 in (6, 0)
    ]


def test_anomaly_score_of_exactly_five_is_not_flagged(spark):
    values = [
        "0.2",
        "0.2",
        "0.2",
        "0.3",
        "0.3",
        "0.3",
        "0.4",
        "0.4",
        "0.8",
        "-0.2",
        "0.81",
    ]
    entries = [
        make_entry(value=value, checkin=f"3/{day}/2024 9:00")
        for day, value in enumerate(values, 1)
    ]
    anomalies_df = quality.unusual_rep_days(make_entries_df(spark, entries))
    assert rows(anomalies_df) == [(1, date(2024, 3, 11), 0.81, 0.3, 0.1, 5.1)]


def test_abc_class_ends_at_exact_cumulative_share_threshold(scattered):
    entries = [
        make_entry(customer=n, value=value)
        for n, value in enumerate(["0.7", "0.1", "0.1", "0.05", "0.05", "0"])
    ]
    classes_df = customers.customer_abc_classes(make_entries_df(scattered, entries))
    assert [row.abc_class for row in classes_df.orderBy("rank").collect()] == list(
        "AABBC"
    )


def test_elasticity_requires_price_spread_above_one_percent(spark):
    sales_by_sku = {
        "on the line": [(3, 100), (3, 101)],
        "flat": [(3, 100), (3, "101.01")],
        "unit": [(1, 8), (4, 8)],
    }
    entries = [
        make_entry(sku=sku, units=units, value=value)
        for sku, sales in sales_by_sku.items()
        for units, value in sales
    ]
    elasticity_df = sku_price_elasticity(make_entries_df(spark, entries * 15)).select(
        "sku_name", "elasticity"
    )
    assert dict(rows(elasticity_df)) == {"flat": 0.0, "unit": pytest.approx(-1)}


def test_adjacent_visits_merge_without_counting_as_overlaps(spark):
    intervals = [
        ("9:00", "9:30"),
        ("9:30", "10:00"),
        ("9:50", "9:55"),
        ("10:01", "10:01"),
    ]
    entries_df = make_entries_df(
        spark,
        [
            make_entry(checkin=f"3/4/2024 {start}", checkout=f"3/4/2024 {end}")
            for start, end in intervals
        ],
    )
    assert [
        (row.visit_id, row.overlap_minutes)
        for row in visits.overlapping_visits(entries_df).collect()
    ] == [(3, 5)]
    field_time = visits.rep_field_time(entries_df).first()
    assert (
        field_time.stretches,
        field_time.on_site_minutes,
        field_time.between_minutes,
    ) == (2, 60, 1)


def test_return_does_not_match_sale_in_same_minute(spark):
    earlier_sale = make_entry(rep=2, units=4, value=10, checkin="1/1/2020 9:00")
    entries_df = make_entries_df(
        spark,
        [
            earlier_sale,
            earlier_sale,
            make_entry(),
            make_entry(units=-2),
            make_entry(units=-1, customer=None),
        ],
    )
    assert sorted(rows(returns.returns_matched_to_sales(entries_df))) == [
        (4, 2, 2, 2, 2.5, 1524),
        (5, 1, *[None] * 4),
    ]


def test_product_families_group_pack_sizes_name_variants_and_promotions(scattered):
    value_by_sku = {
        "Acme Jam 12x1kg": 4,
        "ACME  JAM 1000G x 6 (deal 3)": 3,
        "Acme Tea 20 X 50g": 1,
        "Brio Oil 5L": 6,
        "": 2,
    }
    families_df = skus.sku_product_families(
        make_entries_df(
            scattered,
            [make_entry(sku=sku, value=value) for sku, value in value_by_sku.items()],
        )
    )
    assert rows(families_df.drop("entries", "quantity").orderBy("level", "rank")) == [
        ("brand", 1, "acme", None, 3, 2, 8, 3, 8 / 16),
        ("brand", 2, "brio", None, 1, 1, 6, 0, 6 / 16),
        ("brand", 3, None, None, 1, 0, 2, 0, 2 / 16),
        ("product", 1, "acme", "acme jam", 2, 1, 7, 3, 7 / 16),
        ("product", 2, "brio", "brio oil", 1, 1, 6, 0, 6 / 16),
        ("product", 3, None, None, 1, 0, 2, 0, 2 / 16),
        ("product", 4, "acme", "acme tea", 1, 1, 1, 0, 1 / 16),
    ]


def test_discount_depth_excludes_data_entry_errors(spark):
    entries = [make_entry(value=10)] * 5 + [
        make_entry(rep=2, units=2, value=15),
        make_entry(rep=2, value=1),
    ]
    discounts_df = pricing.rep_discount_depth(make_entries_df(spark, entries)).drop(
        "month"
    )
    assert sorted(rows(discounts_df)) == [
        (1, 5, 0, 50, 50, 0, 0),
        (2, 1, 1, 15, 20, 5, 0.25),
    ]


def test_discount_depth_includes_rarely_sold_skus(spark):
    entries = [
        make_entry(sku="once", value=7),
        make_entry(value=10),
        make_entry(value=10),
        make_entry(value=1),
    ]
    discounts_df = pricing.rep_discount_depth(make_entries_df(spark, entries)).drop(
        "month"
    )
    assert rows(discounts_df) == [(1, 4, 1, 28, 37, 9, 9 / 37)]


def test_beat_plan_and_forecast_handle_mistyped_years(spark):
    entries_df = make_entries_df(
        spark,
        [make_entry(checkin=f"1/1/{year} 9:00") for year in ("0001", "2024", "9999")],
    )
    assert beats.rep_beat_plan(entries_df).first().next_due_date is None
    forecast = sku_demand_forecast(entries_df, date(2024, 1, 8), min_weeks=2).first()
    assert forecast.baseline_quantity == 1 / 8 and 0 <= forecast.forecast_quantity <= 1
