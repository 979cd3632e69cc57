"""Test the standard reports on twelve entries against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql.functions import broadcast

from beatbook.functions.amounts import normalize_numeric_types
from beatbook.operators import daily, overview, profiles, rankings
from beatbook.sources.tables import read_entries
from tests.support import make_entries_df, make_entry, rows

GEL_SKU = 'Gel, 5" tube'


def march_date(day):
    return date(2024, 3, day)


def collect_plain_rows(df):
    return rows(normalize_numeric_types(df))


@pytest.fixture(scope="module")
def entries(spark):
    return make_entries_df(
        spark,
        [
            make_entry(
                1,
                10,
                "Soap",
                2,
                2.01,
                "3/4/2024 9:00",
                "3/4/2024 9:30",
                sales_rep="Rep A/1",
            ),
            make_entry(
                1,
                10,
                "Oil",
                3,
                300,
                "3/4/2024 9:00",
                "3/4/2024 9:30",
                sales_rep="Rep A/1",
            ),
            make_entry(
                1,
                11,
                None,
                None,
                None,
                "3/4/2024 10:00",
                "3/4/2024 10:10",
                sales_rep="Rep A/1",
            ),
            make_entry(
                1,
                12,
                "Soap",
                0,
                0,
                "03/04/2024 23:50",
                "03/05/2024 00:10",
                sales_rep="Rep A/1",
            ),
            make_entry(
                1, 10, "Oil", -1, -100, "3/5/2024 8:00", None, sales_rep="Rep A/1"
            ),
            make_entry(
                1,
                11,
                None,
                None,
                None,
                "3/6/2024 8:00",
                "3/6/2024 8:15",
                sales_rep="Rep A/1",
            ),
            make_entry(
                2,
                11,
                GEL_SKU,
                5,
                50,
                "3/10/2024 1:30",
                "3/10/2024 3:30",
                sales_rep="Rep B",
            ),
            make_entry(2, 12, "Fat", 5, 50, None, None, sales_rep="Rep B"),
            make_entry(
                2,
                12,
                "Soap",
                1,
                40,
                "3/11/2024 9:00",
                "3/11/2024 8:55",
                sales_rep="Rep Bee",
            ),
            make_entry(
                3, 13, "Oil", 4, 400, "3/4/2024 9:00", "3/4/2024 9:20", sales_rep=" "
            ),
            make_entry(
                None,
                13,
                "Oil",
                5,
                500,
                "3/4/2024 11:00",
                "3/4/2024 11:05",
                sales_rep=None,
            ),
            make_entry(
                4, None, None, None, None, "3/4/2024 12:00", None, sales_rep="Rep D"
            ),
        ],
    )


@pytest.mark.parametrize(
    ("ranking", "expected"),
    [
        (
            rankings.sku_top_by_quantity,
            [("Oil", 11), ("Fat", 5), (GEL_SKU, 5), ("Soap", 3), (None, None)],
        ),
        (
            rankings.sku_top_by_value,
            [("Oil", 1100), ("Fat", 50), (GEL_SKU, 50), ("Soap", 42.01), (None, None)],
        ),
        (
            rankings.sku_bottom_by_quantity,
            [("Soap", 3), ("Fat", 5), (GEL_SKU, 5), ("Oil", 11), (None, None)],
        ),
        (
            rankings.sku_bottom_by_value,
            [("Soap", 42.01), ("Fat", 50), (GEL_SKU, 50), ("Oil", 1100), (None, None)],
        ),
        (
            rankings.customer_top_by_value,
            [(13, 900), (10, 202.01), (12, 90), (11, 50), (None, None)],
        ),
        (
            rankings.rep_top_by_value,
            [(None, 500), (3, 400), (1, 202.01), (2, 140), (4, None)],
        ),
        (rankings.rep_top_by_time, [(2, 6900), (1, 6300), (3, 1200), (4, None)]),
        (
            rankings.rep_ranking,
            [
                (1, "Rep A/1", 202.01, 4, 1),
                (2, "Rep B", 100, 2, 2),
                (2, "Rep Bee", 40, 1, 3),
            ],
        ),
    ],
)
def test_ranking_order_and_top_n_limit(entries, ranking, expected):
    assert collect_plain_rows(ranking(entries)) == expected
    assert collect_plain_rows(ranking(entries.repartition(5), n=2)) == expected[:2]


@pytest.mark.parametrize("n", [0, rankings.MAX_TOP_N + 1])
def test_out_of_range_top_n_raises(entries, n):
    with pytest.raises(ValueError, match="places"):
        rankings.rep_ranking(entries, n)


def test_time_at_visit_grain_counts_each_visit_once(entries):
    assert rows(rankings.rep_top_by_time(entries, grain="visit")) == [
        (2, 6900),
        (1, 4500),
        (3, 1200),
        (4, None),
    ]


def test_unknown_options_raise(entries):
    with pytest.raises(ValueError, match="Grain"):
        daily.rep_daily_summary(entries, grain="week")
    with pytest.raises(ValueError, match="Duration"):
        profiles.rep_daily_time_profile(entries, duration="hours")


def test_overview(entries):
    assert rows(overview.dataset_overview(entries)) == [(9, 3, 4)]


def test_value_profile_counts_rep_id_with_two_names_once(entries):
    assert collect_plain_rows(profiles.rep_daily_value_profile(entries)) == [
        (3, " ", 400, 1, 400, 400),
        (1, "Rep A/1", 101.01, 2, -100, 302.01),
        (2, "Rep B", 50, 1, 50, 50),
        (2, "Rep Bee", 40, 1, 40, 40),
    ]


def test_null_rep_id_counts_toward_top_n(entries):
    assert rows(profiles.rep_daily_value_profile(entries, n=1)) == []


def test_time_profile_in_calendar_days(entries):
    assert collect_plain_rows(profiles.rep_daily_time_profile(entries)) == [
        (1, "Rep A/1", 720, 12, 2, 0, 1440),
        (2, "Rep B", 0, 0, 1, 0, 0),
        (2, "Rep Bee", 0, 0, 1, 0, 0),
        (3, " ", 0, 0, 1, 0, 0),
    ]


def test_time_profile_in_elapsed_minutes(entries):
    assert collect_plain_rows(
        profiles.rep_daily_time_profile(entries, duration="elapsed")
    ) == [
        (2, "Rep B", 120, 2, 1, 120, 120),
        (1, "Rep A/1", 52.5, 0.88, 2, 15, 90),
        (3, " ", 20, 0.33, 1, 20, 20),
        (2, "Rep Bee", -5, -0.08, 1, -5, -5),
    ]
    per_visit = profiles.rep_daily_time_profile(
        entries, duration="elapsed", grain="visit"
    )
    assert collect_plain_rows(per_visit)[1] == (1, "Rep A/1", 37.5, 0.63, 2, 15, 60)


def test_daily_ledger_for_ranked_reps(entries):
    assert collect_plain_rows(
        daily.rep_daily_ledger(entries, rankings.rep_ranking(entries))
    ) == [
        (1, march_date(4), 1, "Soap", 1.01, 2, 2.01),
        (1, march_date(4), 2, "Oil", 100, 3, 300),
        (2, march_date(10), 1, GEL_SKU, 10, 5, 50),
        (2, march_date(11), 1, "Soap", 40, 1, 40),
    ]


@pytest.mark.parametrize(
    ("grain", "visits", "minutes"), [("entry", 4, 90), ("visit", 3, 60)]
)
def test_daily_summary_for_all_reps(entries, grain, visits, minutes):
    assert sorted(
        collect_plain_rows(daily.rep_daily_summary(entries, grain=grain))
    ) == [
        (1, march_date(4), 5, 302.01, 2, 3, visits, 33.33, minutes),
        (1, march_date(5), -1, -100, 1, 1, 1, 0, 0),
        (1, march_date(6), None, None, 0, 1, 1, 0, 15),
        (2, march_date(10), 5, 50, 1, 1, 1, 100, 120),
        (2, march_date(11), 1, 40, 1, 1, 1, 100, -5),
        (3, march_date(4), 4, 400, 1, 1, 1, 100, 20),
        (4, march_date(4), None, None, 0, 0, 1, 0, 0),
    ]


def test_maximum_amounts_preserve_decimal_precision(spark):
    max_amount = "9999999999999999.99"
    entries = make_entries_df(
        spark,
        [make_entry(units="0.001", value=max_amount)] * 11 + [make_entry(value="0.12")],
    )
    assert (
        str(rankings.rep_top_by_value(entries).first().total_value_sold)
        == "110000000000000000.01"
    )
    assert (
        str(daily.rep_daily_ledger(entries).first().price_per_sku)
        == "9999999999999999990.00"
    )


def test_ranking_prunes_columns_and_avoids_full_sort(spark, sample_dir, capsys):
    rankings.sku_top_by_value(read_entries(spark, sample_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<sku_name:string,total_value_sold:decimal(18,2)>" in plan
    assert "TakeOrderedAndProject" in plan and ") Sort" not in plan


def test_timestamps_are_parsed_once_and_only_for_selected_reps(
    scattered, sample_dir, capsys
):
    entries = read_entries(scattered, sample_dir)
    daily.rep_daily_summary(entries, broadcast(rankings.rep_ranking(entries))).explain()
    above_join, below_join = capsys.readouterr().out.split("BroadcastHashJoin")
    assert (above_join.count("RLIKE"), below_join.count("RLIKE")) == (2, 0)
    assert "PushedFilters: [IsNotNull(sales_rep_id)]" in below_join
