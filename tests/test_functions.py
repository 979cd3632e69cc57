"""Test column expressions against plain Python. The malformed timestamps and lines are synthetic."""

import csv
import io
import re
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from beatbook.functions import sku_names
from beatbook.functions.amounts import rounded_quotient
from beatbook.functions.csv_fields import parse_field, split_fields
from beatbook.functions.text import fold
from beatbook.functions.times import format_time, minutes_between, parse_time
from tests.support import make_df, rows

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, texts):
    input_df = make_df(spark, [(text,) for text in texts], {"text": "string"})
    return [value for (value,) in rows(input_df.select(column_fn(col("text"))))]


def assert_maps(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def reference_parse_time(text):
    match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d?)", text, re.ASCII)
    if not match:
        return None
    month, day, year, hour, minute = map(int, match.groups())
    try:
        return datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def test_parse_time_matches_reference_on_mutated_timestamps(spark):
    times = ["2/29/2024 9:05", "03/10/2024 02:30", "12/31/0001 23:59", "10/10/1582 0:0"]
    mutations = [
        text[:pos] + replacement + text[pos + delete_count :]
        for text in times
        for pos in range(len(text) + 1)
        for delete_count in (0, 1)
        for replacement in ["", *"01369/:-+T. \t\n٣", ":00"]
    ]
    assert evaluate(spark, parse_time, mutations) == [
        reference_parse_time(text) for text in mutations
    ]


@few_examples
@given(
    st.lists(
        st.datetimes().map(lambda time: time.replace(second=0, microsecond=0)),
        min_size=20,
    )
)
def test_format_and_parse_time_round_trip(spark, times):
    times_df = make_df(spark, [(time,) for time in times], {"time": "timestamp_ntz"})
    assert times_df.filter(
        ~parse_time(format_time(col("time"))).eqNullSafe(col("time"))
    ).isEmpty()


def test_minutes_between_ignores_daylight_saving(spark):
    def minutes_until_4am(text):
        return minutes_between(parse_time(text), parse_time(lit("3/10/2024 4:00")))

    assert_maps(
        spark,
        minutes_until_4am,
        {"3/10/2024 1:30": 150, "3/10/2024 2:30": 90, "3/10/2024 4:05": -5},
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text(alphabet='ab ,"\\é😀'), min_size=2, max_size=5), min_size=20
    ),
    st.booleans(),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert evaluate(spark, split_fields, buffer.getvalue().splitlines()) == records


def test_split_fields_rejects_malformed_quotes_and_accepts_long_fields(spark):
    assert (
        evaluate(spark, split_fields, ['a"b,c', '"a"b,c', '"a,c', 'a,"""', ' "a",c'])
        == [None] * 5
    )
    assert evaluate(spark, split_fields, ['"' + 'x"",' * 50_000 + '",y']) == [
        ['x",' * 50_000, "y"]
    ]


def test_ids_must_be_integers_in_bigint_range(spark):
    valid_cases = {
        "7": 7,
        "7.00": 7,
        "-0": 0,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
    }
    invalid_cases = dict.fromkeys(
        ["7.5", "7." + "0" * 40 + "1", str(2**63), "+7", "7.", " 7", "7\n", "1e3", "٣"]
    )
    assert_maps(
        spark, lambda text: parse_field(text, "bigint"), valid_cases | invalid_cases
    )


def test_amounts_round_half_away_from_zero(spark):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004" + "9" * 50: "1.00",
        "9" * 16: "9" * 16,
    }
    invalid_cases = dict.fromkeys(["9" * 16 + ".995", "1,000", ".5", "NaN", ""])
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | invalid_cases
    assert_maps(spark, lambda text: parse_field(text, "decimal(18,2)"), expected)


def test_quotients_round_half_away_from_zero(spark):
    cases = [
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("4999.99"), 10**6),
        (Decimal(1), 0),
    ]
    input_df = make_df(spark, cases, {"total": "decimal(18,2)", "n": "bigint"})
    result = rows(input_df.select(rounded_quotient(col("total"), col("n"))))
    assert result == [(Decimal("0.01"),), (Decimal("-0.01"),), (0,), (None,)]


def test_fold_preserves_accents_and_non_breaking_spaces(spark):
    assert_maps(
        spark, fold, {" CAFÉ \t\r\nÑo ": "café ño", "a b": "a b", "\t": "", None: None}
    )


def test_parses_product_size_and_offer_from_sku_name(spark):
    def parse_sku(name):
        return struct(
            sku_names.extract_product_name(name),
            sku_names.extract_unit_size(name),
            sku_names.is_offer(name),
        )

    expected = {
        "Acme Mango Jam 12x1.5kg": ("acme mango jam", "1500 g", False),
        "ACME  MANGO JAM 250G X 6 (deal 7)\ncall first": (
            "acme mango jam",
            "250 g",
            True,
        ),
        "Ñov Crème 20 X 0.5ml ": ("ñov crème", "0.5 ml", False),
        "Brio Oil 2LTx6(N)": ("brio oil", "2000 ml", False),
        '7th Sea Salt 40g 7" box': ("7th sea salt", "40 g", False),
        "Hen 3 Grain Eggs, tray of 30": ("hen 3 grain eggs", None, False),
        "Sugar Free Gum": ("sugar free gum", None, False),
        "12x1kg": (None, "1000 g", False),
        "": (None, None, False),
        "Acme Hand gel 48 * 30 ml": ("acme hand gel", "30 ml", False),
        "Acme Dish Liquid 6 x 750 ml BOGH OFFER": ("acme dish liquid", "750 ml", True),
        "New Acme Soap 100GMx9x4": ("acme soap", "100 g", False),
        "Newton Soap 50ml x 12 x 12": ("newton soap", "50 ml", False),
        "Acme (New) Jam 1kg": ("acme jam", "1000 g", False),
        "500g Acme Jam": ("acme jam", "500 g", False),
        "Acme 500g Jam (lot 31) ask the owner": ("acme jam", "500 g", False),
    }
    assert_maps(spark, parse_sku, expected)
