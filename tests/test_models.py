"""Test the models against simple baselines on held-out data, and check for data leakage."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from beatbook.functions.times import parse_time
from beatbook.models.conversion import visit_conversion_model
from beatbook.models.demand import sku_demand_forecast
from beatbook.models.lapse import customer_lapse_model
from beatbook.models.logistic import fit_probability
from beatbook.models.recommendations import sku_recommendations
from beatbook.models.segments import customer_segments
from beatbook.plans.predictions import CUTOFF, FORECAST_START
from beatbook.plans.sql import with_entry_ctes
from beatbook.sources.tables import read_entries
from tests.support import (
    assert_same_rows,
    format_entry_time,
    make_entries_df,
    make_entry,
    rows,
    run_sql,
    written_plans,
)


@pytest.fixture(scope="module")
def entries(spark, sample_dir):
    return read_entries(spark, sample_dir)


def run_reference_query(data_dir, query):
    return run_sql(data_dir, with_entry_ctes(query))[1]


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_segments_are_compact_ordered_and_deterministic(entries, sample_dir):
    result = sorted(rows(customer_segments(entries)))
    features_sql = """SELECT customer_id, count(DISTINCT date), sum(total_value_sold), count(DISTINCT sku_name)
        FROM purchases GROUP BY 1 ORDER BY 1"""
    assert [row[:4] for row in result] == run_reference_query(sample_dir, features_sql)
    assert result == sorted(rows(customer_segments(entries.repartition(7))))

    matrix = np.array(result, dtype=float)
    log_features = np.log1p(matrix[:, 1:4])
    value = matrix[:, 2]
    segment = matrix[:, 4].astype(int) - 1
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def squared_distances(labels):
        return (
            (points[:, None] - [points[labels == k].mean(axis=0) for k in range(5)])
            ** 2
        ).sum(axis=2)

    quintiles = value.argsort().argsort() * 5 // len(value)
    indices = np.arange(len(value))
    assert (np.diff([value[segment == k].mean() for k in range(5)]) > 0).all()
    assert (squared_distances(segment).argmin(axis=1) == segment).mean() >= 0.97
    assert (
        squared_distances(segment)[indices, segment].sum()
        < squared_distances(quintiles)[indices, quintiles].sum()
    )


def test_identical_customers_share_one_segment(spark):
    result = customer_segments(
        make_entries_df(spark, [make_entry(customer=n, sku=None) for n in range(9)])
    )
    assert {row[1:] for row in rows(result)} == {(1, 5, 0, 1)}


def test_conversion_model_beats_customer_rate_baseline(entries, sample_dir):
    held_out = run_reference_query(
        sample_dir,
        f"""WITH past AS (FROM visits WHERE date < '{CUTOFF}')
        SELECT visit_id, productive,
            (coalesce(s, 0) + 4 * (SELECT avg(productive::INT) FROM past)) / (coalesce(n, 0) + 4)
        FROM visits LEFT JOIN (SELECT customer_id, count(*) n, count_if(productive) s FROM past GROUP BY 1)
        USING (customer_id) WHERE date >= '{CUTOFF}' ORDER BY 1""",
    )
    scored = sorted(
        rows(
            visit_conversion_model(entries, CUTOFF).select(
                "visit_id", "productive", "probability"
            )
        )
    )
    assert [row[:2] for row in scored] == [row[:2] for row in held_out]
    model_sse, baseline_sse = (
        sum((prob - label) ** 2 for _, label, prob in preds)
        for preds in (scored, held_out)
    )
    assert model_sse < baseline_sse


def test_lapse_model_beats_recency_baseline(entries, sample_dir):
    result = sorted(rows(customer_lapse_model(entries, CUTOFF)))
    labels_sql = f"""SELECT customer_id, DATE '{CUTOFF}' - max(date) FILTER (date < '{CUTOFF}') AS recency,
        NOT bool_or(month = '{CUTOFF}') FROM purchases GROUP BY 1 HAVING recency IS NOT NULL ORDER BY 1"""
    assert [row[:3] for row in result] == run_reference_query(sample_dir, labels_sql)
    _, recency, lapsed, risk = zip(*result)
    assert area_under_curve(risk, lapsed) > area_under_curve(recency, lapsed)


def test_recommendations_exclude_purchased_skus_and_beat_best_sellers(
    entries, sample_dir
):
    train_skus = defaultdict(set)
    test_skus = defaultdict(set)
    sales = run_reference_query(
        sample_dir,
        "SELECT customer_id, sku_name, date FROM sales WHERE customer_id IS NOT NULL",
    )
    for customer, sku, day in sales:
        (train_skus if day < CUTOFF else test_skus)[customer].add(sku)
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    recommendations = defaultdict(list)
    for customer, *recommendation in sorted(rows(sku_recommendations(entries, CUTOFF))):
        recommendations[customer].append(recommendation)
    assert recommendations.keys() == train_skus.keys()
    hits = baseline_hits = 0
    for customer, purchased in train_skus.items():
        ranks, skus, scores = zip(*recommendations[customer])
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert len(set(skus) & (buyer_counts.keys() - purchased)) == 5
        hits += bool(test_skus[customer] & set(skus))
        baseline_hits += bool(
            test_skus[customer]
            & set([sku for sku in best_sellers if sku not in purchased][:5])
        )
    assert hits > 1.05 * baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark):
    purchases = [(1, "a"), (1, ""), (2, "a"), (None, "b")]
    sales = [
        make_entry(customer=customer, sku=sku, checkin="1/5/2024 9:00")
        for customer, sku in purchases
    ]
    assert [
        row[:3]
        for row in rows(sku_recommendations(make_entries_df(spark, sales), CUTOFF))
    ] == [(2, 1, "")]


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    entries, sample_dir
):
    result = rows(sku_demand_forecast(entries, FORECAST_START))
    start = f"DATE '{FORECAST_START}'"
    reference_sql = f"""SELECT sku_name, {start} + ahead, coalesce(sum(unit_sold) FILTER (week = {start} + ahead), 0)::DOUBLE,
            coalesce(sum(unit_sold) FILTER ({start} - week BETWEEN 1 AND 56), 0) / 8
        FROM (SELECT *, unnest([0, 7, 14, 21]) AS ahead FROM sales) GROUP BY sku_name, ahead
        HAVING count(DISTINCT week) FILTER (week < {start}) >= 8"""
    assert_same_rows(
        [row[:4] for row in result], run_reference_query(sample_dir, reference_sql)
    )
    actual, baseline, forecast = np.array([row[2:] for row in result]).T
    assert (forecast >= 0).all() and abs(forecast - actual).sum() <= 1.02 * abs(
        baseline - actual
    ).sum()


def test_constant_demand_yields_constant_forecast(spark):
    weeks = [
        format_entry_time(datetime(2024, 3, 3) - timedelta(weeks=lag))
        for lag in range(8)
    ]
    constant_df = make_entries_df(
        spark, [make_entry(units=6, checkin=week) for week in weeks]
    )
    assert [
        row[2:] for row in rows(sku_demand_forecast(constant_df, FORECAST_START))
    ] == [pytest.approx((0, 6, 6))] * 4
    with pytest.raises(ValueError, match="Monday"):
        sku_demand_forecast(constant_df, date(2024, 3, 5))


@pytest.mark.parametrize(
    ("predict", "columns"),
    [
        (lambda df: visit_conversion_model(df, CUTOFF), ["visit_id", "probability"]),
        (lambda df: customer_lapse_model(df, CUTOFF), ["customer_id", "risk"]),
        (
            lambda df: sku_recommendations(df, CUTOFF),
            ["customer_id", "rank", "sku_name", "score"],
        ),
        (
            lambda df: sku_demand_forecast(df, FORECAST_START, min_weeks=3),
            ["sku_name", "week", "forecast_quantity"],
        ),
    ],
    ids=["conversion", "lapse", "recommendations", "forecast"],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, predict, columns
):
    original_df = read_entries(spark, awkward_dir)
    is_future = parse_time(col("checkin_time")).cast("date") >= FORECAST_START
    value = col("total_value_sold")
    perturbed_df = original_df.withColumn(
        "total_value_sold", when(is_future, -value).otherwise(value)
    ).repartition(3)
    predictions = rows(predict(original_df).select(*columns))
    assert predictions and all(
        math.isfinite(row[-1]) and row[-1] >= 0 for row in predictions
    )
    assert set(predictions) == set(rows(predict(perturbed_df).select(*columns)))


def test_recommendations_fall_back_to_best_sellers_when_clusters_show_no_gain(spark):
    purchases = {1: "abc", 2: "ab", 3: "ad", 4: "e"}
    sales = [
        make_entry(customer=c, sku=sku, checkin="1/5/2024 9:00")
        for c, skus in purchases.items()
        for sku in skus
    ]
    recommendations = sku_recommendations(
        make_entries_df(spark, sales), CUTOFF, n=3
    ).filter("customer_id = 4")
    assert sorted(rows(recommendations)) == [
        (4, 1, "a", 0.75),
        (4, 2, "b", 0.5),
        (4, 3, "c", 0.25),
    ]


def test_final_recommendations_use_latest_purchases(spark):
    rng = Random(1)
    preferences = ["abcdef", "abcdef", "uvwxyz"]
    sales = []
    for customer in range(450):
        purchases = zip(
            rng.sample(preferences[customer % 3], 4), ["1/5", "1/5", "1/5", "2/27"]
        )
        sales += [
            make_entry(customer=customer, sku=sku, checkin=f"{day}/2024 9:00")
            for sku, day in purchases
        ]
    new_customers = {998: "abc", 999: "xyz"}
    sales += [
        make_entry(customer=id_, sku=sku, checkin="2/27/2024 9:00")
        for id_, skus in new_customers.items()
        for sku in skus
    ]
    recommendations = dict(
        rows(
            sku_recommendations(make_entries_df(spark, sales), CUTOFF, n=1).select(
                "customer_id", "sku_name"
            )
        )
    )
    assert recommendations[998] in "def" and recommendations[999] in "uvw"


def test_lapse_risk_is_smoothed_base_rate_when_no_customer_lapsed(spark):
    days = ["12/5/2023", "1/5/2024", "2/{}/2024"]
    sales = [
        make_entry(customer=n, checkin=f"{day.format(n)} 9:00")
        for n in range(1, 26)
        for day in days
    ]
    assert {
        row.risk
        for row in customer_lapse_model(make_entries_df(spark, sales), CUTOFF).collect()
    } == {0.5 / 51}


def test_fit_probability_handles_small_training_set(spark):
    train_df = spark.range(8).selectExpr("id / 1000 as x", "id > 5 as y")
    probability = fit_probability(train_df, col("y"), lit(0.0), [col("x")])
    probabilities = [value for (value,) in rows(train_df.select(probability))]
    assert probabilities == sorted(set(probabilities)) and sum(
        probabilities
    ) == pytest.approx(2, abs=0.01)


def test_visits_are_not_shuffled_by_hour_or_weekday(scattered):
    with written_plans(scattered) as plans:
        visit_conversion_model(make_entries_df(scattered, [make_entry()]), CUTOFF)
    joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if re.search(r"Join .*\b(hour|weekday)#", line)
    ]
    assert len(joins) == 2 and all("BroadcastHashJoin" in line for line in joins)
