"""Predict whether a visit converts to a sale."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    floor,
    hour,
    least,
    lit,
    weekday,
)

from beatbook.functions.amounts import zero_if_null
from beatbook.models.logistic import fit_probability, log_odds
from beatbook.operators.entries import filter_with_checkin, filter_not_null
from beatbook.operators.skew import join_on
from beatbook.operators.visits import aggregate_visits
from beatbook.sources.storage import materialize

# Feature keys known at check-in, and the prior weight (in visits) that smooths each toward the base rate.
PRIOR_VISITS_BY_KEY = {"customer_id": 4, "sales_rep_id": 20, "hour": 50, "weekday": 50}
# Aggregates on these keys are small enough to broadcast: at most 24 and 7 rows per calendar week.
_TIME_KEYS = ("hour", "weekday")


def visit_conversion_model(entries: DataFrame, cutoff: date) -> DataFrame:
    """Train on visits before `cutoff` and return the conversion probability and actual outcome of the rest.

    The features are historical conversion rates by customer, rep, hour and weekday. To avoid target leakage,
    a training visit uses only the weeks before its own, just as a scored visit uses only data before the cutoff.
    """
    week = least(floor(datediff("date", lit(cutoff)) / 7), lit(0))
    output_cols = ["visit_id", "sales_rep_id", "customer_id", "productive"]
    visits = materialize(
        aggregate_visits(filter_with_checkin(entries)).select(
            *output_cols,
            hour("checkin_time").alias("hour"),
            weekday("date").alias("weekday"),
            week.alias("week"),
        )
    )
    is_training = col("week") < 0
    base_rate = (
        visits.filter(is_training)
        .agg((count_if("productive") + 0.5) / (count("*") + 1))
        .first()[0]
    )

    features = visits
    for key in PRIOR_VISITS_BY_KEY:
        history = _aggregate_prior_weeks(visits, key)
        features = join_on(
            features,
            broadcast(history) if key in _TIME_KEYS else history,
            [key, "week"],
            "left",
        )
    feature_exprs = {
        f"{key}_odds": _smoothed_conversion_log_odds(key, prior_weight, base_rate)
        for key, prior_weight in PRIOR_VISITS_BY_KEY.items()
    }
    features = materialize(
        features.withColumns(feature_exprs).select(*output_cols, "week", *feature_exprs)
    )

    probability = fit_probability(
        features.filter(is_training),
        col("productive"),
        col("customer_id_odds"),
        list(map(col, feature_exprs)),
    )
    return features.filter(~is_training).select(
        *output_cols, probability.alias("probability")
    )


def _aggregate_prior_weeks(visits: DataFrame, key: str) -> DataFrame:
    """Return cumulative visit and sale counts over all earlier weeks, for each observed (key, week) pair."""
    prior_weeks = (
        Window.partitionBy(key)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    grouped = filter_not_null(visits, key).groupBy(key, "week")
    counts = grouped.agg(
        count("*").alias("visits"), count_if("productive").alias("sales")
    )
    return counts.select(
        key,
        "week",
        *(F.sum(c).over(prior_weeks).alias(f"{key}_{c}") for c in ("visits", "sales")),
    )


def _smoothed_conversion_log_odds(
    key: str, prior_weight: int, base_rate: float
) -> Column:
    return log_odds(
        (zero_if_null(f"{key}_sales") + prior_weight * base_rate)
        / (zero_if_null(f"{key}_visits") + prior_weight)
    )
