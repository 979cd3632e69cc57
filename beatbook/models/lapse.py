"""Predict customer lapse (churn): past buyers who make no purchase in the next month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from beatbook.models.logistic import fit_probability
from beatbook.operators.entries import (
    filter_with_checkin,
    filter_not_null,
    has_positive_value,
)
from beatbook.sources.storage import materialize

LOOK_BACK_DAYS = (28, 84)


def customer_lapse_model(
    entries: DataFrame, cutoff: date, training_months: int = 2
) -> DataFrame:
    """Return each past buyer's risk of making no purchase in the month from `cutoff`, and the actual outcome.

    The model is trained on snapshots as of each of the preceding `training_months`. Their labels were already
    known at the cutoff, so no later data leaks into the prediction.
    """
    as_of = add_months(lit(cutoff), -col("months_back"))
    age, bought = col("age"), col("bought")
    activity_features = {"days_since_visit": F.min(when(age > 0, age))}
    for days in LOOK_BACK_DAYS:
        activity_features[f"visited_{days}"] = count_if(age.between(1, days))
        activity_features[f"bought_{days}"] = count_if(age.between(1, days) & bought)

    snapshots = materialize(
        filter_with_checkin(filter_not_null(entries, "customer_id"))
        .groupBy("customer_id", "date")
        .agg(bool_or(has_positive_value()).alias("bought"))
        .withColumn("months_back", explode(sequence(lit(0), lit(training_months))))
        .withColumn("age", datediff(as_of, "date"))
        .groupBy("customer_id", "months_back")
        .agg(
            F.min(when(bought & (age > 0), age)).alias("recency_days"),
            (
                ~bool_or(bought & (age <= 0) & (col("date") < add_months(as_of, 1)))
            ).alias("lapsed"),
            *(expr.alias(name) for name, expr in activity_features.items()),
        )
        .filter(col("recency_days").isNotNull())
    )
    risk = fit_probability(
        snapshots.filter(col("months_back") > 0),
        col("lapsed"),
        # The baseline log-odds give a 50% risk after 30 days without a purchase.
        guess=log(col("recency_days") / 30),
        features=[log1p(name) for name in ("recency_days", *activity_features)],
    )
    current_snapshot = snapshots.filter(col("months_back") == 0)
    return current_snapshot.select(
        "customer_id", "recency_days", "lapsed", risk.alias("risk")
    )
