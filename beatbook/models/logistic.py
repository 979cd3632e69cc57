"""Logistic regression with a baseline log-odds offset."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, log

from beatbook.functions.amounts import zero_if_null
from beatbook.sources.storage import staged

# The L2 penalty has the weight of this many examples, so regularization weakens as the training set grows.
PENALTY_EXAMPLES = 10


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))


def fit_probability(
    examples: DataFrame, label: Column, guess: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression with `guess` as the log-odds offset and return the probability as an expression.

    Regularization shrinks toward the offset rather than a constant, which keeps small-sample fits reasonable.
    If the labels contain only one class, skip fitting and return the smoothed base rate for every row.
    """
    grouped = examples.groupBy(
        label.cast("double").alias("label"),
        guess.alias("guess"),
        array(*features).alias("features"),
    )
    with staged(grouped.count()) as training:
        total, positives = training.agg(
            zero_if_null(F.sum("count")),
            zero_if_null(F.sum(col("count") * col("label"))),
        ).first()
        if positives in (0, total):
            return lit((positives + 0.5) / (total + 1))
        model = GeneralizedLinearRegression(
            family="binomial",
            offsetCol="guess",
            weightCol="count",
            regParam=PENALTY_EXAMPLES / total,
            tol=1e-3,
        ).fit(training.withColumn("features", array_to_vector("features")))
    # Round off floating-point noise from aggregation order, so results are reproducible.
    intercept, *weights = (
        round(float(w), 8) for w in (model.intercept, *model.coefficients)
    )
    score = sum(
        (feature * weight for feature, weight in zip(features, weights)),
        guess + intercept,
    )
    return 1 / (1 + exp(-score))
