"""Buying customers clustered by how often, how much and how widely they buy."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
)

from beatbook.operators.entries import filter_purchases
from beatbook.sources.storage import materialize

FEATURE_COLUMNS = ("purchase_days", "purchase_value", "skus")
CUSTOMERS_PER_TASK = 50_000
MAX_TASKS = 20_000


def cluster_customers(customers: DataFrame, count: int, kmeans: KMeans) -> DataFrame:
    """Fit k-means to the `features` of `count` customers and add each one's `cluster`.

    K-means draws its first centres partition by partition. Laying the rows out by their ids and number
    alone makes the clusters the same for any input order, session and cluster size.
    """
    if count == 0:
        return customers.withColumn("cluster", lit(0))
    tasks = min(math.ceil(count / CUSTOMERS_PER_TASK), MAX_TASKS)
    laid_out = customers.repartition(tasks, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    # The block solver fails when there are fewer distinct points than clusters.
    return (
        kmeans.setSolver("row")
        .setPredictionCol("cluster")
        .fit(laid_out)
        .transform(customers)
    )


def customer_segments(entries: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Each buyer's figures and segment, the segments numbered from 1 by rising mean purchase value.

    The figures are heavy-tailed, so they are clustered as standardised logarithms.
    """
    buyers = materialize(
        filter_purchases(entries)
        .groupBy("customer_id")
        .agg(
            count_distinct("date").alias("purchase_days"),
            F.sum("total_value_sold").alias("purchase_value"),
            count_distinct("sku_name").alias("skus"),
        )
    )
    logs = [log1p(name) for name in FEATURE_COLUMNS]
    # Rounding hides the order in which partial sums arrived.
    moments = array(
        *(array(F.round(avg(x), 9), F.round(stddev_pop(x), 9)) for x in logs)
    )
    count, scales = buyers.agg(F.count("*"), moments).first()
    point = array(
        *(
            (x - mean) / spread if spread else lit(0.0)
            for x, (mean, spread) in zip(logs, scales)
        )
    )

    kmeans = KMeans(k=k, seed=seed, maxIter=50, tol=0.01)
    clustered = cluster_customers(
        buyers.withColumn("features", array_to_vector(point)), count, kmeans
    )
    means = clustered.groupBy("cluster").agg(avg("purchase_value")).collect()
    by_value = [cluster for cluster, _ in sorted(means, key=lambda row: row[::-1])]
    return clustered.select(
        *buyers.columns, array_position(lit(by_value), col("cluster")).alias("segment")
    )
