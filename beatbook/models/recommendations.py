"""Top-n SKU recommendations for reps to offer each customer."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from beatbook.models.segments import cluster_customers
from beatbook.operators.entries import filter_not_null, filter_sales
from beatbook.operators.skew import with_row_number
from beatbook.sources.storage import Stage, materialize, workspace

# SKU names are hashed to this many dimensions, which bounds the size of the centroids.
NUM_HASH_FEATURES = 2**13

# Prior weight (in customers) that smooths each cluster's purchase rates toward the global rates.
PRIOR_CUSTOMERS = 20

# SKUs that a customer first bought within this period before the cutoff are held out for validation.
TRIAL_PERIOD = timedelta(days=14)

_GLOBAL_CLUSTER = -1


def sku_recommendations(
    entries: DataFrame, cutoff: date, n: int = 5, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Rank the n new SKUs that each customer with sales before `cutoff` is most likely to buy.

    Customers are clustered by purchase history. A SKU's score is its purchase rate in the customer's cluster,
    so each cluster has one ranking, and a customer is recommended the top n SKUs they have not yet bought.
    This gives the exact top n without a cross join of customers and SKUs.

    The latest purchases are first held out to compare the cluster rankings with a global popularity
    baseline. The better model is then refitted on all sales before the cutoff.
    """
    with workspace(entries.sparkSession) as stage:
        customer_skus = stage(
            filter_sales(filter_not_null(entries, "customer_id"))
            .filter(col("date") < cutoff)
            .groupBy("customer_id", "sku_name")
            .agg((F.min("date") < cutoff - TRIAL_PERIOD).alias("known"))
            .groupBy("customer_id")
            .agg(collect_list(struct("sku_name", "known")).alias("skus"))
        )
        _, validation = _fit(customer_skus, num_clusters, seed, stage)
        is_global = col("cluster") == _GLOBAL_CLUSTER
        hit = arrays_overlap(_first_unused_ranks("known", n), "taken")
        use_global = validation.agg(
            count_if(hit & is_global) >= count_if(hit & ~is_global)
        ).first()[0]

        all_known = transform("skus", lambda sku: sku.withField("known", lit(True)))
        rankings, purchased_ranks = _fit(
            customer_skus.withColumn("skus", all_known), num_clusters, seed, stage
        )
        return materialize(
            purchased_ranks.filter(is_global == use_global)
            .select(
                "customer_id",
                "cluster",
                posexplode(_first_unused_ranks("taken", n)).alias("position", "place"),
            )
            .join(rankings, ["cluster", "place"])
            .select(
                "customer_id", (col("position") + 1).alias("rank"), "sku_name", "score"
            )
        )


def _fit(
    customer_skus: DataFrame, num_clusters: int, seed: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the SKU rankings, and the cluster and global ranks of each customer's purchased SKUs."""
    clustered = stage(
        _cluster_by_purchases(customer_skus, num_clusters, seed).select(
            "customer_id", "cluster", "skus"
        )
    )
    rankings = stage(
        with_row_number(
            _scores(clustered, num_clusters),
            ["cluster"],
            [desc("score"), "sku_name"],
            "place",
        )
    )
    return rankings, (
        clustered.withColumn("cluster", explode(array("cluster", lit(_GLOBAL_CLUSTER))))
        .select("customer_id", "cluster", inline("skus"))
        .join(rankings, ["cluster", "sku_name"])
        .groupBy("customer_id", "cluster")
        .agg(
            collect_list("place").alias("taken"),
            collect_list(when(col("known"), col("place"))).alias("known"),
        )
    )


def _first_unused_ranks(ranks_col: str, n: int) -> Column:
    """Return the first n ranks (1-based) that are not in the array."""
    return F.slice(
        array_except(sequence(lit(1).cast("bigint"), size(ranks_col) + n), ranks_col),
        1,
        n,
    )


def _cluster_by_purchases(
    customer_skus: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Cluster customers on normalized TF-IDF vectors of their `known` SKUs, which downweights common SKUs."""
    num_customers = customer_skus.count()
    with_names = customer_skus.withColumn(
        "names", F.filter("skus", lambda sku: sku["known"])["sku_name"]
    )
    vectors = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="names", outputCol="counts"
    ).transform(with_names)
    if num_customers:
        tfidf = (
            IDF(inputCol="counts", outputCol="weights").fit(vectors).transform(vectors)
        )
        vectors = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    kmeans = KMeans(k=num_clusters, seed=seed, initMode="random", maxIter=15, tol=0.005)
    return cluster_customers(vectors, num_customers, kmeans)


def _scores(clustered: DataFrame, num_clusters: int) -> DataFrame:
    """Score every SKU globally and in every cluster, including clusters where it has no purchases yet."""
    cluster_sizes = dict(clustered.groupBy("cluster").count().collect())
    global_rate = count_if("known") / max(sum(cluster_sizes.values()), 1)
    cluster_rates = (
        (
            count_if(col("known") & (col("cluster") == cluster))
            + global_rate * PRIOR_CUSTOMERS
        )
        / (cluster_sizes.get(cluster, 0) + PRIOR_CUSTOMERS)
        for cluster in range(num_clusters)
    )
    scores = map_from_arrays(
        lit([_GLOBAL_CLUSTER, *range(num_clusters)]), array(global_rate, *cluster_rates)
    )
    skus = (
        clustered.select("cluster", inline("skus"))
        .groupBy("sku_name")
        .agg(scores.alias("scores"))
    )
    return skus.select("sku_name", explode("scores").alias("cluster", "score"))
