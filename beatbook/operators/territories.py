"""Territories: connected components of the graph of reps linked by shared customers.

Most customers have one or two reps, so their rep pairs can be counted directly. A hub, such as the walk-in
customer, is served by most reps and must never be expanded into pairs. Instead, reps are grouped by hub set
(the `circle` column), and hub-only links are computed between hub sets and apply to all of their members.
Hub sets are compared with a tiled join and immediately aggregated to a count and a minimum neighbour id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from beatbook.functions.amounts import zero_if_null
from beatbook.operators.entries import filter_not_null, filter_by_reps
from beatbook.operators.graph import connected_components, with_component
from beatbook.operators.skew import join_on, tiled_join
from beatbook.session import run_concurrently
from beatbook.sources.storage import materialize

# A customer with more reps than this is a hub. The threshold affects performance only, not the result.
HUB_REP_THRESHOLD = 32


def rep_territories(
    entries: DataFrame, min_shared: int = 3, hub_reps: int = HUB_REP_THRESHOLD
) -> DataFrame:
    """Return each rep's territory and direct link count. A link requires at least `min_shared` shared customers."""
    rep_customers = materialize(
        filter_by_reps(entries).select("sales_rep_id", "customer_id").distinct()
    )
    rep_counts = (
        filter_not_null(rep_customers, "customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("reps"))
    )
    shared = join_on(
        rep_customers, materialize(rep_counts.filter(col("reps") > 1)), ["customer_id"]
    )

    members = _group_reps_by_hub_set(shared.filter(col("reps") > hub_reps))
    # A hub set's id is its minimum rep id. If it has at least min_shared hubs, all its members are linked.
    eligible = members.filter(size("hubs") >= min_shared)
    rep_to_hub_set = eligible.select("sales_rep_id", "circle")
    probes = _build_prefix_probes(
        eligible.filter(col("sales_rep_id") == col("circle")), min_shared
    )
    neighbours = _link_hub_sets(
        probes.withColumn("group", col("circle")), min_shared
    ).groupBy("circle")
    hub_set_degrees, pair_links = run_concurrently(
        entries.sparkSession,
        lambda: materialize(
            neighbours.agg(
                (F.sum("other_size") - 1).alias("links"),
                F.min("other_group").alias("b"),
            )
        ),
        lambda: materialize(
            _find_rep_pair_links(
                shared.filter(col("reps") <= hub_reps), members, min_shared
            )
        ),
    )
    components = _merge_components(
        pair_links.union(rep_to_hub_set).union(hub_set_degrees.drop("links")),
        probes,
        min_shared,
    )

    degrees = (
        rep_customers.select("sales_rep_id", lit(0).alias("links"))
        .union(pair_links.select(explode(array("a", "b")), lit(1)))
        .union(
            join_on(rep_to_hub_set, hub_set_degrees, ["circle"]).select(
                "sales_rep_id", "links"
            )
        )
        .groupBy("sales_rep_id")
        .agg(F.sum("links").alias("linked_reps"))
    )
    territories = (
        with_component(rep_customers, "sales_rep_id", components, "territory_id")
        .groupBy("territory_id")
        .agg(
            count_distinct("sales_rep_id").alias("territory_reps"),
            count_distinct("customer_id").alias("territory_customers"),
        )
    )
    reps = with_component(degrees, "sales_rep_id", components, "territory_id")
    return join_on(reps, territories, ["territory_id"]).select(
        "sales_rep_id",
        "territory_id",
        "territory_reps",
        "linked_reps",
        "territory_customers",
    )


def _common_hub_count() -> Column:
    return zero_if_null(array_size(array_intersect("hubs_a", "hubs_b")))


def _group_reps_by_hub_set(rep_hubs: DataFrame) -> DataFrame:
    """Return each hub-serving rep with its `hubs` in ascending rep count, its hub set id and the set's member count."""
    sorted_hubs = sort_array(collect_list(struct("reps", "customer_id")))["customer_id"]
    reps = rep_hubs.groupBy("sales_rep_id").agg(sorted_hubs.alias("hubs"))
    hub_sets = reps.groupBy("hubs").agg(
        F.min("sales_rep_id").alias("circle"), count("*").alias("size")
    )
    return materialize(join_on(reps, hub_sets, ["hubs"]))


def _build_prefix_probes(hub_sets: DataFrame, min_shared: int) -> DataFrame:
    """Explode each hub set into one row per `hub` in its prefix, for a prefix-filtered join.

    The least frequent hub shared by two linked sets is followed by at least min_shared - 1 more in both lists.
    That many of each set's most frequent hubs, which would generate the most pairs, can be dropped as join keys.
    """
    prefix = F.slice("hubs", 1, size("hubs") - (min_shared - 1))
    return hub_sets.select(explode(prefix).alias("hub"), "circle", "hubs", "size")


def _link_hub_sets(probes: DataFrame, min_shared: int) -> DataFrame:
    """Return the ordered pairs of hub sets, including self-pairs, that share at least `min_shared` hubs.

    A pair is kept only at its first common hub, so it appears once and can be aggregated without materializing.
    """
    other_probes = probes.withColumnsRenamed(
        {name: f"other_{name}" for name in ("circle", "hubs", "size", "group")}
    )
    common_hubs = array_intersect("hubs", "other_hubs")
    pairs = tiled_join(probes, other_probes, "hub", "circle", "other_circle")
    return pairs.filter(
        (get(common_hubs, 0) == col("hub")) & (size(common_hubs) >= min_shared)
    )


def _merge_components(
    links: DataFrame, probes: DataFrame, min_shared: int
) -> DataFrame:
    """Compute connected components, merging each with its lowest hub-linked neighbour until convergence.

    Each iteration at least halves the number of unconverged components and skips hubs confined to one component.
    """
    while True:
        components = connected_components(links)
        labelled = with_component(probes, "circle", components, "group")
        spanning_hubs = (
            labelled.groupBy("hub")
            .agg((F.min("group") < F.max("group")).alias("divided"))
            .filter("divided")
        )
        pairs = _link_hub_sets(
            join_on(labelled, spanning_hubs, ["hub"], "left_semi"), min_shared
        )
        new_links = materialize(
            pairs.filter(col("group") != col("other_group"))
            .groupBy("group")
            .min("other_group")
        )
        if new_links.isEmpty():
            return components
        links = components.union(new_links).toDF("a", "b")


def _find_rep_pair_links(
    non_hub_rep_customers: DataFrame, members: DataFrame, min_shared: int
) -> DataFrame:
    """Return linked rep pairs (`a` < `b`) that do not reach `min_shared` through hubs alone."""
    rep_customers = non_hub_rep_customers.select("customer_id", "sales_rep_id")
    hubs = members.select("sales_rep_id", "hubs")
    return (
        rep_customers.toDF("customer_id", "a")
        .join(rep_customers.toDF("customer_id", "b"), "customer_id")
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("ordinary"))
        .join(hubs.toDF("a", "hubs_a"), "a", "left")
        .join(hubs.toDF("b", "hubs_b"), "b", "left")
        .filter(
            _common_hub_count().between(min_shared - col("ordinary"), min_shared - 1)
        )
        .select("a", "b")
    )
