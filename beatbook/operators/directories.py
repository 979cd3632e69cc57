"""Master data derived from the denormalized entries, since the source has no dimension tables."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, lit, struct, when

from beatbook.functions.text import fold, is_not_blank
from beatbook.operators.entries import filter_not_null, filter_by_reps, with_timestamps
from beatbook.operators.skew import join_on, top_per_group
from beatbook.schema import VISIT_KEY
from beatbook.sources.storage import materialize

CUSTOMER_LABELS = ("customer_code", "customer_name")


def aggregate_by_names(entries: DataFrame) -> DataFrame:
    """Aggregate entries in one pass by SKU name, by rep id and name, and by customer id, code and name.

    Each row belongs to one grouping set, with nulls in the other key columns. The result can replace the entries
    as input to `customer_identity_groups` and, with `tallied=True`, to `rep_directory` and `sku_spelling_groups`.
    """
    grouping_sets = [
        ["sku_name"],
        ["sales_rep_id", "sales_rep"],
        ["customer_id", *CUSTOMER_LABELS],
    ]
    return (
        with_timestamps(entries)
        .groupingSets(grouping_sets, *chain(*grouping_sets))
        .agg(
            count("*").alias("entries"),
            F.sum("total_value_sold").alias("total_value_sold"),
            F.min("checkin_time").alias("first_checkin"),
            F.max("checkin_time").alias("last_checkin"),
        )
    )


def rep_directory(entries: DataFrame, tallied: bool = False) -> DataFrame:
    """List the names used by each rep id and flag the latest as current. Multiple names split a rep's total.

    Set `tallied=True` if `entries` is the output of `aggregate_by_names`.
    """
    named_entries = filter_by_reps(entries).filter(is_not_blank("sales_rep"))
    if not tallied:
        checkin = col("checkin_time")
        named_entries = with_timestamps(named_entries).withColumns(
            {"entries": lit(1), "first_checkin": checkin, "last_checkin": checkin}
        )
    id_name_pairs = materialize(
        named_entries.groupBy("sales_rep_id", "sales_rep").agg(
            F.sum("entries").alias("entries"),
            F.min("first_checkin").alias("first_checkin"),
            F.max("last_checkin").alias("last_checkin"),
        )
    )
    name_counts = id_name_pairs.groupBy("sales_rep_id").agg(
        count("*").alias("names_for_id")
    )
    id_counts = id_name_pairs.groupBy("sales_rep").agg(count("*").alias("ids_for_name"))
    latest_first = [desc_nulls_last("last_checkin"), desc("entries"), "sales_rep"]
    current_names = top_per_group(id_name_pairs, ["sales_rep_id"], latest_first, 1)
    per_id = current_names.select(
        "sales_rep_id", col("sales_rep").alias("current")
    ).join(name_counts, "sales_rep_id")
    return join_on(
        join_on(id_name_pairs, per_id, ["sales_rep_id"]), id_counts, ["sales_rep"]
    ).select(
        *id_name_pairs.columns,
        "names_for_id",
        "ids_for_name",
        (col("sales_rep") == col("current")).alias("is_current"),
    )


def customer_directory(entries: DataFrame) -> DataFrame:
    """Return one record per customer with its latest code and name, most frequent rep and lifetime totals.

    Entries are aggregated by visit, then rep, then customer, to avoid skew from hot keys such as a walk-in customer.
    """

    def latest_non_blank(label: str) -> Column:
        return F.max(
            when(is_not_blank(label), struct("checkin_time", "entry_id", label))
        ).alias(label)

    per_visit = (
        with_timestamps(filter_not_null(entries, "customer_id"))
        .groupBy(*VISIT_KEY)
        .agg(
            *map(latest_non_blank, CUSTOMER_LABELS),
            F.sum("total_value_sold").alias("value"),
        )
    )
    per_rep = per_visit.groupBy("customer_id", "sales_rep_id").agg(
        *(F.max(label).alias(label) for label in CUSTOMER_LABELS),
        count("*").alias("visits"),
        F.min("checkin_time").alias("first_checkin"),
        F.max("checkin_time").alias("last_checkin"),
        F.sum("value").alias("value"),
    )
    rep_sort_key = when(
        col("sales_rep_id").isNotNull(), struct(-col("visits"), "sales_rep_id")
    )
    return per_rep.groupBy("customer_id").agg(
        *(F.max(label)[label].alias(label) for label in CUSTOMER_LABELS),
        F.sum("visits").alias("visits"),
        F.min(rep_sort_key)["sales_rep_id"].alias("main_rep_id"),
        F.min("first_checkin").cast("date").alias("first_visit_date"),
        F.max("last_checkin").cast("date").alias("last_visit_date"),
        F.sum("value").alias("total_value"),
    )


def sku_spelling_groups(entries: DataFrame, tallied: bool = False) -> DataFrame:
    """Map each SKU name to the most frequent spelling among names that differ only in case or whitespace.

    Set `tallied=True` if `entries` is the output of `aggregate_by_names`.
    """
    entry_count = F.sum("entries") if tallied else count("*")
    spellings = materialize(
        filter_not_null(entries, "sku_name")
        .groupBy("sku_name")
        .agg(entry_count.alias("entries"), F.sum("total_value_sold").alias("value"))
        .withColumn("folded_name", fold("sku_name"))
    ).filter(col("folded_name") != "")
    groups = spellings.groupBy("folded_name").agg(
        F.min(struct(-col("entries"), "sku_name"))["sku_name"].alias("preferred_name"),
        count("*").alias("spellings"),
        F.sum("value").alias("group_value"),
    )
    return join_on(spellings, groups, ["folded_name"]).select(
        "sku_name",
        "folded_name",
        "preferred_name",
        "entries",
        "spellings",
        "group_value",
    )
