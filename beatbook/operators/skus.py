"""SKU sales trends and product families derived from SKU names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    asc_nulls_last,
    broadcast,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    get,
    grouping,
    lag,
    lead,
    lit,
    sequence,
    size,
    split,
    substring_index,
    when,
)

from beatbook.functions.amounts import zero_if_null, safe_divide
from beatbook.functions.sku_names import (
    is_offer,
    extract_product_name,
    extract_unit_size,
)
from beatbook.functions.times import trunc_to_month, previous_month_value, trunc_to_week
from beatbook.operators.entries import (
    filter_with_checkin,
    filter_not_null,
    is_sold,
    filter_sales,
)
from beatbook.operators.skew import with_running_aggregates, join_on
from beatbook.sources.storage import materialize


def sku_weekly_trend(entries: DataFrame) -> DataFrame:
    """Compute weekly quantity and value per SKU, with the week-over-week value ratio and 4-week moving average.

    Missing weeks between a SKU's first and last week are filled with zeros.
    """
    sku_window = Window.partitionBy("sku_name").orderBy("week")
    weekly = (
        filter_with_checkin(filter_not_null(entries, "sku_name"))
        .groupBy("sku_name", trunc_to_week("date").alias("week"))
        .agg(
            F.sum("unit_sold").alias("quantity"),
            F.sum("total_value_sold").alias("value"),
        )
        .withColumn(
            "idle_days",
            zero_if_null(datediff(lead("week").over(sku_window), "week") - 7),
        )
    )
    # Fill gaps by exploding each week into itself and the empty weeks that follow it.
    offset = col("offset")
    gap_filled = weekly.withColumn(
        "offset", explode(sequence(lit(0), "idle_days", lit(7)))
    ).select(
        "sku_name",
        date_add("week", offset).alias("week"),
        *(
            zero_if_null(when(offset == 0, col(name))).alias(name)
            for name in ("quantity", "value")
        ),
    )
    window_4w = sku_window.rowsBetween(-3, 0)
    return gap_filled.withColumns(
        {
            "value_ratio": safe_divide(col("value"), lag("value").over(sku_window)),
            "avg_value_4w": safe_divide(
                F.sum("value").over(window_4w), F.count("*").over(window_4w)
            ),
        }
    )


def sku_monthly_reach(entries: DataFrame) -> DataFrame:
    """Count total, new and retained buyers per SKU and month, with the share of visited customers who bought."""
    # Also emit each entry under a null sentinel SKU to count buyers and visited customers in one pass.
    null_sku = lit(None).cast("string")
    skus = when(is_sold(), array("sku_name", null_sku)).otherwise(array(null_sku))
    last_purchase_month = lag("month").over(
        Window.partitionBy("sku_name", "customer_id").orderBy("month")
    )
    counts = materialize(
        filter_with_checkin(filter_not_null(entries, "customer_id"))
        .select(
            explode(skus).alias("sku_name"),
            "customer_id",
            trunc_to_month("date").alias("month"),
        )
        .distinct()
        .withColumn("last_bought", last_purchase_month)
        .groupBy("sku_name", "month")
        .agg(
            F.count("*").alias("buyers"),
            count_if(col("last_bought").isNull()).alias("new_buyers"),
            count_if(col("last_bought") == add_months("month", -1)).alias(
                "kept_buyers"
            ),
        )
    )
    visited_counts = counts.filter(col("sku_name").isNull()).select(
        "month", col("buyers").alias("customers_visited")
    )
    return (
        filter_not_null(counts, "sku_name")
        # Safe to broadcast: one row per calendar month.
        .join(broadcast(visited_counts), "month")
        .select(*counts.columns, "customers_visited")
        .withColumn("reach", safe_divide(col("buyers"), col("customers_visited")))
    )


def sku_price_volume_bridge(entries: DataFrame) -> DataFrame:
    """Decompose each SKU's month-over-month value change into a price index times a volume index."""
    monthly = (
        filter_sales(entries)
        .groupBy("sku_name", trunc_to_month("date").alias("month"))
        .agg(
            F.sum("unit_sold").alias("quantity"),
            F.sum("total_value_sold").alias("value"),
        )
        .withColumn("avg_price", safe_divide(col("value"), col("quantity")))
    )
    previous_price = previous_month_value("avg_price", "sku_name")
    return monthly.withColumns(
        {
            "price_index": safe_divide(col("avg_price"), previous_price),
            "volume_index": safe_divide(
                col("quantity"), previous_month_value("quantity", "sku_name")
            ),
            "value_at_previous_price": col("quantity") * previous_price,
        }
    )


def sku_catalog(entries: DataFrame) -> DataFrame:
    """Parse each SKU name into brand, product, unit size and offer flag, and include the SKU's totals."""
    sku_name = col("sku_name")
    totals = {
        "entries": F.count("*"),
        "quantity": F.sum("unit_sold"),
        "value": F.sum("total_value_sold"),
    }
    attributes = {
        "product": extract_product_name(sku_name),
        "unit_size": extract_unit_size(sku_name),
        "on_offer": is_offer(sku_name),
    }
    aggregated = (
        filter_not_null(entries, "sku_name")
        .groupBy(sku_name)
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    skus = materialize(
        aggregated.withColumns(attributes).withColumn("first_word", _leading_words(1))
    )
    brand = when(col("takes_two_words"), _leading_words(2)).otherwise(col("first_word"))
    return join_on(skus, _infer_brand_word_counts(skus), ["first_word"]).select(
        sku_name, brand.alias("brand"), *attributes, *totals
    )


def _leading_words(count: int) -> Column:
    return substring_index("product", " ", count)


def _infer_brand_word_counts(skus: DataFrame) -> DataFrame:
    """Infer, for each first word of a product name, whether it starts a two-word brand.

    A second word counts as part of the brand if it is followed by more words in several products and appears
    nowhere else. This excludes generic words such as "gold" or "jam", which occur under many brands. More than
    two thirds of the products sharing a first word must have such a second word.
    """
    products = (
        skus.select("first_word", "product")
        .distinct()
        .withColumn("words", split("product", " "))
    )
    word_counts = (
        products.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    prefix_counts = products.groupBy("first_word", get("words", 1).alias("word")).agg(
        F.count("*").alias("products"), count_if(size("words") > 2).alias("led")
    )
    is_brand_word = (col("led") > 1) & (col("led") == col("count"))
    matching_products = zero_if_null(F.sum(when(is_brand_word, col("products"))))
    by_first_word = join_on(prefix_counts, word_counts, ["word"], "left").groupBy(
        "first_word"
    )
    return by_first_word.agg(
        (3 * matching_products > 2 * F.sum("products")).alias("takes_two_words")
    )


def sku_product_families(entries: DataFrame) -> DataFrame:
    """Rank brands and products separately by sales value, rolled up across pack sizes, spellings and offers.

    A product sold in ten pack sizes may never appear in a SKU-level top-N. Names containing only a pack size
    form one family with a null name, so each level's totals cover all entries that have a SKU name.
    """
    families = (
        sku_catalog(entries)
        .groupingSets([["brand"], ["brand", "product"]], "brand", "product")
        .agg(
            when(grouping("product") == 1, "brand").otherwise("product").alias("level"),
            F.count("*").alias("skus"),
            count_distinct("unit_size").alias("unit_sizes"),
            *(F.sum(name).alias(name) for name in ("entries", "quantity", "value")),
            zero_if_null(F.sum(when(col("on_offer"), col("value")))).alias(
                "offer_value"
            ),
        )
    )
    order = [
        desc_nulls_last("value"),
        asc_nulls_last("brand"),
        asc_nulls_last("product"),
    ]
    ranked = with_running_aggregates(
        families, ["level"], order, sums={"places": lit(1), "value": col("value")}
    )
    return ranked.select(
        "level",
        (col("places_before") + 1).alias("rank"),
        *families.drop("level").columns,
        safe_divide(col("value"), col("value_overall")).alias("value_share"),
    )
