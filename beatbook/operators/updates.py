"""Entry upserts and deletes. Only the latest update per entry is applied, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from beatbook.functions.amounts import zero_if_null
from beatbook.functions.times import trunc_to_month
from beatbook.operators.entries import with_timestamps
from beatbook.operators.skew import top_per_group
from beatbook.schema import ENTRY

VERSION_COLUMNS = ("edited_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each entry by `edited_at`, breaking ties by highest `update_id`."""
    return top_per_group(
        updates, ["entry_id"], [desc(name) for name in VERSION_COLUMNS], 1
    ).drop("rank")


def get_upserted_entries(latest_updates: DataFrame) -> DataFrame:
    """Return the entries inserted or replaced by `latest_updates`, excluding voided ones."""
    return latest_updates.filter(~col("is_void")).select(*ENTRY)


def apply_updates(entries: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Merge `latest_updates` into `entries`, returning the time columns as timestamps."""
    unchanged = entries.join(latest_updates.select("entry_id"), "entry_id", "left_anti")
    return with_timestamps(unchanged.select(*ENTRY)).union(
        with_timestamps(get_upserted_entries(latest_updates))
    )


def restated_monthly_totals(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rep-months whose entry count or value changes once the updates are applied."""
    updated_ids = updates.select("entry_id").distinct().withColumn("updated", lit(True))
    existing = entries.join(updated_ids, "entry_id", "left").select(
        *ENTRY, lit(True).alias("before"), col("updated").isNull().alias("after")
    )
    upserts = get_upserted_entries(get_latest_updates(updates)).withColumns(
        {"before": lit(False), "after": lit(True)}
    )

    states = ("before", "after")
    value = col("total_value_sold")
    return (
        with_timestamps(existing)
        .unionByName(with_timestamps(upserts))
        .groupBy("sales_rep_id", trunc_to_month("date").alias("month"))
        .agg(
            *(count_if(state).alias(f"entries_{state}") for state in states),
            *(
                zero_if_null(F.sum(when(col(state), value))).alias(f"value_{state}")
                for state in states
            ),
        )
        .withColumn("value_change", col("value_after") - col("value_before"))
        .filter(
            (col("entries_before") != col("entries_after")) | (col("value_change") != 0)
        )
    )
