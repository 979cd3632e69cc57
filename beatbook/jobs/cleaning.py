"""Build a clean reporting table from raw entries and their updates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from beatbook.functions.times import parse_time
from beatbook.operators.directories import (
    rep_directory,
    sku_spelling_groups,
    aggregate_by_names,
)
from beatbook.operators.entries import (
    with_raw_timestamps,
    filter_not_null,
    with_timestamps,
)
from beatbook.operators.identity import customer_identity_groups
from beatbook.operators.pricing import sku_price_outliers
from beatbook.operators.quality import resubmitted_entries
from beatbook.operators.skew import sparse_join
from beatbook.operators.updates import get_latest_updates, get_upserted_entries
from beatbook.schema import ENTRY, to_ddl
from beatbook.session import run_concurrently
from beatbook.sources.storage import Stage, publishing, workspace
from beatbook.sources.tables import conform_entries

CLEAN = "clean_entries"
SET_ASIDE = "set_aside_entries"


def build_clean_entries(entries: DataFrame, updates: DataFrame, out: str) -> None:
    """Publish `<out>/clean_entries`, typed for the report jobs, and `<out>/set_aside_entries` with a `status`.

    Each step runs on the output of the previous one:

    1. Apply the updates.
    2. Exclude duplicates resubmitted under a new id, with status `copy` and their values unchanged.
    3. Standardize SKUs to their preferred spelling, reps to their current name, and customers to their lowest id.
    4. Exclude price outliers, detected using the standardized names, with status `price_outlier`.

    Both tables are published together, so a rerun overwrites them and a failed run leaves them unchanged.
    """
    spark = entries.sparkSession
    with workspace(spark) as stage, publishing(spark, out) as staging_dir:
        latest_updates = stage(get_latest_updates(updates))
        unchanged = _filter_by_ids(
            with_raw_timestamps(conform_entries(entries)), latest_updates, "left_anti"
        )
        # Deduplication compares raw timestamp strings, while the other steps need the parsed check-in, so stage both.
        merged = stage(
            unchanged.union(get_upserted_entries(latest_updates)).withColumn(
                "checkin", parse_time(col("checkin_time"))
            )
        )
        current_entries = merged.withColumn("checkin_time", col("checkin")).select(
            *ENTRY
        )

        # The entries are materialized only once. Later steps stage just ids and lookups and join them back.
        duplicate_ids = stage(
            resubmitted_entries(merged.select(*ENTRY)).select("entry_id")
        )
        deduplicated = _filter_by_ids(current_entries, duplicate_ids, "left_anti")
        sku_lookup, rep_lookup, customer_lookup = _build_lookups(deduplicated, stage)
        # Of the three lookups, only the SKU lookup affects the baseline price.
        outliers = sku_price_outliers(
            _apply_lookups(deduplicated, {"sku_name": sku_lookup})
        )

        flagged = sparse_join(
            current_entries,
            stage(_build_exclusion_statuses(duplicate_ids, outliers)),
            ["entry_id"],
            "left",
        )
        status = col("status")
        lookups = {
            "sku_name": sku_lookup,
            "sales_rep": rep_lookup,
            "customer_id": customer_lookup,
        }
        result = _cast_timestamps(
            _apply_lookups(flagged, lookups, unless=status == "copy")
        )
        run_concurrently(
            spark,
            lambda: result.filter(status.isNull())
            .drop("status")
            .write.parquet(f"{staging_dir}/{CLEAN}"),
            lambda: result.filter(status.isNotNull()).write.parquet(
                f"{staging_dir}/{SET_ASIDE}"
            ),
        )


def read_entries_with_status(spark: SparkSession, out: str) -> DataFrame:
    """Read the union of both `build_clean_entries` tables, with each entry's `status`."""
    clean = (
        spark.read.schema(to_ddl(ENTRY))
        .parquet(f"{out}/{CLEAN}")
        .withColumn("status", lit("clean"))
    )
    excluded = spark.read.schema(clean.schema).parquet(f"{out}/{SET_ASIDE}")
    id_col, *other_cols = ENTRY
    return clean.union(excluded).select(id_col, "status", *other_cols)


def _filter_by_ids(entries: DataFrame, entry_ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join the entries to `entry_ids`. Null ids never match."""
    return sparse_join(
        entries,
        filter_not_null(entry_ids, "entry_id").select("entry_id"),
        ["entry_id"],
        how,
    )


def _cast_timestamps(entries: DataFrame) -> DataFrame:
    return with_timestamps(entries).select(*entries.columns)


def _build_exclusion_statuses(
    duplicate_ids: DataFrame, outliers: DataFrame
) -> DataFrame:
    """Return one `status` per excluded id. Outliers are detected after deduplication, so the inputs are disjoint."""
    duplicates = duplicate_ids.select("entry_id", lit("copy").alias("status"))
    return filter_not_null(
        duplicates.union(outliers.select("entry_id", lit("price_outlier"))), "entry_id"
    ).distinct()


def _build_lookups(entries: DataFrame, stage: Stage) -> list[DataFrame]:
    """Build (key, replacement) lookups for SKUs, reps and customers, omitting unchanged values where possible."""
    name_stats = stage(aggregate_by_names(entries))
    sku_lookup, rep_lookup, customer_lookup = run_concurrently(
        entries.sparkSession,
        lambda: stage(
            sku_spelling_groups(name_stats, tallied=True).filter(
                "sku_name != preferred_name"
            )
        ),
        lambda: stage(rep_directory(name_stats, tallied=True).filter("is_current")),
        lambda: stage(
            customer_identity_groups(name_stats).filter("customer_id != group_id")
        ),
    )
    return [
        sku_lookup.select("sku_name", "preferred_name"),
        rep_lookup.select("sales_rep_id", "sales_rep"),
        customer_lookup.select("customer_id", "group_id"),
    ]


def _apply_lookups(
    entries: DataFrame, lookups: Mapping[str, DataFrame], unless: Column | bool = False
) -> DataFrame:
    """Replace each column's value with its lookup match, if any, skipping rows where `unless` is true."""
    for column, lookup in lookups.items():
        join_key = lookup.columns[0]
        joined = sparse_join(
            entries, lookup.toDF(join_key, "replacement"), [join_key], "left"
        )
        value = when(lit(unless), col(column)).otherwise(
            coalesce("replacement", column)
        )
        entries = joined.withColumn(column, value).drop("replacement")
    return entries
