"""Tables derived from the entries for downstream use. Each run overwrites its table."""

from pyspark.sql import DataFrame

from beatbook.operators.directories import customer_directory
from beatbook.operators.overview import daily_sketches
from beatbook.operators.quality import resubmitted_entries
from beatbook.operators.visits import aggregate_visits
from beatbook.sources.storage import publish_table


def build_visit_table(entries: DataFrame, out: str) -> DataFrame:
    """Publish `<out>/visits`, partitioned by check-in `date`. Visits without a date go to the null partition."""
    return publish_table(aggregate_visits(entries), out, "visits", partition_by="date")


def build_customer_directory(entries: DataFrame, out: str) -> DataFrame:
    """Publish the current record for each customer to `<out>/customers`."""
    return publish_table(customer_directory(entries), out, "customers")


def remove_resubmissions(entries: DataFrame, out: str) -> DataFrame:
    """Publish `<out>/original_entries` without duplicates resubmitted under a new id, and return the duplicates."""
    duplicates = resubmitted_entries(entries)
    publish_table(
        entries.join(duplicates, "entry_id", "left_anti"), out, "original_entries"
    )
    return duplicates


def build_daily_sketches(entries: DataFrame, out: str) -> DataFrame:
    """Publish `<out>/daily_sketches` (a few kilobytes per day) for estimating the overview of any date range."""
    return publish_table(daily_sketches(entries), out, "daily_sketches")
