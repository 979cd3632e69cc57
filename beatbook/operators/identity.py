"""Entity resolution for customers that were registered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from beatbook.functions.text import fold
from beatbook.operators.directories import CUSTOMER_LABELS
from beatbook.operators.entries import filter_not_null
from beatbook.operators.graph import connected_components, with_component
from beatbook.operators.skew import join_on, repartition_if_few_files
from beatbook.sources.storage import materialize

# Hash names in chunks of this many characters, so long values (e.g. pasted notes) aren't rehashed per character.
NAME_CHUNK_SIZE = 128
_NO_DELETION = -1


def customer_identity_groups(entries: DataFrame) -> DataFrame:
    """Group customer ids transitively linked by a normalized code or name, and add each group's size and value."""
    records = materialize(
        filter_not_null(entries, "customer_id")
        .groupBy("customer_id", *CUSTOMER_LABELS)
        .agg(F.sum("total_value_sold").alias("value"))
        .select(
            "customer_id", "value", array(*map(fold, CUSTOMER_LABELS)).alias("labels")
        )
    )
    labels = records.select(
        col("customer_id").alias("a"), posexplode("labels").alias("kind", "label")
    )
    labels = labels.filter(col("label") != "")
    # Link each customer to the minimum id with the same label, which connects them without generating all pairs.
    id_bounds = labels.groupBy("kind", "label").agg(
        F.min("a").alias("b"), F.max("a").alias("highest")
    )
    edges = join_on(
        labels, id_bounds.filter(col("b") < col("highest")), ["kind", "label"]
    )

    customers = records.groupBy("customer_id").agg(F.sum("value").alias("value"))
    members = with_component(
        customers, "customer_id", connected_components(edges), "group_id"
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("value").alias("group_value")
    )
    return join_on(members.select("customer_id", "group_id"), groups, ["group_id"])


def near_duplicate_customer_names(
    entries: DataFrame, chunk_size: int = NAME_CHUNK_SIZE
) -> DataFrame:
    """Find all pairs of normalized customer names with a Levenshtein distance of 1.

    Two names match if and only if deleting a character from one gives the other, or deleting the same
    position from both gives the same string. Joining on these deletion variants avoids comparing all pairs.
    """
    names = materialize(
        filter_not_null(entries, "customer_id", "customer_name")
        # Normalization is expensive, so deduplicate the spellings first.
        .groupBy("customer_name")
        .agg(F.min("customer_id").alias("customer_id"))
        .groupBy(fold("customer_name").alias("name"))
        .agg(F.min("customer_id").alias("customer_id"))
        .withColumn("name_id", monotonically_increasing_id())
    ).filter(col("name") != "")

    # Force a sort-merge join: Spark estimates an explode's size from its input and would broadcast far too many rows.
    variants = _hash_deletion_variants(
        repartition_if_few_files(names, "name_id"), chunk_size
    ).hint("merge")
    deletion_pos = col("cut")
    other_deletion_pos = col("other_cut")
    is_substitution = (deletion_pos == other_deletion_pos) & (
        col("name_id") < col("other_id")
    )
    candidates = (
        variants.join(variants.toDF("other_id", "other_cut", "variant"), "variant")
        .filter(
            when(
                other_deletion_pos == _NO_DELETION, deletion_pos != _NO_DELETION
            ).otherwise(is_substitution)
        )
        .select("name_id", "other_id")
        .distinct()
    )

    records = names.select("name_id", struct("name", "customer_id").alias("one"))
    pairs = candidates.join(records, "name_id").join(
        records.toDF("other_id", "other"), "other_id"
    )
    # Candidates were matched by hash, so verify the edit distance to rule out collisions.
    pairs = pairs.filter(levenshtein("one.name", "other.name", threshold=1) == 1)
    a = least("one", "other")
    b = greatest("one", "other")
    return pairs.select(
        a["name"].alias("name_a"),
        b["name"].alias("name_b"),
        a["customer_id"].alias("customer_id_a"),
        b["customer_id"].alias("customer_id_b"),
    )


def _hash_deletion_variants(names: DataFrame, chunk_size: int) -> DataFrame:
    """Hash each name's single-character deletions (at position `cut`), plus the unmodified name once per chunk.

    Only the chunk containing the deletion is rehashed; its prefix and suffix are hashed once per chunk.
    The unmodified name uses a chunk one character shorter, to align with the deletion variants.
    """
    name, start, is_unmodified, chunk_text = map(
        col, ("name", "start", "whole", "middle")
    )
    width = when(is_unmodified, chunk_size - 1).otherwise(chunk_size)
    context_hash = xxhash64(start, left(name, start), substr(name, start + width + 1))
    chunks = (
        names.withColumn(
            "start", explode(sequence(lit(0), length(name), lit(chunk_size)))
        )
        .withColumn("whole", explode(lit([True, False])))
        .withColumns({"around": context_hash, "middle": substr(name, start + 1, width)})
    )
    offsets = when(is_unmodified, lit([_NO_DELETION])).when(
        chunk_text != "", sequence(lit(0), length(chunk_text) - 1)
    )
    offset = col("offset")
    chunk_variant = when(is_unmodified, chunk_text).otherwise(
        overlay(chunk_text, lit(""), offset + 1, 1)
    )
    return chunks.withColumn("offset", explode(offsets)).select(
        "name_id",
        when(is_unmodified, _NO_DELETION).otherwise(start + offset).alias("cut"),
        xxhash64("around", chunk_variant).alias("variant"),
    )
