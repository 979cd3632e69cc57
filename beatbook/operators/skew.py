"""Skew-tolerant joins, top-k and running aggregates."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from beatbook.functions.amounts import zero_if_null
from beatbook.sources.storage import materialize

# Maximum row count for broadcasting a narrow table, equivalent to tens of megabytes.
BROADCAST_ROWS = 500_000
# Bytes of string data counted as one narrow row when estimating broadcast size.
TEXT_PER_ROW = 64

# Each Bloom filter row has 512 bits. This many keys per row keeps the false positive rate below 1%.
KEYS_PER_FILTER_ROW = 40
_FILTER_WORDS = [f"_word_{i}" for i in range(8)]

# Approximate number of rows per side in one tile of a tiled join.
TILE_ROWS = 256

# Target row count for a task that must hold nearly all of its rows in memory.
ROWS_PER_TASK = 250_000

_SLICE = "_slice"
_BEFORE = (Window.unboundedPreceding, -1)
_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns.

    Also use this wherever a join key may be skewed. A plain join shares its partitioning with an adjacent
    aggregation on the same keys, which prevents adaptive query execution (AQE) from splitting the hot key.
    This join gets its own shuffle.
    """
    renamed = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()),
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def sparse_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti `join_on` with a narrow table that matches few rows, avoiding a full shuffle.

    A small table is broadcast. For a larger one, a bounded-size Bloom filter is broadcast instead, and only the
    rows that pass it are shuffled for the exact join. Both DataFrames are read more than once.
    """
    row_text_bytes = sum(
        (
            zero_if_null(octet_length(name))
            for name, dtype in table.dtypes
            if dtype == "string"
        ),
        lit(0),
    )
    row_count, text_bytes = table.agg(
        count("*"), zero_if_null(F.sum(row_text_bytes))
    ).first()
    if row_count + text_bytes // TEXT_PER_ROW <= BROADCAST_ROWS:
        return join_on(rows, broadcast(table), keys, how)
    candidates, unmatched = _split_by_key_membership(
        rows,
        table,
        keys,
        min(math.ceil(row_count / KEYS_PER_FILTER_ROW), BROADCAST_ROWS),
    )
    joined = join_on(candidates, table.hint("merge"), keys, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _split_by_key_membership(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], num_slots: int
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split rows into those whose keys may be in the table and those that definitely aren't."""
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))
    hash_columns = {
        "_slot": pmod(key_hash, lit(num_slots)),
        "_draw": xxhash64(key_hash),
    }
    masks = {
        word: expr(f"shiftleft(1L, int((_draw >> {6 * i}) & 63))")
        for i, word in enumerate(_FILTER_WORDS)
    }
    bloom_filter = (
        table.withColumns(hash_columns)
        .groupBy("_slot")
        .agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    probed = rows.withColumns(hash_columns).join(
        broadcast(bloom_filter), "_slot", "left"
    )
    might_match = reduce(
        and_, (zero_if_null(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    scale: int = 1,
) -> DataFrame:
    """Perform a salted many-to-many inner join for keys that may be skewed on both sides.

    AQE splits a join by input size, not output size. Here each side's rows for a key are hashed by id into
    blocks, and each pair of blocks becomes a separate join key. `scale` multiplies the block size and reduces
    row replication by the same factor.
    """
    tagged_keys = left.select(key, lit(0).alias("side")).union(
        right.select(key, lit(1))
    )
    counts = (
        ceil(count_if(col("side") == side) / (scale * TILE_ROWS)) for side in (0, 1)
    )
    block_counts = tagged_keys.groupBy(key).agg(array(*counts).alias("_blocks"))
    hot_keys = materialize(
        block_counts.filter(col("_blocks")[0] * col("_blocks")[1] > 1)
    )

    def salt_and_replicate(rows: DataFrame, side: int, row_id: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            coalesce(col("_blocks")[i], lit(1)) for i in (side, 1 - side)
        )
        return (
            join_on(rows, hot_keys, [key], "left")
            .withColumn(f"_block_{side}", pmod(xxhash64(row_id), num_blocks))
            .withColumn(
                f"_block_{1 - side}", explode(sequence(lit(0), num_other_blocks - 1))
            )
            .drop("_blocks")
        )

    # Force a sort-merge join: Spark estimates exploded data from its source size and could broadcast far too much.
    tile_keys = ["_block_0", "_block_1"]
    return (
        salt_and_replicate(left, 0, left_id)
        .join(salt_and_replicate(right, 1, right_id).hint("merge"), [key, *tile_keys])
        .drop(*tile_keys)
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it has at most BROADCAST_ROWS rows."""
    return broadcast(table) if table.count() <= BROADCAST_ROWS else table


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first k rows of each group, with a 1-based `rank` column.

    For k up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default), each task keeps only its
    local top k per group before the shuffle, so a hot group costs no more than a small one.
    """
    ranked = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k)


def repartition_if_few_files(table: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized table that has fewer files than cores, to parallelize expensive per-row work."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return (
        table
        if len(table.inputFiles()) >= parallelism
        else table.repartition(parallelism, key)
    )


def aggregate_in_bounded_partitions(
    rows: DataFrame, by: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `aggregate` on partitions of bounded size. Each of its groupings must include the `by` columns.

    A high-cardinality aggregation would otherwise hold a whole input split in memory. Groups are hash-partitioned
    into as many partitions as the row count requires, so `aggregate` needs no further shuffle. Groups too large
    for one task are left to the aggregation's own shuffles, which distribute them by the finer keys.

    Sizing the partitions requires reading the input twice.
    """
    group_sizes = rows.groupBy(*by).count()
    total_rows, max_group_size = group_sizes.agg(
        zero_if_null(F.sum("count")), zero_if_null(F.max("count"))
    ).first()
    if total_rows <= ROWS_PER_TASK:
        return aggregate(rows)
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / ROWS_PER_TASK),
    )
    if max_group_size <= ROWS_PER_TASK:
        return aggregate(rows.repartition(num_partitions, *by))
    hot_keys = broadcast(
        materialize(group_sizes.filter(col("count") > ROWS_PER_TASK).select(*by))
    )
    repartitioned = join_on(rows, hot_keys, by, "left_anti").repartition(
        num_partitions, *by
    )
    return aggregate(repartitioned).unionByName(
        aggregate(join_on(rows, hot_keys, by, "left_semi"))
    )


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over ordered groups of any size, or over the whole DataFrame if `by` is empty.

    Each measure adds `<name>_before`, over the group's preceding rows, and `<name>_overall`, over the whole
    group. An empty sum is 0 and an empty maximum is null. Summing `lit(1)` gives a 0-based row number.

    A plain window would put each group in a single task. Instead, rows are range-partitioned into equal slices
    regardless of group boundaries. Windows run within each slice, and groups that span several are corrected with
    the other slices' totals. Output partitions are ordered by (`by`, `order`).
    """
    sums, maxima = sums or {}, maxima or {}
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}

    # Use the source partition id as the last sort key so that large runs of identical rows can still be split.
    range_partitioned = rows.withColumn(
        _SLICE, spark_partition_id()
    ).repartitionByRange(*by, *order, _SLICE)
    # Every job resamples the range bounds, so materialize the slices to keep both passes below consistent.
    sliced = materialize(range_partitioned.withColumn(_SLICE, spark_partition_id()))
    local_aggregates = _running_aggregate_columns(
        measures, Window.partitionBy(_SLICE, *by).orderBy(*order)
    )
    num_slices = 1 + max(map(_parse_task_id, sliced.inputFiles()), default=0)
    partial_results = sliced.repartitionById(num_slices, _SLICE).withColumns(
        local_aggregates
    )
    # Safe to broadcast: each slice boundary splits at most one group, so there are at most two rows per slice.
    corrections = broadcast(_aggregate_across_slices(sliced, by, measures))
    corrected = {}
    for name in measures:
        local_value = col(f"{name}_before")
        offset = col(f"_{name}_before")
        corrected[f"{name}_before"] = (
            local_value + zero_if_null(offset)
            if name in sums
            else greatest(local_value, offset)
        )
        corrected[f"{name}_overall"] = coalesce(f"_{name}_overall", f"{name}_overall")
    joined = join_on(partial_results, corrections, [_SLICE, *by], "left")
    return joined.withColumns(corrected).select(*partial_results.columns).drop(_SLICE)


def _parse_task_id(file: str) -> int:
    return int(file.rpartition("/part-")[2].partition("-")[0])


def _running_aggregate_columns(measures: dict, window) -> dict[str, Column]:
    columns = {}
    for name, (aggregate, value) in measures.items():
        for suffix, frame in (("before", _BEFORE), ("overall", _WHOLE)):
            result = aggregate(value).over(window.rowsBetween(*frame))
            columns[f"{name}_{suffix}"] = (
                zero_if_null(result) if aggregate is F.sum else result
            )
    return columns


def _aggregate_across_slices(
    sliced: DataFrame, by: Sequence[str], measures: dict
) -> DataFrame:
    """For each slice of a multi-slice group, aggregate the measures over the preceding slices and over all slices."""
    slice_totals = sliced.groupBy(_SLICE, *by).agg(
        *(
            aggregate(value).alias(f"_{name}")
            for name, (aggregate, value) in measures.items()
        )
    )
    window = Window.partitionBy(*by).orderBy(_SLICE)
    slice_measures = {
        f"_{name}": (aggregate, col(f"_{name}"))
        for name, (aggregate, _) in measures.items()
    }
    slice_count = {"_slices": count("*").over(window.rowsBetween(*_WHOLE))}
    return slice_totals.withColumns(
        _running_aggregate_columns(slice_measures, window) | slice_count
    ).filter(col("_slices") > 1)


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per group, like `row_number`, with the guarantees of `with_running_aggregates`."""
    counted = with_running_aggregates(rows, by, order, sums={name: lit(1)})
    return counted.withColumn(name, col(f"{name}_before") + 1).drop(
        f"{name}_before", f"{name}_overall"
    )
