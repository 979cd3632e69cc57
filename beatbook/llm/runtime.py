"""Runtime helpers for the corpus operators: shipping this library to Python workers and deduplicating row ids."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct

from beatbook.llm.worker_memory import clear_worker_cache, release_unused
from beatbook.operators.skew import top_per_group
from beatbook.sources.storage import Stage, create_file, scratch_path, workspace

# Several copies of a batch are held during transfer to Python, all of them outside the JVM heap.
BATCH_BYTES = 4_000_000

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_initialized_contexts = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Ship this library's source files to the Python workers through shared storage, once per application."""
    if spark.sparkContext in _initialized_contexts:
        return
    package = Path(__file__).resolve().parents[1]
    # If the library was imported from an archive, it was submitted with the job and the workers already have it.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        path = f"{scratch_path(spark, package.name)}.zip"
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies `function` to Arrow batches of its input columns."""
    _ship_library(spark)
    return arrow_udf(lambda *columns: _run_on_columns(function, columns), return_type)


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    remembers: bool = False,
) -> DataFrame:
    """Map each Arrow batch of a DataFrame to zero or more output batches.

    Set `remembers` if the function caches state across tasks. Otherwise the worker cache is cleared first.
    """
    _ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _run_on_batches(function, batches, remembers), schema
    )


def _run_on_columns(
    function: Callable[..., pa.Array], columns: tuple[pa.Array, ...]
) -> pa.Array:
    clear_worker_cache()
    result = function(*columns)
    release_unused()
    return result


def _run_on_batches(
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    batches: Iterable[pa.RecordBatch],
    remembers: bool,
) -> Iterator[pa.RecordBatch]:
    if not remembers:
        clear_worker_cache()
    for batch in batches:
        yield from function(batch)
        release_unused()


def map_groups(
    df: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    _ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: function(group), schema)


def limit_arrow_batch_size(spark: SparkSession) -> bool:
    """Limit Arrow batches to about `BATCH_BYTES` of whole rows. Return False if the session already has a limit.

    Spark reads the limit at execution time, so it must stay set for any DataFrame that is evaluated later.
    """
    is_unset = spark.conf.get(_BATCH_LIMIT, None) is None
    if is_unset:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)
    return is_unset


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `limit_arrow_batch_size` only to the jobs that run inside the `with` block."""
    limit_applied = limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        if limit_applied:
            spark.conf.unset(_BATCH_LIMIT)


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Stage]:
    """Open a `workspace` in which each step's shuffle files are deleted as soon as its table is written.

    Peak disk usage for a long job is then that of its largest step rather than the sum of all steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with workspace(spark) as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether any key value, including null, occurs more than once. Only the key column is read."""
    return not df.select(key).groupBy(key).count().filter(col("count") > 1).isEmpty()


def deduplicate_by_id(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """Keep the row with the greatest `order_column` value for each id. All rows with a null id are kept.

    If there are no duplicate ids, the input is returned unchanged, without being shuffled.
    """
    non_null = df.filter(col(key).isNotNull())
    if not has_duplicate_keys(non_null, key):
        return df
    wrapped = non_null.select(key, struct("*").alias("row"))
    deduplicated = top_per_group(
        wrapped, [key], [col("row")[order_column].desc_nulls_last()], 1
    )
    return deduplicated.select("row.*").union(df.filter(col(key).isNull()))
