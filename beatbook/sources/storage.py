"""Temporary tables and safe output publishing on any file system that Spark supports.

This module only deletes uniquely named directories that it created during the same run.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
REPLACED_FOLDER = "_replaced"
COMPLETE_MARKER = "_COMPLETE"

# Writes a DataFrame to a temporary table and returns a DataFrame that reads from it.
Stage = Callable[[DataFrame], DataFrame]

_RUN_FOLDER = f"beatbook-{uuid4().hex}"
_folder_lock = threading.Lock()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder`, skipping hidden ones as Spark does, or [] if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since iterating from Python takes several Py4J calls per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    names = (path.rpartition("/")[2] for path in listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Raise if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise if `target` already exists or the rename fails."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="beatbook-"))
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's checkpoint subdirectory, which is deleted when the application exits."""
    run_dir = f"{get_checkpoint_root(spark)}/{_RUN_FOLDER}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, run_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return f"{run_dir}/{label}-{uuid4().hex}"


@contextmanager
def _temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    path = f"{prefix}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def scratch_folder(
    spark: SparkSession, beside: str | None = None
) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory, either in scratch space or hidden under `beside`."""
    return _temporary_folder(
        spark, f"{beside}/_scratch" if beside else scratch_path(spark, "staged")
    )


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, so it is computed only once.

    The result survives executor loss and gives the planner accurate size statistics: in a join with a large
    table, it is broadcast if it is below the session's broadcast threshold and shuffled otherwise.
    """
    return _write_and_read(frame, scratch_path(frame.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize` whose tables are all deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda frame: _write_and_read(frame, f"{folder}/{uuid4().hex}")


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete its files when the context exits. See `materialize`."""
    with workspace(frame.sparkSession) as stage:
        yield stage(frame)


@contextmanager
def publishing(spark: SparkSession, out: str) -> Iterator[str]:
    """Yield a hidden staging directory and move its contents into `out` on success.

    A failed run leaves existing outputs unchanged: if a move fails, the preceding moves are rolled back. A
    successful run backs up existing outputs of the same names under `_replaced`, so bad input or a mistyped
    path cannot cause data loss. The `_COMPLETE-<first output>` marker is moved out first and published last,
    so readers can detect a partial publish left by a process that was killed between moves.
    """
    with _temporary_folder(spark, f"{out}/_draft") as staging_dir:
        yield staging_dir
        names = list_names(spark, staging_dir)
        marker = f"{COMPLETE_MARKER}-{min(names, default='nothing')}"
        create_file(spark, f"{staging_dir}/{COMPLETE_MARKER}")
        backup_dir = f"{out}/{REPLACED_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        existing_names = (
            name for name in [marker, *names] if exists(spark, f"{out}/{name}")
        )
        moves = [(f"{out}/{name}", f"{backup_dir}/{name}") for name in existing_names]
        moves += [(f"{staging_dir}/{name}", f"{out}/{name}") for name in names]
        moves.append((f"{staging_dir}/{COMPLETE_MARKER}", f"{out}/{marker}"))
        with ExitStack() as rollback:
            for source, target in moves:
                move(spark, source, target)
                rollback.callback(move, spark, target, source)
            rollback.pop_all()


def publish_table(
    frame: DataFrame, out: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Publish a DataFrame as the Parquet table `<out>/<name>` and read it back."""
    spark = frame.sparkSession
    # Rebalancing gives a small partition one file and splits a large one over many tasks.
    output_df = frame.hint("rebalance", partition_by) if partition_by else frame
    with publishing(spark, out) as staging_dir:
        output_df.write.parquet(f"{staging_dir}/{name}", partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(f"{out}/{name}")
