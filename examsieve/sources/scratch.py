"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that several steps read is written there as Parquet. Unlike a cache it outlives any
executor, its readers load only the columns they need, and its true size is known when Spark decides
whether a join may broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from examsieve.session import is_single_node
from examsieve.sources import files

ROWS_PER_TASK = 1_000_000

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_TEMP_FOLDERS: ContextVar[list[files.ManagedFolder] | None] = ContextVar(
    "temporary", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary folder."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_single_node(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="examsieve-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the scratch root."""
    return files.child(get_scratch_root(spark), f"examsieve-{label}-{uuid.uuid4().hex}")


def stage(
    frame: DataFrame,
    label: str,
    split_by: str | None = None,
    *,
    keep: bool = False,
    buckets: tuple[int, str] | None = None,
) -> DataFrame:
    """Materialize ``frame`` and return it with its lineage truncated.

    The data is deleted when the enclosing :func:`temporary_stages` block exits. Outside such a
    block, or with ``keep`` set for a job's result, it is retained until the application exits.
    ``split_by`` names an integer partition column, which enables partition pruning. ``buckets``
    gives the bucket count and column, matching how ``frame`` is partitioned, so that readers can
    join and group on that column without a shuffle.
    """
    folder, staged_df = _write_staged(frame, label, split_by, buckets)
    if not keep and (temp_folders := _TEMP_FOLDERS.get()) is not None:
        temp_folders.append(folder)
    return staged_df


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged within the block when it exits."""
    token = _TEMP_FOLDERS.set(folders := [])
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


class RollingStage:
    """Stages the latest state of an iterative computation and deletes the previous one."""

    def __init__(self, label: str) -> None:
        self._label, self._folder = label, None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Stage ``frame``. It may depend on the previous state, which is unreadable afterwards."""
        previous_folder, (self._folder, staged_df) = self._folder, _write_staged(
            frame, self._label
        )
        if previous_folder:
            previous_folder.remove()
        return staged_df


@contextmanager
def staged_briefly(
    spark: SparkSession, frame: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Like :func:`stage`, but read back with the config of ``spark`` and deleted on block exit.

    Streams use this to avoid leaking a table per micro-batch. Each task reads at most about
    ``ROWS_PER_TASK`` rows, because selecting the latest events sorts the task's entire input and
    rows take ten times their on-disk size in memory.
    """
    folder = files.ManagedFolder(spark, new_scratch_path(spark, label))
    try:
        # Row groups cannot be split across tasks, so cap the file size to allow small tasks.
        frame.write.option("maxRecordsPerFile", ROWS_PER_TASK // 2).parquet(folder.path)
        row_count = spark.read.schema(frame.schema).parquet(folder.path).count()
        reader = _with_min_scan_partitions(spark, -(-row_count // ROWS_PER_TASK)).read
        yield reader.schema(frame.schema).parquet(folder.path)
    finally:
        folder.remove()


def _with_min_scan_partitions(spark: SparkSession, tasks: int) -> SparkSession:
    """Return the session, or a copy of it, whose file scans use at least ``tasks`` partitions."""
    if tasks <= int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    ):
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set(_MIN_PARTITIONS_CONF, tasks)
    return session


def _write_staged(
    frame: DataFrame,
    label: str,
    split_by: str | None = None,
    buckets: tuple[int, str] | None = None,
) -> tuple[files.ManagedFolder, DataFrame]:
    spark = frame.sparkSession
    folder = files.ManagedFolder(spark, new_scratch_path(spark, label))
    if buckets:
        # Bucketing metadata exists only in the catalog. Dropping an external table keeps its files.
        table_name = f"examsieve_{uuid.uuid4().hex}"
        path = files.qualify_path(spark, folder.path)
        writer = frame.write.bucketBy(*buckets).sortBy(buckets[1])
        writer.saveAsTable(
            table_name, "parquet", partitionBy=split_by, path=path, compression="zstd"
        )
        staged_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
    else:
        frame.write.parquet(folder.path, partitionBy=split_by)
        staged_df = spark.read.schema(frame.schema).parquet(folder.path)
    folder.remove_on_exit()
    return folder, staged_df
