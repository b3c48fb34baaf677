"""Shared logic for starting and resuming streams and writing micro-batches to tables."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from examsieve.operators.tasks import map_in_arrow
from examsieve.session import is_single_node
from examsieve.sources import files
from examsieve.sources.keyed_table import COMPACTION_INTERVAL, KeyedTable
from examsieve.sources.scratch import new_scratch_path, staged_briefly

# Without a watermark, state grows with the log; RocksDB keeps it off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()


class LiveTable(ABC):
    """Base class for a stream of updates whose checkpoint and tables are stored in ``state_dir``.

    Each batch is written with its batch ID as the version and computed from the tables as they were
    before that version. Replaying a batch after a failure is therefore idempotent: no rows are lost
    or duplicated. To resume, create a new instance with the same ``state_dir``.
    """

    compact_every = COMPACTION_INTERVAL

    def __init__(self, updates_df: DataFrame, state_dir: str | None) -> None:
        self.spark = updates_df.sparkSession
        self.folder = str(state_dir or new_scratch_path(self.spark, "stream"))
        self._updates = updates_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch of updates to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the stream, forwarding any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self._updates.writeStream.outputMode("update")
            .option("checkpointLocation", files.child(self.folder, "checkpoint"))
            .foreachBatch(self._on_batch)
        )
        with _settings(self.spark, self._stream_settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def table(
        self, name: str, key_cols: Sequence[str], schema: StructType | str
    ) -> KeyedTable:
        """Return a keyed table stored in this stream's folder."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table_dir = files.child(self.folder, name)
        return KeyedTable(self.spark, table_dir, key_cols, schema, self.compact_every)

    def _on_batch(self, batch_df: DataFrame, version: int) -> None:
        # Stateful operators must run exactly once, and AQE is disabled in the stream's own session.
        # Staging the batch allows repeated reads and skew join optimization.
        with staged_briefly(self.spark, batch_df, "batch") as staged_df:
            self.apply(staged_df, version)

    def _stream_settings(self) -> dict[str, str]:
        if not is_single_node(self.spark):
            return _STATE_STORE_SETTINGS
        # State partitions are never coalesced, and each has its own RocksDB instance.
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(
            num_cores, int(self.spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
        )
        return {**_STATE_STORE_SETTINGS, _SHUFFLE_PARTITIONS_CONF: str(num_partitions)}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first batch that contains it.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, so rows are first
    deduplicated map-side within each Arrow batch.
    """
    return map_in_arrow(
        stream_df, _deduplicate_batches, stream_df.schema.toDDL()
    ).dropDuplicates()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from grouped.aggregate([]).to_batches()


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config while a stream starts and copies it."""
    with _SETTINGS_LOCK:
        original_values = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
