"""Tests for partitioning large micro-batches across tasks."""

from __future__ import annotations

from examsieve.sources import scratch
from examsieve.streaming.live_table import LiveTable


class RowsPerTask(LiveTable):
    def apply(self, batch_df, version):
        partition_counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        self._sizes = [size for _, size in partition_counts_df.collect()]

    def read(self):
        return self._sizes


def test_backlog_is_split_into_partitions_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "ROWS_PER_TASK", 1000, raising=False)
    session = spark.newSession()
    log_path = str(tmp_path / "log")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    row_count = 4000 * spark.sparkContext.defaultParallelism
    session.range(row_count, numPartitions=1).write.parquet(log_path)
    partition_sizes = RowsPerTask(
        session.readStream.schema("id long").parquet(log_path), None
    ).catch_up()
    assert sum(partition_sizes) == row_count and max(partition_sizes) <= 1000
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None
