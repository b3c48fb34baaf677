"""Read the input tables of a data folder using their declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from examsieve.schemas import TABLE_SCHEMAS
from examsieve.sources import files

# Keeps the first micro-batch of a large backlog small enough for a cluster to shuffle.
BYTES_PER_BATCH = 256 * 2**30


class Tables:
    """A folder with one ``<name>.parquet`` file or folder per table: ``tables["responses"]``."""

    def __init__(self, spark: SparkSession, data_dir: str, **given: DataFrame) -> None:
        self.spark = spark
        self.folder = str(data_dir)
        self._frames = given

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read.schema(TABLE_SCHEMAS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return files.child(self.folder, f"{name}.parquet")

    def replace(self, **given: DataFrame) -> Tables:
        """Return a copy in which the given DataFrames override tables of the same name."""
        return Tables(self.spark, self.folder, **{**self._frames, **given})

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        if not files.exists(self.spark, self.path(name)):
            raise FileNotFoundError(self.path(name))
        # File streams require a folder or a glob, and a glob also matches a single-file table.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder.rstrip("/"))
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
            # By default, files over a week older than the newest file are silently skipped.
            .option("maxFileAge", "36500d")
            .parquet(f"{escaped_dir}/{{{name}.parquet}}")
        )
