"""Directories of named tables: Parquet bundles for downstream jobs and CSV reports for analysts."""

from __future__ import annotations

import csv
import logging
from collections.abc import Collection, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from examsieve.concurrency import run_concurrently
from examsieve.operators.columns import conform_columns
from examsieve.sources import files
from examsieve.sources.delimited import read_header, read_report, write_delimited
from examsieve.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)


class ParquetBundle:
    """A directory of named Parquet tables. Writing one table does not affect the others."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "bundle"))

    def names(self) -> list[str]:
        """Return the names of the tables in the bundle."""
        entries = files.list_names(self.spark, self.folder)
        return [unquote(name) for name in entries if not name.startswith(("_", "."))]

    def write(
        self, tables: Mapping[str, DataFrame], append: Collection[str] = ()
    ) -> None:
        """Write each table in overwrite mode, or in append mode if listed in ``append``.

        Nothing is written if the data to append has different column names or types from the
        existing table, or if a directory to overwrite contains anything but Spark output files.
        """
        for name in tables.keys() - set(append):
            files.validate_safe_to_overwrite(self.spark, files.child(self.folder, name))
        for name in append:
            self._require_same_columns(name, tables[name])
        run_concurrently(
            self.spark,
            [
                partial(
                    df.write.parquet,
                    files.child(self.folder, name),
                    mode="append" if name in append else "overwrite",
                )
                for name, df in tables.items()
            ],
        )
        _log.info("Wrote %s to %s", ", ".join(tables), self.folder)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(files.child(self.folder, name))

    def _require_same_columns(self, name: str, df: DataFrame) -> None:
        if not files.exists(self.spark, files.child(self.folder, name)):
            return
        existing_dtypes = self.read(name).dtypes
        if sorted(existing_dtypes) != sorted(df.dtypes):
            raise ValueError(
                f"Table {name} has columns {existing_dtypes}, not {df.dtypes}."
            )


class ReportFolder:
    """A directory of CSV reports with headers. Defaults to a new path in shared scratch storage.

    ``header_styles`` maps report names to the case style used for their headers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        header_styles: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "reports"))
        self._header_styles = header_styles or {}
        self._schemas: dict[str, StructType] = {}

    def write(self, **reports: DataFrame) -> None:
        """Write each report under its name, overwriting any existing report of that name."""
        self._schemas.update({name: df.schema for name, df in reports.items()})
        for name in reports.keys() & self._header_styles.keys():
            reports[name] = conform_columns(
                reports[name], style=self._header_styles[name]
            )
        run_concurrently(
            self.spark,
            [
                partial(write_delimited, df, files.child(self.folder, name))
                for name, df in reports.items()
            ],
        )
        _log.info("Wrote %s to %s", ", ".join(reports), self.folder)

    def read(self, name: str) -> DataFrame:
        """Read back a report written by this instance.

        Headers that are not safe as Spark column names, such as form or item names, are replaced
        with ``column_<position>``.
        """
        written_schema = self._schemas[name]
        schema = StructType()
        for position, field in enumerate(written_schema):
            is_safe = (
                field.name.isascii()
                and field.name.isidentifier()
                and field.name.islower()
            )
            keep_name = is_safe and field.name not in schema.names
            schema.add(
                field.name if keep_name else f"column_{position}", field.dataType
            )
        return read_report(self.spark, files.child(self.folder, name), schema)

    def read_leading(self, name: str, schema: StructType) -> DataFrame:
        """Read the leading columns of a report from any run, regardless of header style."""
        path = files.child(self.folder, name)
        num_columns = len(next(csv.reader([read_header(self.spark, path)])))
        extra_fields = [
            StructField(f"column_{i}", StringType())
            for i in range(len(schema), num_columns)
        ]
        return read_report(
            self.spark, path, StructType([*schema, *extra_fields])
        ).select(*schema.names)
