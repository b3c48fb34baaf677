"""CSV and TSV I/O that round-trips arbitrary text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType, TimestampNTZType

from examsieve.sources import files

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Report part files are not splittable on read. This limit keeps them to tens of megabytes.
CELLS_PER_PART = 8_000_000

_READ_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_STRING_CAST_TEMPLATES = {
    TimestampNTZType: "string({})",
    BooleanType: "CASE {} WHEN true THEN 'True' WHEN false THEN 'False' END",
}


def write_delimited(frame: DataFrame, path: str, separator: str = ",") -> None:
    """Write ``frame`` as a directory of part files with headers, overwriting existing output.

    Each file has at most ``CELLS_PER_PART`` cells. For a sorted DataFrame, file name order follows
    the sort order. Raises ``FileExistsError`` if the path contains anything but Spark output files.
    """
    files.validate_safe_to_overwrite(frame.sparkSession, path)
    # Use positional aliases, since report headers come from data and may differ only in case.
    aliases = [f"c{i}" for i in range(len(frame.columns))]
    select_exprs = [
        _STRING_CAST_TEMPLATES.get(type(field.dataType), "{}").format(alias)
        for field, alias in zip(frame.schema, aliases)
    ]
    if select_exprs != aliases:
        frame = frame.toDF(*aliases).selectExpr(*select_exprs).toDF(*frame.columns)
    max_records = max(CELLS_PER_PART // len(aliases), 1)
    session_max_records = int(
        frame.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    writer = frame.write
    if not 0 < session_max_records < max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    writer.csv(
        path, mode="overwrite", sep=separator, header=True, lineSep="\n", **CSV_DIALECT
    )


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV part files written by :func:`write_delimited`, matching columns by position.

    Fields may be multiline, so each file is read by one task. A malformed record fails the job.
    """
    reader = spark.read.schema(schema).options(**CSV_DIALECT, **_READ_OPTIONS)
    return reader.csv(path, header=True, multiLine=True, lineSep="\n")


def read_header(spark: SparkSession, path: str) -> str:
    """Return the first line of a file or part-file directory, keeping any carriage return."""
    return "".join(row.value for row in spark.read.text(path, lineSep="\n").take(1))
