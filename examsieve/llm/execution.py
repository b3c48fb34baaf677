"""Helpers for running Python UDFs on long texts with bounded memory and disk usage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from examsieve.operators.tasks import register_pickle_by_value

# Spark's default batch size suits narrow rows. A batch of texts is held in memory several times:
# as Arrow data, Python objects and results.
BATCH_BYTES = 4 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_batch_results(
    df: DataFrame,
    input_col: Column,
    result_ddl: str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.StructArray]],
) -> DataFrame:
    """Add the ``result_ddl`` columns by applying ``func`` to each partition's Arrow batches.

    Only ``input_col`` is sent to Python. Result columns replace input columns of the same name.
    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    register_pickle_by_value()
    schema = DataType.fromDDL(result_ddl)

    @arrow_udf(schema)
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    tmp_col = f"result_{uuid.uuid4().hex}"
    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its results.
    result = df.withColumn(tmp_col, batch_udf.asNondeterministic()(input_col))
    return result.withColumns({name: col(tmp_col)[name] for name in schema.names}).drop(
        tmp_col
    )


def with_row_results(
    df: DataFrame,
    input_col: Column,
    result_ddl: str,
    factory: Callable[[], Callable[[Any], tuple]],
) -> DataFrame:
    """Like :func:`with_batch_results`, with a row function built once per task by ``factory``."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_ddl))

    def process_batches(batches):
        func = factory()
        for batch in batches:
            yield pa.array([func(value) for value in batch.to_pylist()], arrow_type)

    return with_batch_results(df, input_col, result_ddl, process_batches)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in the block as soon as it commits.

    Spark otherwise keeps them until garbage collection, and shuffled text is as large as
    the corpus.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
