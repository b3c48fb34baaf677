"""Job that incrementally updates a persisted cleaned table, one response delivery at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examsieve.cleaning import PROJECT, CleaningSettings
from examsieve.incremental.cleaned_store import CleanedStore
from examsieve.plans import steps
from examsieve.sources.scratch import new_scratch_path, stage
from examsieve.sources.tables import Tables


def apply_response_delivery(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    delivery: int | None = None,
    settings: CleaningSettings = PROJECT,
) -> DataFrame:
    """Merge the responses in ``data_dir`` into the cleaned table in ``state_dir`` as one delivery.

    Earlier cleaning results are updated where the new rows invalidate them. ``delivery`` is the
    delivery's sequence number and defaults to the next one.
    """
    tables = Tables(spark, data_dir)
    store = open_cleaned_store(tables, state_dir, settings)
    store.apply(
        store.next_delivery() if delivery is None else delivery, tables["responses"]
    )
    return store.read()


def open_cleaned_store(
    tables: Tables, state_dir: str | None = None, settings: CleaningSettings = PROJECT
) -> CleanedStore:
    """Open the store in ``state_dir``, using sittings, content and lookup lists from ``tables``."""
    versions_df = stage(steps.versions(tables), "versions")
    return CleanedStore(
        state_dir or new_scratch_path(tables.spark, "cleaned"),
        tables["activities"],
        versions_df,
        settings,
        steps.lookups(tables, versions_df, settings),
    )
