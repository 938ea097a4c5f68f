"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewkit.sources.tables import new_work_folder


def store(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table as Parquet below the shared work folder and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors, but compressed.
    The folder stays until the work folder is cleared.
    """
    folder = new_work_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
