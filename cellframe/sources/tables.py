"""Read the project's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``.

    Nothing is read until an action runs, so later ``select`` and ``filter``
    calls prune columns and push predicates into the Parquet scan.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
