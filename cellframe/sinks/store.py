"""Published stores: a data table plus an attributes table, written by Spark.

Layout of a store folder::

    <store>/data/        Parquet, zstd, optionally partitioned (e.g. by zoom)
    <store>/attributes/  Parquet rows (run_id, variable, key, value)

``variable`` NULL marks a global attribute.  Units and descriptions also go
into the Parquet schema as column metadata, so they travel with the data.
Writes go through Spark's file committer: a failed task is retried and a
failed job leaves no partial table behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.session import fresh_dir

ATTRIBUTE_SCHEMA = "run_id string, variable string, key string, value string"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the work folder and read back, for jobs that read the same rows more than once."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = (), cluster_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), parts: int | None = None) -> None:
    """Write ``df`` as zstd Parquet, clustered and sorted as asked.

    ``cluster_by`` range-partitions the rows so each file holds a contiguous
    run of blocks; ``sort_by`` orders rows inside each file, which keeps the
    Parquet row-group statistics tight for later pushed-down filters.
    """
    out = df
    if cluster_by:
        out = (out.repartitionByRange(parts, *cluster_by) if parts
               else out.repartitionByRange(*cluster_by))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    # An overwrite replaces the whole table, also partitions that the new rows lack.
    writer = out.write.mode(mode).options(compression="zstd", partitionOverwriteMode="static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_attributes(attrs: DataFrame, store: str, mode: str = "errorifexists") -> None:
    """Write the attribute rows of a store (``run_id, variable, key, value``)."""
    attrs.select("run_id", "variable", "key", "value").coalesce(1).write.mode(mode).parquet(
        f"{store}/attributes")


def read_data(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/data")


def read_attributes(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/attributes")


def with_units(df: DataFrame, units: dict[str, str]) -> DataFrame:
    """Attach ``units`` as column metadata to the columns that are present."""
    for name, unit in units.items():
        if name in df.columns:
            df = df.withMetadata(name, {"units": unit, "grid_mapping": "crs"})
    return df


def crs_attributes(runs: DataFrame) -> DataFrame:
    """HEALPix nested CRS rows for each ``(run_id, zoom)``."""
    entries = F.array(
        F.struct(F.lit("grid_mapping_name").alias("key"), F.lit("healpix").alias("value")),
        F.struct(F.lit("healpix_nside").alias("key"),
                 F.call_function("shiftleft", F.lit(1).cast("long"), F.col("zoom").cast("int"))
                 .cast("string").alias("value")),
        F.struct(F.lit("healpix_order").alias("key"), F.lit("nest").alias("value")))
    return (runs.select("run_id", F.explode(entries).alias("_e"))
            .select("run_id", F.lit("crs").alias("variable"), "_e.key", "_e.value"))
