"""Connector jobs: export and scan chunked array stores, per-field functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions.derive import UNITS
from cellframe.model import SURFACE_VARIABLES, TIME_BLOCK_STEPS
from cellframe.operators import fields
from cellframe.plans.quality import current
from cellframe.session import fresh_dir
from cellframe.sinks import zarr as zsink
from cellframe.sinks.store import stored
from cellframe.sources import zarr as zsource


#: Cells in a chunk: with 24 time steps, some 6 MB for each variable.
CHUNK_CELLS = 4 ** 8


def export_runs(cur: DataFrame, root: str, variables: list[str], compressor: str | None = "zlib") -> DataFrame:
    """Write each run's fields as a Zarr v2 store ``{root}/{run_id}.zarr``; returns the chunk manifest.

    Tasks write each store's metadata, then all stores' chunks, then the consolidated metadata.  The cell axis
    covers the range of cells that a run delivers, so regional runs don't fill a globe.  Manifest columns:
    ``store, variable, rel_path, length``.
    """
    seconds = F.unix_seconds(F.col("time").cast("timestamp"))
    cur = stored(cur.dropna(subset=["run_id", "time"]).withColumn("seconds", seconds)
                  .select("run_id", "zoom", "seconds", "cell", *variables), "zarr-rows")
    runs = (cur.groupBy("run_id").agg(F.max("zoom").alias("zoom"), F.min("cell").alias("first"), F.max("cell").alias("last"),
                                      F.sort_array(F.collect_set("seconds")).alias("times"))
            .withColumns({"store": F.concat(F.lit(f"{root}/"), "run_id", F.lit(".zarr")),
                          "cells": F.least(F.lit(CHUNK_CELLS), F.col("last") - F.col("first") + 1)}))
    runs = stored(runs, "zarr-runs").repartition(cur.sparkSession.sparkContext.defaultParallelism, "run_id")
    units = {v: {"units": UNITS[v]} for v in variables if v in UNITS}

    def describe(run) -> None:
        zsink.write_metadata(run["store"], variables, {"time": run["times"], "cell": range(run["first"], run["last"] + 1)},
                             [TIME_BLOCK_STEPS, run["cells"]],
                             {"run_id": run["run_id"], "grid_mapping_name": "healpix", "healpix_nside": 2 ** run["zoom"],
                              "healpix_order": "nest"}, units, compressor)

    runs.foreach(describe)
    steps = runs.select("run_id", "zoom", "store", "first", "cells", F.posexplode("times").alias("position", "seconds"))
    place = zsink.chunk_place([F.col("position"), F.col("cell") - F.col("first")], [F.lit(TIME_BLOCK_STEPS), F.col("cells")])
    rows = cur.join(steps, ["run_id", "zoom", "seconds"]).select("store", *place, *variables)
    manifest = stored(zsink.write_chunks(rows, variables, compressor), "zarr-manifest")
    runs.foreach(lambda run: zsink.consolidate(run["store"], [*variables, "time", "cell"]))
    return manifest


def export_zarr(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                variables: list[str] | None = None) -> DataFrame:
    """Each run's current surface fields as a Zarr v2 store (one per run); the chunk manifest.

    Metadata is written first, then every chunk by one task, float32 with NaN fill.
    """
    root = out_dir or fresh_dir(spark, "zarr-export")
    manifest = export_runs(current(spark, tables_dir), root, variables or SURFACE_VARIABLES)
    return manifest.withColumn("store", F.regexp_extract("store", r"[^/]*$", 0))


def scan_zarr(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the current surface fields of all runs, then scan every store back as one table.

    Cells of a run's range that it never delivered have missing values.
    """
    root = out_dir or fresh_dir(spark, "zarr-scan")
    stores = export_runs(current(spark, tables_dir), root, SURFACE_VARIABLES).select("store").distinct()
    run_id = F.regexp_extract("store", r"([^/]*)\.zarr$", 1).alias("run_id")
    return zsource.scan_zarr(stores, SURFACE_VARIABLES).select(run_id, "time", "cell", *SURFACE_VARIABLES)


def map_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller function on each whole ``tas`` field (per run and time): NumPy coarsening."""
    cur = current(spark, tables_dir).select("run_id", "time", "zoom", "cell", F.col("t2m").alias("tas"))
    return fields.map_fields(cur, ["run_id", "time"], fields.coarsen_field,
                             "cell long, tas double, run_id string, time timestamp_ntz, zoom int").select(
        "run_id", "time", "zoom", "cell", F.col("tas").cast("float"))
