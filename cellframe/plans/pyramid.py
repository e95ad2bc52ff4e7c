"""Coarsening jobs: one zoom down, weighted coarsening, and full zoom pyramids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.model import LEVEL_KEY
from cellframe.operators import clean, coarsen
from cellframe.operators.clean import CURRENT_SURFACE_SQL, sql_nan_to_null
from cellframe.plans.quality import current, stored_current
from cellframe.session import fresh_dir
from cellframe.sinks import store
from cellframe.sinks.store import stored
from cellframe.sources.tables import read_table

_W = "WITH " + CURRENT_SURFACE_SQL + "\n"

# Deepest pyramid the reference SQL unrolls (zoom 12 down to 0).
_SQL_LEVELS = 12


def coarsen_one_zoom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-surface temperature one zoom down: mean of the present children."""
    cur = current(spark, tables_dir).select("run_id", "time", "zoom", "cell",
                                            F.col("t2m").alias("tas"))
    out = coarsen.coarsen_mean(cur, ["run_id", "time"], ["tas"])
    return out.select("run_id", "time", "zoom", "cell", F.col("tas").cast("float"))


COARSEN_ONE_ZOOM_SQL = _W + """SELECT run_id, time, (zoom - 1)::INTEGER AS zoom, cell >> 2 AS cell,
       avg(t2m::DOUBLE)::FLOAT AS tas
FROM current WHERE zoom > 0 GROUP BY run_id, time, zoom, cell >> 2"""


def coarsen_weighted(spark: SparkSession, tables_dir: str, levels: int = 2) -> DataFrame:
    """Near-surface temperature ``levels`` zooms down, carrying the valid fraction."""
    cur = current(spark, tables_dir).select("run_id", "time", "zoom", "cell",
                                            F.col("t2m").alias("tas"))
    out = coarsen.coarsen_weighted(cur, ["run_id", "time"], "tas", levels)
    return out.select("run_id", "time", F.col("zoom").cast("int"), "cell", "tas", "weight")


COARSEN_WEIGHTED_SQL = _W + """, s1 AS (
    SELECT run_id, time, zoom - 1 AS zoom, cell >> 2 AS cell, avg(t2m::DOUBLE) AS tas,
           count(t2m) / 4.0 AS weight
    FROM current WHERE zoom > 0 GROUP BY run_id, time, zoom, cell >> 2),
s2 AS (
    SELECT run_id, time, zoom - 1 AS zoom, cell >> 2 AS cell,
           sum(CASE WHEN weight > 0 AND tas IS NOT NULL THEN tas * weight END)
             / nullif(sum(CASE WHEN weight > 0 AND tas IS NOT NULL THEN weight END), 0) AS tas,
           coalesce(sum(weight), 0) / 4.0 AS weight
    FROM s1 WHERE zoom > 0 GROUP BY run_id, time, zoom, cell >> 2)
SELECT run_id, time, zoom::INTEGER AS zoom, cell, tas, weight FROM s2"""


def _pyramid(spark: SparkSession, top: DataFrame, dims: list[str], fields: list[str],
             label: str, method: str | None = None) -> DataFrame:
    """Store every zoom from each run's own (``zoom`` of its rows in ``top``) down to 0; return the stored table.

    The table is partitioned by zoom.  ``top`` is written first; then each zoom, read back from it, adds its parents
    to the one below.  So every row is written once, and no step's plan holds more than one level.
    """
    path = fresh_dir(spark, label)
    columns = [*dims, "cell", *[F.col(f).cast("float").alias(f) for f in fields]]
    store.write_table(top.select("zoom", *columns), f"{path}/data", partition_by=["zoom"], sort_by=[*dims, "cell"])
    runs = stored(store.read_data(spark, path).select("run_id", F.col("zoom").alias("top")).distinct(), f"{label}-runs")
    for zoom in range(runs.agg(F.max("top")).first()[0] or 0, 0, -1):
        level = spark.read.parquet(f"{path}/data/zoom={zoom}").withColumn("zoom", F.lit(zoom))
        parents = coarsen.coarsen_mean(level, dims, fields)
        store.write_table(parents.select(*columns), f"{path}/data/zoom={zoom - 1}", mode="append", sort_by=[*dims, "cell"])
    provenance = (runs.select("run_id", F.explode(F.sequence(F.lit(0), F.col("top"))).alias("zoom"),
                              "top")
                  .select("run_id", F.concat(F.lit("zoom"), F.col("zoom").cast("string")).alias("variable"),
                          F.explode(F.array(
                              F.struct(F.lit("healpix_zoom").alias("key"),
                                       F.col("zoom").cast("string").alias("value")),
                              F.struct(F.lit("coarsened").alias("key"),
                                       F.when(F.col("zoom") < F.col("top"), "true")
                                       .otherwise("false").alias("value")),
                              F.struct(F.lit("regrid_method").alias("key"),
                                       F.lit(method).cast("string").alias("value")))).alias("_e"))
                  .select("run_id", "variable", "_e.key", "_e.value")
                  .filter(F.col("value").isNotNull()))
    store.write_attributes(provenance, path)
    return store.read_data(spark, path).select(*dims, "zoom", "cell", *fields)


def zoom_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coarser zoom of each run's ``tas`` and ``pr`` down to zoom 0 (mean of means)."""
    cur = stored_current(
        spark, tables_dir, "run_id", "time", "zoom", "cell", F.col("t2m").cast("double").alias("tas"),
        (F.col("tp").cast("double") * (1000.0 / 3600.0)).alias("pr"))
    return _pyramid(spark, clean.with_own_zoom(cur), ["run_id", "time"], ["tas", "pr"], "zoom-pyramid")


def _sql_pyramid(base: str, dims: str, fields: list[str]) -> str:
    parts = [f"p0 AS ({base})"]
    for k in range(1, _SQL_LEVELS + 1):
        aggs = ", ".join(f"avg({f}) AS {f}" for f in fields)
        parts.append(f"p{k} AS (SELECT {dims}, zoom - 1 AS zoom, cell >> 2 AS cell, {aggs} "
                     f"FROM p{k - 1} WHERE zoom > 0 GROUP BY {dims}, zoom, cell >> 2)")
    cols = ", ".join(f"{f}::FLOAT AS {f}" for f in fields)
    union = "\nUNION ALL ".join(f"SELECT {dims}, zoom::INTEGER AS zoom, cell, {cols} FROM p{k}"
                               for k in range(_SQL_LEVELS + 1))
    return ",\n".join(parts) + "\n" + union


ZOOM_PYRAMID_SQL = _W + ", " + _sql_pyramid(
    "SELECT run_id, time, max(zoom) OVER (PARTITION BY run_id) AS zoom, cell, t2m::DOUBLE AS tas, "
    "tp::DOUBLE * (1000.0 / 3600.0) AS pr FROM current",
    "run_id, time", ["tas", "pr"])


def zoom_pyramid_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoom pyramid of pressure-level temperature for every level, down to zoom 0."""
    raw = read_table(spark, tables_dir, "level_fields").select(*LEVEL_KEY, "t")
    levels = clean.latest_unique(raw, LEVEL_KEY, None)
    top = (clean.with_own_zoom(levels, read_table(spark, tables_dir, "surface_fields"))
           .select("run_id", "time", "level", "zoom", F.col("value").alias("cell"),
                   clean.null_if_nan("t").cast("double").alias("ta")))
    return _pyramid(spark, top, ["run_id", "time", "level"], ["ta"], "zoom-pyramid-levels")


ZOOM_PYRAMID_LEVELS_SQL = """WITH lv AS (
    SELECT run_id, time, level, value, t FROM (SELECT DISTINCT run_id, time, level, value, t FROM level_fields)
    QUALIFY count(*) OVER (PARTITION BY run_id, time, level, value) = 1),
runs AS (SELECT run_id, max(zoom) AS zoom FROM surface_fields GROUP BY run_id), """ + _sql_pyramid(
    "SELECT run_id, time, level, zoom, value AS cell, (" + sql_nan_to_null("t") + ")::DOUBLE AS ta "
    "FROM lv JOIN runs USING (run_id)", "run_id, time, level", ["ta"])
