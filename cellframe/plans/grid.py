"""Grid jobs: cell centres, mesh point to cell, rasterised images and storage blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.functions.healpix import (block_cells, sql_cell_centre, sql_lonlat_to_cell,
                                         with_point_cell)
from cellframe.model import TIME_BLOCK_STEPS
from cellframe.operators import grid
from cellframe.operators.clean import CURRENT_SURFACE_SQL
from cellframe.operators.stats import first_steps
from cellframe.plans.quality import stored_current, time_axis
from cellframe.session import fresh_dir
from cellframe.sinks import store
from cellframe.sources.tables import read_table

_W = "WITH " + CURRENT_SURFACE_SQL + "\n"


def healpix_cell_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre lon/lat of every nested cell at each zoom the runs use."""
    zooms = read_table(spark, tables_dir, "surface_fields").select("zoom").distinct()
    cells = grid.cell_range(zooms)
    return grid.with_centres(cells).select(F.col("zoom").cast("int"), "cell", "lon", "lat")


_LON, _LAT = sql_cell_centre("cell", "zoom")
HEALPIX_CELL_CENTRES_SQL = f"""WITH c AS (
    SELECT zoom, unnest(range(0, 12 * (1::BIGINT << (2 * zoom)))) AS cell
    FROM (SELECT DISTINCT zoom FROM surface_fields))
SELECT zoom, cell, {_LON} AS lon, {_LAT} AS lat FROM c"""


def mesh_point_cells(spark: SparkSession, tables_dir: str, zoom: int = 5) -> DataFrame:
    """The nested cell at ``zoom`` containing every triangular-mesh point."""
    pts = (read_table(spark, tables_dir, "mesh_points")
           .select("mesh_id", "ncells", "clon", "clat").dropDuplicates(["mesh_id", "ncells"]))
    lon = F.pmod(F.degrees("clon"), F.lit(360.0))
    lat = F.degrees("clat")
    pts = pts.select("mesh_id", "ncells", lon.alias("lon"), lat.alias("lat"))
    return with_point_cell(pts, F.col("lon"), F.col("lat"), zoom)


MESH_POINT_CELLS_SQL = """WITH p AS (
    SELECT mesh_id, ncells, ((degrees(clon) % 360.0) + 360.0) % 360.0 AS lon, degrees(clat) AS lat
    FROM (SELECT DISTINCT ON (mesh_id, ncells) * FROM mesh_points))
SELECT mesh_id, ncells, lon, lat, """ + sql_lonlat_to_cell("lon", "lat", "5") + """ AS cell FROM p"""


def rasterize(spark: SparkSession, tables_dir: str, width: int = 360,
              height: int = 180) -> DataFrame:
    """Each run's first near-surface temperature field on a lon/lat image, by nearest cell.

    Pixel centres map to cells with the point-to-cell expression, then a left
    join on ``(run_id, cell)`` fetches the values: every pixel gets a row.
    """
    rows = stored_current(spark, tables_dir, "run_id", "zoom", "time", "cell", F.col("t2m").alias("tas"))
    cur = first_steps(rows).select("run_id", "cell", "tas")
    runs = rows.groupBy("run_id").agg(F.max("zoom").alias("zoom"))
    pixels = grid.expand_range(runs, F.lit(width * height), "pixel")
    x = (F.col("pixel") % width).cast("int")
    y = F.floor(F.col("pixel") / width).cast("int")
    pixels = pixels.select("run_id", "zoom", x.alias("x"), y.alias("y"))
    lon = -180.0 + (F.col("x") + 0.5) * (360.0 / width)
    lat = 90.0 - (F.col("y") + 0.5) * (180.0 / height)
    pixels = with_point_cell(pixels, lon, lat, F.col("zoom")).drop("zoom")
    return (pixels.join(cur, ["run_id", "cell"], "left")
            .select("run_id", "y", "x", F.col("tas").cast("float")))


RASTERIZE_SQL = _W + """, runs AS (SELECT run_id, max(zoom) AS zoom, min(time) AS t0 FROM current GROUP BY run_id),
px AS (SELECT run_id, zoom, t0, (i // 360)::INTEGER AS y, (i % 360)::INTEGER AS x
       FROM (SELECT *, unnest(range(0, 64800)) AS i FROM runs)),
pc AS (SELECT *, """ + sql_lonlat_to_cell("(-180.0 + (x + 0.5) * 1.0)", "(90.0 - (y + 0.5) * 1.0)", "zoom") + """ AS cell FROM px)
SELECT pc.run_id, pc.y, pc.x, c.t2m::FLOAT AS tas
FROM pc LEFT JOIN current c ON c.run_id = pc.run_id AND c.time = pc.t0 AND c.cell = pc.cell"""


def rechunk_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage block of every published value (time steps x cells), written clustered.

    ``T = min(24, steps of the run)``; ``C = 12 * 4**zoom`` below zoom 8, else
    ``4**9``.  The axis table is tiny and joins by broadcast at runtime; the
    per-block count is a window whose partitions are one block, bounded by the
    block size rather than by the data.
    """
    cur = stored_current(spark, tables_dir, "run_id", "zoom", "time", "cell")
    axis = time_axis(cur.select("run_id", "time"))
    t = F.least(F.lit(TIME_BLOCK_STEPS), F.col("steps"))
    blocks = (cur.join(axis, ["run_id", "time"])
              .select("run_id", "time", "cell",
                      F.floor(F.col("position") / t).cast("int").alias("time_block"),
                      F.floor(F.col("cell") / block_cells(F.col("zoom"))).cast("long").alias("cell_block")))
    w = Window.partitionBy("run_id", "time_block", "cell_block")
    blocks = blocks.withColumn("block_rows", F.count(F.lit(1)).over(w))
    path = fresh_dir(spark, "rechunk-blocks")
    store.write_table(blocks, f"{path}/data", cluster_by=["run_id", "time_block", "cell_block"],
                      sort_by=["run_id", "time_block", "cell_block", "cell", "time"])
    return store.read_data(spark, path)


RECHUNK_BLOCKS_SQL = _W + """, ax AS (
    SELECT run_id, time, row_number() OVER (PARTITION BY run_id ORDER BY time) - 1 AS pos,
           count(*) OVER (PARTITION BY run_id) AS steps
    FROM (SELECT DISTINCT run_id, time FROM current)),
b AS (
    SELECT c.run_id, c.time, c.cell, (pos // least(24, steps))::INTEGER AS time_block,
           c.cell // CASE WHEN zoom < 8 THEN 12 * (1::BIGINT << (2 * zoom)) ELSE 262144 END AS cell_block
    FROM current c JOIN ax USING (run_id, time))
SELECT *, count(*) OVER (PARTITION BY run_id, time_block, cell_block) AS block_rows FROM b"""
