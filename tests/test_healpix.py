"""HEALPix geometry: known zoom-0 centres, exact round trips and nesting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellframe.functions import healpix


def centres(spark, zoom):
    cells = spark.range(12 * 4 ** zoom).withColumnRenamed("id", "cell")
    return healpix.with_cell_centre(cells, "cell", zoom)


def materialised(spark, df):
    # Centres are read back from pandas so the point-to-cell projection starts a fresh plan.
    return spark.createDataFrame(df.toPandas())


def test_plain_and_staged_centres_agree(spark):
    cells = spark.range(12 * 4 ** 2).withColumnRenamed("id", "cell")
    lon, lat = healpix.cell_centre(F.col("cell"), 2)
    plain = cells.select("cell", lon.alias("lon"), lat.alias("lat")).orderBy("cell").toPandas()
    staged = centres(spark, 2).orderBy("cell").toPandas()
    assert np.allclose(plain[["lon", "lat"]], staged[["lon", "lat"]])


def test_zoom0_centres(spark):
    got = centres(spark, 0).orderBy("cell").toPandas()
    lat_cap = np.degrees(np.arcsin(2.0 / 3.0))
    want_lon = [45, 135, 225, 315, 0, 90, 180, 270, 45, 135, 225, 315]
    want_lat = [lat_cap] * 4 + [0.0] * 4 + [-lat_cap] * 4
    assert np.allclose(got["lon"], want_lon)
    assert np.allclose(got["lat"], want_lat)


@pytest.mark.parametrize("zoom", [0, 3, 6])
def test_centre_round_trip(spark, zoom):
    df = materialised(spark, centres(spark, zoom))
    back = healpix.with_point_cell(df, F.col("lon"), F.col("lat"), zoom, out="back")
    assert back.filter(F.col("cell") != F.col("back")).count() == 0
    lon_lat = df.agg(F.min("lon"), F.max("lon"), F.min("lat"), F.max("lat")).first()
    assert 0.0 <= lon_lat[0] and lon_lat[1] < 360.0
    assert -90.0 < lon_lat[2] and lon_lat[3] < 90.0


@pytest.mark.parametrize("zoom", [1, 4])
def test_child_centre_lies_in_parent(spark, zoom):
    df = materialised(spark, centres(spark, zoom))
    df = healpix.with_point_cell(df, F.col("lon"), F.col("lat"), zoom - 1, out="parent")
    assert df.filter(F.col("parent") != F.shiftright("cell", 2)).count() == 0


def test_equal_area_sampling(spark):
    # Uniform points on the sphere land evenly on the 48 cells of zoom 1.
    pts = spark.range(96000).select((F.rand(7) * 360.0 - 180.0).alias("lon"),
                                    F.degrees(F.asin(F.rand(8) * 2.0 - 1.0)).alias("lat"))
    counts = healpix.with_point_cell(pts, F.col("lon"), F.col("lat"), 1, out="c").groupBy("c").count().toPandas()
    assert len(counts) == 48 and counts["c"].between(0, 47).all()
    assert counts["count"].min() > 1700 and counts["count"].max() < 2300


def test_sizes(spark):
    row = spark.range(1).select(healpix.npix(F.lit(10)), healpix.nside(F.lit(10)),
                                healpix.zoom_of_nside(F.lit(1024)), healpix.block_cells(F.lit(9))).first()
    assert tuple(row) == (12582912, 1024, 10, 262144)
