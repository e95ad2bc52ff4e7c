"""Results worked out by hand for small inputs."""

import datetime
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellframe.functions import derive
from cellframe.functions.healpix import cell_ring, ring_latitude
from cellframe.model import SURFACE_VARIABLES
from cellframe.operators import coarsen, stats, variables

START = datetime.datetime(2020, 1, 20)
SURFACE = ("run_id string, zoom int, time timestamp_ntz, value long, " + ", ".join(f"{v} float" for v in SURFACE_VARIABLES)
           + ", received_at timestamp_ntz, source_file string")


def surface_tables(spark, rows):
    """A folder with ``surface_fields`` of (run, zoom, hour, cell, values)."""
    root = tempfile.mkdtemp(prefix="examples-test-")
    full = [(run, zoom, START + datetime.timedelta(hours=hour), cell, *[values.get(v) for v in SURFACE_VARIABLES], START, "f")
            for run, zoom, hour, cell, values in rows]
    spark.createDataFrame(full, SURFACE).write.parquet(f"{root}/surface_fields.parquet")
    return root


def test_surface_formulas(spark):
    raw = dict(ttr=-864000, ttrc=-936000, strc=-1440000, slhf=-360000, sshf=-72000, strd=1080000, tisr=1224000, ssrd=720000,
               ssrdc=900000, ewss=360, nsss=-180, tsr=864000, str=-216000, ssr=612000, ssrc=756000, tp=0.0036, sf=0.0018,
               sd=0.05, swvl1=0.1, swvl2=0.2, swvl3=0.3, swvl4=0.4)
    want = dict(rlut=240, rlutcs=260, rluscs=400, hflsd=-100, hfssd=-20, rlds=300, rsdt=340, rsds=200, rsdscs=250, tauu=0.1,
                tauv=-0.05, rsut=100, rlus=360, rsus=30, rsuscs=40, pr=0.001, prs=0.0005, swe=50, mrso=0.35328720)
    table = spark.createDataFrame([tuple(map(float, raw.values()))], ", ".join(f"{k} double" for k in raw))
    assert derive.derive_columns(table, derive.HOURLY_SURFACE, []).first().asDict() == pytest.approx(want, rel=1e-6)
    missing = derive.derive_columns(table.withColumn("swvl3", F.lit(None).cast("double")), derive.HOURLY_SURFACE, []).first()
    assert missing["mrso"] is None and missing["pr"] is not None


def test_total_condensate(spark):
    table = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0), (1.0, None, 3.0, 4.0)], "crwc double, cswc double, ciwc double, clwc double")
    assert [r.qall for r in derive.derive_columns(table, derive.PRESSURE_LEVELS, []).collect()] == [10.0, None]


def test_colour_limits(spark):
    rows = spark.createDataFrame([("r", x, None) for x in (-10.0, -5.0, 0.0, 5.0, 8.0)], "run_id string, u double, v double")
    u, v = stats.percentile_limits(rows, ["run_id"], ["u", "v"]).orderBy("variable").collect()
    assert (u.p2, u.p98, u.vmin, u.vmax) == pytest.approx((-9.6, 7.76, -9.6, 9.6))
    assert (v.p2, v.p98, v.vmin, v.vmax) == (None,) * 4


def test_exact_percentiles_of_a_large_field_with_many_equal_values(spark):
    x = np.random.default_rng(4).normal(size=30_000)
    x[:10_000] = np.sort(x)[600]  # a third of all values are equal, near the 2nd percentile
    rows = spark.createDataFrame([("a", float(v)) for v in x] + [("b", 7.0), ("c", None)], "g string, x double")
    found = {r.g: (r.p2, r.p98) for r in stats.exact_percentiles(rows, ["g"]).collect()}
    assert found.keys() == {"a", "b"} and found["b"] == (7.0, 7.0)
    assert found["a"] == pytest.approx(tuple(np.percentile(x, [2, 98])), rel=1e-12)


def test_rings_of_equal_latitude(spark):
    cells = spark.createDataFrame([(0, 3), (0, 4), (0, 11), (1, 3), (1, 0)], "zoom int, cell long")
    ring = cell_ring(F.col("cell"), F.col("zoom"))
    got = [tuple(r) for r in cells.select(ring, ring_latitude(ring, F.col("zoom"))).collect()]
    assert [r for r, _ in got] == [1, 2, 3, 1, 3]
    assert [lat for _, lat in got] == pytest.approx([41.810315, 0.0, -41.810315, 66.443536, 19.471221])


def test_weighted_coarsening_carries_the_present_share(spark):
    rows = spark.createDataFrame([(2, c, float(x) if x else None) for c, x in enumerate([4, 4, 4, 4, 6, None, None, None])],
                                 "zoom int, cell long, tas double")
    parent = coarsen.coarsen_weighted(rows, [], "tas", 2).first()
    # Children 4 (weight 1) and 6 (weight 1/4); two more are absent.
    assert (parent.tas, parent.weight) == pytest.approx((4.4, 0.3125))


def test_flipped_latitude(spark):
    rows = spark.createDataFrame([(0, 3), (2, 3)], "ilat int, nlat int")
    assert [r.ilat for r in variables.flip_latitude(rows).collect()] == [2, 0]
