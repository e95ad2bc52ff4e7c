"""Coarsening against a pandas brute force, with missing values and absent children."""

import math
import os

import numpy as np
import pandas as pd

from cellframe.operators import coarsen
from cellframe.plans import pyramid

ROWS = [
    # run, time, zoom, cell, v : parent 0 has 4 children, one missing;
    ("a", 0, 2, 0, 1.0), ("a", 0, 2, 1, 3.0), ("a", 0, 2, 2, None), ("a", 0, 2, 3, 5.0),
    # parent 1 has two present children and two absent ones
    ("a", 0, 2, 4, 2.0), ("a", 0, 2, 6, 4.0),
    # parent 2 has only a missing child
    ("a", 0, 2, 9, None),
    ("b", 1, 2, 0, -1.0), ("b", 1, 2, 5, 7.0),
]
SCHEMA = "run string, time int, zoom int, cell long, v double"


def test_coarsen_mean_matches_pandas(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = coarsen.coarsen_mean(df, ["run", "time"], ["v"]).toPandas()
    pdf = pd.DataFrame(ROWS, columns=["run", "time", "zoom", "cell", "v"])
    pdf["parent"] = pdf["cell"] // 4
    want = pdf.groupby(["run", "time", "parent"])["v"].mean().reset_index()
    got = got.sort_values(["run", "time", "cell"]).reset_index(drop=True)
    want = want.sort_values(["run", "time", "parent"]).reset_index(drop=True)
    assert got["cell"].tolist() == want["parent"].tolist()
    assert (got["zoom"] == 1).all()
    assert np.allclose(got["v"].astype(float), want["v"].astype(float), equal_nan=True)


def test_coarsen_weighted_two_levels(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    one = {(r.run, r.cell): (r.v, r.weight)
           for r in coarsen.coarsen_weighted(df, ["run", "time"], "v", 1).collect()}
    assert one[("a", 0)] == (3.0, 0.75)
    assert one[("a", 1)] == (3.0, 0.5)
    assert one[("a", 2)][0] is None and one[("a", 2)][1] == 0.0
    two = {(r.run, r.cell): (r.v, r.weight)
           for r in coarsen.coarsen_weighted(df, ["run", "time"], "v", 2).collect()}
    v, w = two[("a", 0)]
    assert math.isclose(v, (3.0 * 0.75 + 3.0 * 0.5) / 1.25)
    assert math.isclose(w, (0.75 + 0.5 + 0.0) / 4)


def test_pyramids_hold_each_cell_once(spark, data_root):
    """Also for runs whose rows name several zooms: such a run has the largest."""
    tables = os.path.join(data_root, "odd")
    for job, key in ((pyramid.zoom_pyramid, ["run_id", "time", "zoom", "cell"]),
                     (pyramid.zoom_pyramid_levels, ["run_id", "time", "level", "zoom", "cell"])):
        rows = job(spark, tables)
        assert 0 < rows.count() == rows.select(*key).distinct().count()
