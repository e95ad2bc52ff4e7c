"""Many datasets opened by locations from a table; one that is broken stays alone with its failure."""

import io
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from cellframe.plans import catalog, connectors

PARAMETERS = "map<string,struct<type: string, default: string, allowed: array<string>>>"


def test_each_request_gets_its_own_outcome(spark):
    root = tempfile.mkdtemp(prefix="catalog-test-")
    rows = spark.createDataFrame([(f"{s}_z0.zarr/run-{r}", 0, c, None if c == 2 else 280.0 + r + c) for s in ("good", "bad") for r in (1, 2)
                                  for c in range(3)], "run_id string, zoom int, cell long, tas double")
    connectors.export_runs(rows.withColumn("time", F.lit("2020-01-20").cast("timestamp_ntz")), f"{root}/srv", ["tas"])
    with open(f"{root}/srv/bad_z0.zarr/run-2.zarr/tas/0/0", "wb") as chunk:  # made unreadable for the test
        chunk.write(b"no zlib stream")
    os.makedirs(f"{root}/raw/run-7/day/deeper")
    for name in ("a.nc", "b.nc", "deeper/c.nc", "d.txt"):  # the last two don't match
        content = io.BytesIO()
        np.savez(content, tas=np.array([1.0, np.nan, 3.0]))
        with open(f"{root}/raw/run-7/day/{name}", "wb") as file:
            file.write(content.getvalue())
    zoom = {"zoom": ("int", "0", ["0", "1"])}
    entries = spark.createDataFrame([("good", "zarr", "/srv/good_z{{ zoom }}.zarr", zoom), ("bad", "zarr", "/srv/bad_z{{ zoom }}.zarr", zoom),
                                     ("raw", "netcdf", "/raw/*/day/*.nc", {})],
                                    f"name string, driver string, urlpath string, parameters {PARAMETERS}")
    requests = spark.createDataFrame([(1, "good", {}), (2, "good", {"zoom": "0"}), (3, "good", {"zoom": "1"}), (4, "good", {"zoom": "5"}),
                                      (5, "bad", {}), (6, "raw", {}), (7, "none", {})],
                                     "request_id long, entry string, params map<string,string>")
    found = {r.request_id: r for r in catalog.open_requests(requests, entries, "tas", root).collect()}
    outcome = {i: (r.status, r.runs, r["values"], r["mean"]) for i, r in found.items()}
    assert outcome == {1: ("opened", 2, 4, 282.0), 2: ("opened", 2, 4, 282.0), 3: ("no_data", None, None, None),
                       4: ("not_allowed", None, None, None), 5: ("failed", None, None, None), 6: ("opened", 1, 4, 2.0),
                       7: ("unknown_entry", None, None, None)}
    assert "decompress" in found[5].error and all(r.error is None for i, r in found.items() if i != 5)
