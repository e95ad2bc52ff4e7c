"""Store files that are copied, merged and opened: small real files in temporary folders."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellframe.plans import catalog, connectors
from cellframe.sinks.store import write_table
from cellframe.sources import zarr

FILES = "location string, store string, rel_path string, length long, mtime timestamp, digest string"
ATTRIBUTES = "store string, variable string, key string, value string, written_at timestamp"


def folder_of(files):
    root = tempfile.mkdtemp(prefix="stores-test-")
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w") as f:
            f.write(text)
    return root


def tables(spark, files, attributes=()):
    root = tempfile.mkdtemp(prefix="tables-test-")
    write_table(spark.createDataFrame(files, FILES), f"{root}/store_files.parquet")
    write_table(spark.createDataFrame(list(attributes), ATTRIBUTES), f"{root}/store_attrs.parquet")
    return root


def test_resolved_request_opens_its_store(spark):
    root = tempfile.mkdtemp(prefix="catalog-test-")
    rows = spark.createDataFrame([("m_z0", 0, c, 280.0 + c) for c in range(3)], "run_id string, zoom int, cell long, tas double")
    connectors.export_runs(rows.withColumn("time", F.lit("2020-01-20").cast("timestamp_ntz")), f"{root}/srv", ["tas"])
    entries = spark.createDataFrame(
        [("m", "zarr", "/srv/m_z{{ zoom }}.zarr", {"zoom": ("int", "0", ["0", "1"])})],
        "name string, driver string, urlpath string, parameters map<string,struct<type: string, default: string, allowed: array<string>>>")
    requests = spark.createDataFrame([(1, "m", {}), (2, "m", {"zoom": "7"})], "request_id long, entry string, params map<string,string>")
    good, bad = catalog.catalog.resolve_requests(requests, entries).orderBy("request_id").collect()
    opened = catalog.open_resolved(spark, good, root)
    assert sorted((r.cell, r.tas) for r in opened.collect()) == [(0, 280.0), (1, 281.0), (2, 282.0)]
    with pytest.raises(ValueError, match="not_allowed"):
        catalog.open_resolved(spark, bad, root)
