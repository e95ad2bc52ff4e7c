"""Harmonised sets: attributes of derived outputs, and rows that can't be published."""

import os

from pyspark.sql import functions as F

from cellframe.functions import derive
from cellframe.plans import harmonize
from cellframe.sources.tables import read_table


def test_outputs_take_the_attributes_of_their_first_input(spark):
    table = spark.createDataFrame([(1, 2.0, 3.0)], "k int, a double, b double").withMetadata("a", {"long_name": "first"}).withMetadata(
        "b", {"long_name": "second"})
    out = derive.derive_columns(table, {"copy": "b", "sum": lambda a, b: a + b, "none": lambda: F.lit(1.0), "absent": "c"}, ["k"])
    assert {f.name: f.metadata for f in out.schema if f.name != "k"} == {
        "copy": {"long_name": "second"}, "sum": {"long_name": "first"}, "none": {}}
    assert tuple(out.first()) == (1, 3.0, 5.0, 1.0)


def test_rows_off_the_grid_are_set_aside(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    harmonize.derive_hourly_surface_job(spark, tables, only=["tas"], out_dir=f"{tmp_path}/store")
    aside = spark.read.parquet(f"{tmp_path}/store/set_aside")
    bad = read_table(spark, tables, "surface_fields").filter("value < 0 or value >= 12 * power(4, zoom)")
    assert 0 < aside.count() == bad.count() and {r.reason for r in aside.select("reason").distinct().collect()} == {"cell_out_of_range"}
