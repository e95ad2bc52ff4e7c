"""Chunked array stores: export then scan gives back the same float32 values."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellframe.model import SURFACE_VARIABLES
from cellframe.plans import connectors
from cellframe.plans.quality import current
from cellframe.sinks import zarr as zsink
from cellframe.sources import array_source
from cellframe.sources import zarr as zsource

HOUR = 3600


def _store(spark):
    """A store of 5 hours, 3 levels and cells 100 to 147, of which 132 to 147 are never written."""
    store = tempfile.mkdtemp(prefix="zarr-test-") + "/s.zarr"
    axes = {"time": [HOUR * i for i in range(5)], "level": [1000.0, 850.0, 500.0], "cell": range(100, 148)}
    chunks = [2, 1, 16]
    zsink.write_metadata(store, ["ta"], axes, chunks, {}, {"ta": {"units": "K"}}, "zlib")
    rows = spark.range(5 * 3 * 32).select(
        (F.col("id") % 5).alias("t"), F.floor(F.col("id") / 5 % 3).alias("l"), F.floor(F.col("id") / 15).alias("c"),
        F.when(F.col("id") % 7 != 0, F.col("id") * 0.25).alias("ta"))
    place = zsink.chunk_place([F.col("t"), F.col("l"), F.col("c")], [F.lit(c) for c in chunks])
    zsink.write_chunks(rows.select(F.lit(store).alias("store"), *place, "ta"), ["ta"], "zlib").collect()
    want = {(r["t"] * HOUR, axes["level"][r["l"]], r["c"] + 100): r["ta"] for r in rows.collect()}
    return store, want


def _scan(spark, store, **ranges):
    rows = zsource.scan_zarr(spark.createDataFrame([(store,)], "store string"), ["ta"], ("time", "level", "cell"), **ranges)
    return {(int((r["time"] - datetime.datetime(1970, 1, 1)).total_seconds()), r["level"], r["cell"]): r["ta"]
            for r in rows.collect()}


def test_round_trip_with_levels_and_unwritten_chunks(spark):
    store, want = _store(spark)
    got = _scan(spark, store)
    assert len(got) == 5 * 3 * 48
    assert {k: v for k, v in got.items() if k[2] < 132} == want
    assert all(v is None for k, v in got.items() if k[2] >= 132)


def test_ranges_skip_chunks(spark):
    store, want = _store(spark)
    with open(os.path.join(store, "ta/0/0/0"), "wb") as chunk:  # made unreadable, to show which scans read it
        chunk.write(b"no zlib stream")
    with pytest.raises(Exception, match="decompress"):
        _scan(spark, store)
    hours = datetime.datetime(1970, 1, 1, 2), datetime.datetime(1970, 1, 1, 4)
    assert _scan(spark, store, time=hours, cell=(100, 132)) == {k: v for k, v in want.items() if k[0] in (2 * HOUR, 3 * HOUR)}
    assert _scan(spark, store, level=(500, 900), cell=(100, 132)) == {k: v for k, v in want.items() if k[1] < 900}
    assert _scan(spark, store, cell=(118, 121)) == {k: v for k, v in want.items() if 118 <= k[2] < 121}
    assert _scan(spark, store, cell=(500, 600)) == {}


def test_filters_skip_chunks_of_the_data_source(spark):
    store, want = _store(spark)
    zsink.consolidate(store, ["ta", "time", "level", "cell"])
    array_source.register(spark)
    table = spark.read.format("array_store").load(store)
    rows = lambda df: {(int((r["time"] - datetime.datetime(1970, 1, 1)).total_seconds()), r["level"], r["cell"]): r["ta"] for r in df.collect()}
    assert {k: v for k, v in rows(table).items() if k[2] < 132} == want
    with open(os.path.join(store, "ta/0/0/0"), "wb") as chunk:  # made unreadable, to show which filters skip it
        chunk.write(b"no zlib stream")
    with pytest.raises(Exception, match="decompress"):
        table.collect()
    for condition, keep in (("level = 850", lambda t, l, c: l == 850), ("level in (850, 500) and ta > 3", lambda t, l, c: l < 900),
                            ("cell > 117 and cell <= 120", lambda t, l, c: 117 < c <= 120), ("level < 1000", lambda t, l, c: l < 1000),
                            ("time >= timestamp_ntz'1970-01-01 02:00:00'", lambda t, l, c: t >= 2 * HOUR)):
        expected = {k: v for k, v in want.items() if keep(*k) and ("ta >" not in condition or v is not None and v > 3)}
        assert rows(table.filter(condition).filter("cell < 132")) == expected, condition
    assert rows(table.filter("cell = 500")) == {}


def test_all_surface_fields_come_back(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    columns = ["run_id", "time", "cell", *SURFACE_VARIABLES]
    back = connectors.scan_zarr(spark, tables).cache()
    rows = current(spark, tables).select(*columns).cache()
    assert rows.count() > 0
    assert rows.exceptAll(back).isEmpty()
    delivered = back.join(rows, ["run_id", "time", "cell"], "left_anti")
    assert delivered.filter(F.coalesce(*SURFACE_VARIABLES).isNotNull()).isEmpty()
