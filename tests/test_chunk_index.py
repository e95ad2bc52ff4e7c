"""Arrays read through an index of byte ranges."""

import tempfile

import numpy as np

from cellframe.sinks.zarr import compressor_config, encode
from cellframe.sources.chunk_index import scan_chunk_index


def test_chunks_are_dealt_to_tasks_and_keep_their_keys(spark):
    """An index stored in one file is still read by many tasks, and few rows come from chunks with few values."""
    codec, folder = compressor_config("zlib"), tempfile.mkdtemp(prefix="index-test-")
    want, index = [], []
    for step in range(4):
        payload = b""
        for chunk in range(8):
            data = np.full(16, np.nan, dtype="<f4")
            data[chunk] = step + chunk / 8
            blob = encode(data, codec)
            index.append((step, "tas", chunk, f"{folder}/{step}.bin", len(payload), len(blob)))
            payload += blob
            want.append((step, "tas", chunk * 16 + chunk, step + chunk / 8))
        with open(f"{folder}/{step}.bin", "wb") as file:
            file.write(payload)
    listed = spark.createDataFrame(index, "step int, variable string, chunk long, path string, offset long, length long").coalesce(1)
    present = scan_chunk_index(listed, 16, codec, keys=["step"], missing=False)
    assert sorted(map(tuple, present.collect())) == want
    every = scan_chunk_index(listed, 16, codec, keys=["step"])
    assert every.count() == 4 * 8 * 16 and sorted(map(tuple, every.dropna().collect())) == want


def test_a_large_index_is_read_by_several_tasks(spark):
    listed = spark.range(64).selectExpr("'tas' AS variable", "id AS chunk", "'none' AS path", "0L AS offset", "0L AS length").coalesce(1)
    assert scan_chunk_index(listed, 1 << 21, None).rdd.getNumPartitions() > 1
