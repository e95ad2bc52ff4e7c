"""Export tables as Zarr v2 array stores: metadata first, then one writer per chunk.

Arrays run over ``(time, cell)`` or ``(time, level, cell)``, float32 with NaN fill, one file ``var/ti/ci`` for each
chunk.  Each chunk is written by exactly one task, so chunks never race and a retried task rewrites its own.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

try:
    import zstandard
except ImportError:
    zstandard = None

CHUNK_MANIFEST = "store string, variable string, rel_path string, length long"
TIME_ATTRIBUTES = {"units": "seconds since 1970-01-01", "calendar": "proleptic_gregorian"}


def compressor_config(name: str | None) -> dict | None:
    if name is None:
        return None
    if name == "zlib":
        return {"id": "zlib", "level": 1}
    if name == "zstd":
        if zstandard is None:
            raise ValueError("zstd needs the zstandard package")
        return {"id": "zstd", "level": 5}
    raise ValueError(f"unsupported compressor {name!r}; use None, 'zlib' or 'zstd'")


def encode(data: np.ndarray, compressor: dict | None) -> bytes:
    raw = np.ascontiguousarray(data).tobytes()
    if compressor is None:
        return raw
    if compressor["id"] == "zlib":
        return zlib.compress(raw, compressor.get("level", 1))
    return zstandard.ZstdCompressor(level=compressor.get("level", 5)).compress(raw)


def decode(buf: bytes, compressor: dict | None, dtype: str, count: int) -> np.ndarray:
    if compressor is not None:
        if compressor["id"] == "zlib":
            buf = zlib.decompress(buf)
        elif compressor["id"] == "zstd":
            buf = zstandard.ZstdDecompressor().decompress(buf, max_output_size=count * np.dtype(dtype).itemsize)
        else:
            raise ValueError(f"unsupported compressor {compressor['id']!r}")
    return np.frombuffer(buf, dtype=dtype, count=count)


def _fs(path: str):
    import pyarrow.fs as pafs
    return pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)


def put(path: str, payload: bytes) -> None:
    fs, p = _fs(path)
    fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(p) as out:
        out.write(payload)


def get(path: str) -> bytes | None:
    import pyarrow.fs as pafs
    fs, p = _fs(path)
    if fs.get_file_info(p).type == pafs.FileType.NotFound:
        return None
    with fs.open_input_stream(p) as f:
        return f.read()


def _json(path: str, doc: dict) -> None:
    put(path, json.dumps(doc, indent=2).encode())


def write_metadata(store: str, variables: Sequence[str], axes: dict[str, Sequence], chunks: Sequence[int],
                   attrs: dict, var_attrs: dict, compressor: str | None) -> None:
    """Group and array metadata, and the coordinates.

    ``axes`` maps each axis to its coordinates, in the arrays' order; ``chunks`` is the chunk size on each.
    """
    def array(name, shape, chunk, dtype, fill, codec, dims, more):
        _json(f"{store}/{name}/.zarray", {
            "zarr_format": 2, "shape": shape, "chunks": chunk, "dtype": dtype, "compressor": codec,
            "fill_value": fill, "order": "C", "filters": None, "dimension_separator": "/"})
        _json(f"{store}/{name}/.zattrs", {"_ARRAY_DIMENSIONS": dims, **more})

    _json(f"{store}/.zgroup", {"zarr_format": 2})
    _json(f"{store}/.zattrs", attrs)
    shape = [len(c) for c in axes.values()]
    for v in variables:
        array(v, shape, list(chunks), "<f4", "NaN", compressor_config(compressor), list(axes), var_attrs.get(v, {}))
    for (axis, coordinates), size in zip(axes.items(), chunks):
        dtype = "<f8" if axis == "level" else "<i8"
        array(axis, [len(coordinates)], [size], dtype, None, None, [axis], TIME_ATTRIBUTES if axis == "time" else {})
        for start in range(0, len(coordinates), size):
            values = coordinates[start:start + size]
            chunk = np.zeros(size, dtype=dtype)
            chunk[:len(values)] = values
            put(f"{store}/{axis}/{start // size}", chunk.tobytes())


def consolidate(store: str, names: Sequence[str]) -> None:
    """Write ``.zmetadata`` over the arrays ``names``; last, so a store that has it is complete."""
    keys = [".zgroup", ".zattrs", *[f"{n}/{doc}" for n in names for doc in (".zarray", ".zattrs")]]
    _json(f"{store}/.zmetadata", {"zarr_consolidated_format": 1,
                                  "metadata": {k: json.loads(get(f"{store}/{k}")) for k in keys}})


def chunk_place(positions: Sequence[Column], chunks: Sequence[Column]) -> list[Column]:
    """Columns ``chunk, volume, within`` of a row: its chunk, that chunk's number of values, and its place there."""
    volume = within = F.lit(0).cast("long")
    for i, (at, size) in enumerate(zip(positions, chunks)):
        within = within * size + at % size
        volume = volume * size if i else size.cast("long")
    chunk = F.concat_ws("/", *[F.floor(at / size).cast("string") for at, size in zip(positions, chunks)])
    return [chunk.alias("chunk"), volume.alias("volume"), within.alias("within")]


def read_chunk(store: str, variable: str, chunk: str) -> np.ndarray:
    """The values of one written chunk, as a flat array."""
    meta = json.loads(get(f"{store}/{variable}/.zarray"))
    return decode(get(f"{store}/{variable}/{chunk}"), meta["compressor"], meta["dtype"], int(np.prod(meta["chunks"])))


def write_chunks(rows: DataFrame, variables: Sequence[str], compressor: str | None, skip_missing: bool = False) -> DataFrame:
    """Write the chunks of many stores in one job; returns ``store, variable, rel_path, length``.

    ``rows`` holds ``store``, the columns of :func:`chunk_place` and the variables.  One task writes a chunk of all
    variables, so each row is shuffled once.  With ``skip_missing`` chunks without a present value aren't written.
    """
    codec = compressor_config(compressor)

    def one_chunk(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        store, chunk, volume = key
        written = []
        for v in variables:
            block = np.full(volume, np.nan, dtype="<f4")
            block[pdf["within"].to_numpy()] = pdf[v].to_numpy(dtype="float32", na_value=np.nan)
            if skip_missing and np.isnan(block).all():
                continue
            payload = encode(block, codec)
            put(f"{store}/{v}/{chunk}", payload)
            written.append((store, v, f"{v}/{chunk}", len(payload)))
        return pd.DataFrame(written, columns=["store", "variable", "rel_path", "length"])

    return (rows.select("store", "chunk", "volume", "within", *variables)
            .groupBy("store", "chunk", "volume").applyInPandas(one_chunk, CHUNK_MANIFEST))
