"""Read Zarr v2 array stores over ``(time, cell)`` or ``(time, level, cell)`` as one table.

Tasks read the stores' metadata and list their chunks; ranges of time, level and cell leave out chunks before any
is read.  Each chunk is then fetched and decoded by one task.  Chunks never written read as missing values.
"""

from __future__ import annotations

import datetime
import itertools
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.session import fresh_dir, spread
from cellframe.sinks.zarr import decode, get

AXIS_TYPES = {"time": "timestamp_ntz", "level": "double", "cell": "long"}
ARROW_TYPES = {"time": pa.timestamp("us"), "level": pa.float64(), "cell": pa.int64()}
LISTED = pa.schema([("store", pa.string()), ("chunk", pa.string()), ("weight", pa.int64()), ("error", pa.string())])
#: Decoded bytes for each task, and rows in each batch that it returns.
TASK_BYTES, BATCH_ROWS = 1 << 27, 1 << 17


def _array(store: str, name: str) -> dict:
    raw = get(f"{store}/{name}/.zarray")
    if raw is None:
        raise FileNotFoundError(f"{store}/{name}/.zarray")
    return json.loads(raw)


def _coordinates(store: str, axis: str, start: int, stop: int) -> np.ndarray:
    meta = _array(store, axis)
    size = meta["chunks"][0]
    first = start // size
    parts = [decode(get(f"{store}/{axis}/{i}"), meta["compressor"], meta["dtype"], size)
             for i in range(first, -(-stop // size))]
    return np.concatenate(parts)[start - first * size:stop - first * size]


def _seconds(moment: datetime.datetime) -> int:
    return int(np.datetime64(moment, "s").astype("int64"))


def arrays_of(store: str) -> tuple[list[str], list[str]]:
    """The variables and the axes of a store, as its consolidated metadata lists them."""
    listing = get(f"{store}/.zmetadata")
    if listing is None:
        raise FileNotFoundError(f"{store}/.zmetadata")
    arrays = [name[:-len("/.zarray")] for name in json.loads(listing)["metadata"] if name.endswith("/.zarray")]
    axes = [a for a in AXIS_TYPES if a in arrays]
    return [a for a in arrays if a not in axes], axes


def open_store(spark: SparkSession, store: str) -> DataFrame:
    """One store as a table of its axes and all its variables, as its consolidated metadata lists them."""
    variables, axes = arrays_of(store)
    return scan_zarr(spark.createDataFrame([(store,)], "store string"), variables, axes).drop("store")


def _chosen(store: str, axis: str, start: int, stop: int, bounds: tuple | None) -> tuple[np.ndarray, np.ndarray]:
    """An axis's coordinates from ``start`` to ``stop``, and which of them lie in the half-open ``bounds``."""
    values = _coordinates(store, axis, start, stop)
    low, high = bounds or (-np.inf, np.inf)
    return values, np.flatnonzero((values >= low) & (values < high))


def chunk_names(store: str, variables: Sequence[str], axes: Sequence[str], ranges: dict) -> tuple[int, Iterator[str]]:
    """The decoded bytes of a chunk of all ``variables``, and the chunks that reach into the axes' ``ranges``."""
    meta = _array(store, variables[0])
    kept = [[i for i in range(-(-n // size)) if ranges[axis] is None
             or len(_chosen(store, axis, i * size, min((i + 1) * size, n), ranges[axis])[1])]
            for axis, n, size in zip(axes, meta["shape"], meta["chunks"])]
    return int(np.prod(meta["chunks"])) * 4 * len(variables), ("/".join(map(str, p)) for p in itertools.product(*kept))


def chunk_rows(store: str, chunk: str, variables: Sequence[str], axes: Sequence[str], ranges: dict) -> Iterator[list[pa.Array]]:
    """The rows of a chunk inside ``ranges``, in parts: columns of the axes and the variables."""
    arrays = {v: _array(store, v) for v in variables}
    shape, sizes = arrays[variables[0]]["shape"], arrays[variables[0]]["chunks"]
    values, inside = zip(*[_chosen(store, axis, int(i) * size, min((int(i) + 1) * size, n), ranges[axis])
                           for axis, i, n, size in zip(axes, chunk.split("/"), shape, sizes)])
    blocks = []
    for v, meta in arrays.items():
        payload = get(f"{store}/{v}/{chunk}")
        blocks.append(np.full(sizes, np.nan, "<f4") if payload is None else
                      decode(payload, meta["compressor"], meta["dtype"], int(np.prod(sizes))).reshape(sizes))
    steps = max(1, BATCH_ROWS // max(1, int(np.prod([len(i) for i in inside[1:]]))))
    for at in range(0, len(inside[0]), steps):
        taken = [inside[0][at:at + steps], *inside[1:]]
        grid = [g.ravel() for g in np.meshgrid(*[v[i] for v, i in zip(values, taken)], indexing="ij")]
        columns = [pa.array(g.astype("datetime64[s]").astype("datetime64[us]") if axis == "time" else g) for axis, g in zip(axes, grid)]
        yield columns + [pa.array(b[np.ix_(*taken)].ravel(), pa.float32(), from_pandas=True) for b in blocks]


def scan_zarr(stores: DataFrame, variables: Sequence[str], axes: Sequence[str] = ("time", "cell"),
              time: tuple[datetime.datetime, datetime.datetime] | None = None,
              level: tuple[float, float] | None = None, cell: tuple[int, int] | None = None,
              failures: bool = False) -> DataFrame:
    """Table ``(store, *axes, *variables)`` of all ``stores`` (their paths in column ``store``).

    ``axes`` are the arrays' dimensions in order.  ``time``, ``level`` and ``cell`` are half-open ranges of
    coordinates: only chunks that reach into them are read, and only their rows returned.  A store or chunk that can't
    be read fails the scan; with ``failures`` it gives a row with ``error`` instead, which is NULL elsewhere.
    """
    ranges = {"time": time and (_seconds(time[0]), _seconds(time[1])), "level": level, "cell": cell}

    def on_each_row(work, schema: pa.Schema):
        def run(batches):
            for row in (r for batch in batches for r in batch.to_pylist()):
                try:
                    yield from work(row)
                except Exception as error:
                    if not failures:
                        raise
                    yield pa.RecordBatch.from_pylist([{"store": row["store"], "error": row.get("error") or repr(error)}], schema)
        return run

    def chunks(row):
        store = row["store"]
        weight, places = chunk_names(store, variables, axes, ranges)
        while part := list(itertools.islice(places, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.repeat(store, len(part)), pa.array(part), pa.repeat(weight, len(part)),
                                              pa.nulls(len(part), pa.string())], schema=LISTED)

    def read(row):
        if row["chunk"] is None:
            raise ValueError(row["error"])
        for columns in chunk_rows(row["store"], row["chunk"], variables, axes, ranges):
            n = len(columns[0])
            yield pa.RecordBatch.from_arrays([pa.repeat(row["store"], n), *columns, *[pa.nulls(n, pa.string())] * failures], schema=result)

    result = pa.schema([("store", pa.string()), *[(a, ARROW_TYPES[a]) for a in axes], *[(v, pa.float32()) for v in variables]]
                       + [("error", pa.string())] * failures)
    listing, columns = fresh_dir(stores.sparkSession, "zarr-chunks"), "store string, chunk string, weight long, error string"
    stores.select("store").mapInArrow(on_each_row(chunks, LISTED), columns).write.parquet(listing)
    listed = stores.sparkSession.read.schema(columns).parquet(listing)
    schema = ", ".join(["store string", *[f"{a} {AXIS_TYPES[a]}" for a in axes], *[f"`{v}` float" for v in variables]]
                       + ["error string"] * failures)
    return spread(listed, TASK_BYTES, "store", "chunk", weight=F.col("weight")).mapInArrow(on_each_row(read, result), schema)
