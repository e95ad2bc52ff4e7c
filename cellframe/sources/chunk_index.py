"""Read arrays through an index of byte ranges in other files.

The index is a table ``(variable, chunk, path, offset, length)``: each row
says where one compressed chunk of an array lives inside some larger file.
Filtering the index prunes chunks before any byte is read; each task reads
its own ranges (one ranged read per chunk) and decodes them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellframe.session import spread
from cellframe.sinks.zarr import _fs, decode

#: Cells that a task decodes, and rows in each batch that it returns, at about.
TASK_CELLS, BATCH_ROWS = 1 << 23, 1 << 17


def read_ranges(ranges: Iterator[tuple[str, int, int]]) -> Iterator[bytes]:
    """The bytes of each ``(path, offset, length)``; neighbouring ranges of one file share its open handle."""
    opened = file = None
    try:
        for path, offset, length in ranges:
            if path != opened:
                if file is not None:
                    file.close()
                fs, p = _fs(path)
                opened, file = path, fs.open_input_file(p)
            yield file.read_at(length, offset)
    finally:
        if file is not None:
            file.close()


def scan_chunk_index(index: DataFrame, chunk_cells: int, compressor: dict | None,
                     dtype: str = "<f4", keys: Sequence[str] = (), missing: bool = True) -> DataFrame:
    """Rows ``(*keys, variable, cell, x)`` of every indexed 1-D chunk, NaN as NULL.

    Chunk ``k`` of a variable covers cells ``k * chunk_cells`` onwards; ``keys``
    are further index columns (run, time, ...) carried onto each chunk's rows.
    Filter the index first: only the rows left are read.  They are counted and
    dealt to tasks by the cells they hold, so the index should be a stored table.
    Without ``missing``, cells that have no value give no row.
    """
    keys = list(keys)
    key_schema = ", ".join(f"`{k}` {index.schema[k].dataType.simpleString()}" for k in keys)
    schema = (key_schema + ", " if key_schema else "") + "variable string, cell long, x double"
    carried = [*keys, "variable"]

    def rows(batch: pa.RecordBatch, parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        at = pa.array(np.repeat([i for i, _, _ in parts], [len(x) for _, _, x in parts]))
        cells, values = (np.concatenate([part[i] for part in parts]) for i in (1, 2))
        return pa.RecordBatch.from_arrays([*[batch.column(c).take(at) for c in carried], pa.array(cells),
                                           pa.array(values.astype("float64"), from_pandas=True)], names=[*carried, "cell", "x"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(chunk_cells, dtype="int64")
        for batch in batches:
            chunks, *ranges = (batch.column(c).to_pylist() for c in ("chunk", "path", "offset", "length"))
            parts, size = [], 0
            for i, (k, payload) in enumerate(zip(chunks, read_ranges(zip(*ranges)))):
                data = decode(payload, compressor, dtype, chunk_cells)
                kept = every if missing else np.flatnonzero(~np.isnan(data))
                parts.append((i, kept + k * chunk_cells, data[kept]))
                size += len(kept)
                if size >= BATCH_ROWS:
                    yield rows(batch, parts)
                    parts, size = [], 0
            if size:
                yield rows(batch, parts)

    # A chunk's variables often lie side by side: they stay together, and each file is read forwards.
    dealt = spread(index.select(*dict.fromkeys([*carried, "chunk", "path", "offset", "length"])),
                   max(1, TASK_CELLS // chunk_cells), "path", "chunk")
    return dealt.sortWithinPartitions("path", "offset").mapInArrow(run, schema)
