"""Distributed ingest of raw array files through a caller-supplied decoder.

The file listing comes from Spark's ``binaryFile`` source with only path and
length selected, so no file content passes through it; each task opens its
own files and hands them to the decoder, which yields table rows.  Decoders
for GRIB, NetCDF or PP plug in here; :func:`npz_decoder` reads NumPy ``.npz``
files and serves as the example decoder.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.session import spread
from cellframe.sinks.zarr import get

TASK_BYTES = 1 << 27
Decoder = Callable[[str, bytes], Iterator[pd.DataFrame]]


def list_files(spark: SparkSession, pattern: str, recursive: bool = True) -> DataFrame:
    """``(path, length, modificationTime)`` of files matching a glob, content not read."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if "*" in pattern.rsplit("/", 1)[-1]:
        folder, glob = pattern.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", glob)
        pattern = folder
    return reader.load(pattern).select("path", "length", "modificationTime")


def npz_decoder(path: str, payload: bytes) -> Iterator[pd.DataFrame]:
    """Rows of one ``.npz`` file: its 1-D arrays of equal length become columns."""
    with np.load(io.BytesIO(payload), allow_pickle=False) as z:
        yield pd.DataFrame({k: z[k] for k in z.files})


def ingest_files(spark: SparkSession, files: DataFrame, decoder: Decoder, schema: str,
                 float_columns: list[str] = ()) -> DataFrame:
    """Decode every listed file into rows of ``schema``; NaN in ``float_columns`` becomes NULL.

    ``files`` is a listing (:func:`list_files`); each task gets about ``TASK_BYTES`` of them.
    """
    names = [f.split()[0].strip("`") for f in schema.split(",")]

    def run(batches):
        for pdf in batches:
            for path in pdf["path"]:
                local = path[len("file:"):] if path.startswith("file:") else path
                payload = get(local)
                for part in decoder(path, payload):
                    yield part[names]

    rows = spread(files.select("path", "length"), TASK_BYTES, "path", weight=F.col("length")).select("path").mapInPandas(run, schema)
    return rows.select(*[F.nanvl(F.col(c), F.lit(None)).cast(rows.schema[c].dataType).alias(c)
                         if c in float_columns else F.col(c) for c in names])
